"""The REST source over made-up page files: partitions per page, errors raised or recorded."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from flightdeck.sources.rest import read_pages


def _serve(pages: dict[int, dict]) -> str:
    # Made-up endpoint pages for the test, served as files.
    root = tempfile.mkdtemp(prefix="pages-")
    for offset, body in pages.items():
        with open(os.path.join(root, f"offset{offset}.json"), "w", encoding="utf-8") as f:
            json.dump(body, f)
    return root


def _page(offset: int, total: int, n: int) -> dict:
    return {"pagination": {"limit": 2, "offset": offset, "count": n, "total": total},
            "data": [{"flight_date": "2026-05-01", "flight": {"number": str(offset + i)}} for i in range(n)]}


def test_every_page_is_fetched_once(spark):
    root = _serve({0: _page(0, 5, 2), 2: _page(2, 5, 2), 4: _page(4, 5, 1)})
    # The access key is made up for the test.
    got = read_pages(spark, f"file://{root}", "made-up-key", limit=2, run_id=7,
                     url_template="{url}/offset{offset}.json").collect()
    assert sorted(r["request_offset"] for r in got) == [0, 2, 4]
    assert {r["run_id"] for r in got} == {7} and {r["http_status"] for r in got} == {200}
    assert sum(len(json.loads(r["body"])["data"]) for r in got) == 5


def test_missing_page_raises_or_is_recorded(spark):
    root = _serve({0: _page(0, 5, 2), 4: _page(4, 5, 1)})
    with pytest.raises(Exception):
        read_pages(spark, f"file://{root}", "made-up-key", limit=2,
                   url_template="{url}/offset{offset}.json").collect()
    got = read_pages(spark, f"file://{root}", "made-up-key", limit=2, errors="record",
                     url_template="{url}/offset{offset}.json").collect()
    assert {r["request_offset"]: r["http_status"] for r in got} == {0: 200, 2: 404, 4: 200}
    assert [r["body"] for r in got if r["request_offset"] == 2] == [None]


def test_several_runs_in_one_read(spark):
    a = _serve({0: _page(0, 2, 2)})
    b = _serve({0: _page(0, 3, 2), 2: _page(2, 3, 1)})
    runs = json.dumps([{"run_id": 1, "url": f"file://{a}", "total": 2}, {"run_id": 2, "url": f"file://{b}", "total": 3}])
    got = read_pages(spark, None, "made-up-key", limit=2, runs=runs, url_template="{url}/offset{offset}.json")
    assert sorted((r["run_id"], r["request_offset"]) for r in got.collect()) == [(1, 0), (2, 0), (2, 2)]


def test_named_pages_are_fetched_in_ranges(spark):
    root = _serve({0: _page(0, 9, 2), 4: _page(4, 9, 2), 8: _page(8, 9, 1)})
    runs = json.dumps([{"run_id": 3, "url": f"file://{root}", "offsets": [0, 4, 8]}])
    got = read_pages(spark, None, "made-up-key", limit=2, runs=runs, pages_per_task=2, url_template="{url}/offset{offset}.json")
    assert sorted(r["request_offset"] for r in got.collect()) == [0, 4, 8]
    assert got.rdd.getNumPartitions() == 2
