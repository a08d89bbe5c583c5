"""The endpoint read as a stream, from made-up page files."""

from __future__ import annotations

import json
import os

import pytest

from flightdeck.session import scratch_path
from flightdeck.sources.rest import stream_pages
from flightdeck.streaming.rest_pages import land_pages, page_sizes, read_landed_pages


def _fill(root: str, records: int) -> None:
    """Made-up endpoint of two records a page that now holds ``records`` records."""
    os.makedirs(root, exist_ok=True)
    for offset in range(0, max(records, 1), 2):
        data = [{"flight_date": "2026-05-01"}] * min(2, records - offset)
        with open(f"{root}/offset{offset}.json", "w", encoding="utf-8") as f:
            json.dump({"pagination": {"limit": 2, "offset": offset, "total": records}, "data": data}, f)


def test_new_pages_are_read_once_across_restarts(spark):
    root = scratch_path(spark, "pages").removeprefix("file:")

    def catch_up() -> list[tuple]:
        # The access key is made up for the test.
        pages = stream_pages(spark, f"file://{root}", "made-up-key", limit=2, pages_per_task=2, url_template="{url}/offset{offset}.json")
        land_pages(pages, f"{root}-landed", f"{root}-checkpoint").awaitTermination()
        return sorted((r["request_offset"], r["record_count"]) for r in page_sizes(read_landed_pages(spark, f"{root}-landed")).collect())

    _fill(root, 0)
    assert catch_up() == []
    _fill(root, 7)
    assert catch_up() == [(0, 2), (2, 2), (4, 2)]  # the last page is still filling up
    assert catch_up() == [(0, 2), (2, 2), (4, 2)]
    _fill(root, 10)
    assert catch_up() == [(0, 2), (2, 2), (4, 2), (6, 2), (8, 2)]
    _fill(root, 14)
    os.rename(f"{root}/offset12.json", f"{root}/away.json")
    with pytest.raises(Exception):
        catch_up()
    os.rename(f"{root}/away.json", f"{root}/offset12.json")
    assert [offset for offset, _ in catch_up()] == [0, 2, 4, 6, 8, 10, 12]
