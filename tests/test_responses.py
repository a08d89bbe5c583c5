"""Response validation, flattening and run bookkeeping against expected-result SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from flightdeck.sources import responses as R
from flightdeck.sources.tables import read_responses
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (R.json_scan_job, R.JSON_SCAN_SQL),
    (R.flatten_records_job, R.FLATTEN_RECORDS_SQL),
    (R.page_retries_job, R.PAGE_RETRIES_SQL),
    (R.missing_pages_job, R.MISSING_PAGES_SQL),
    (R.run_fetch_summary_job, R.RUN_FETCH_SUMMARY_SQL),
    (R.extract_responses_job, R.EXTRACT_RESPONSES_SQL),
    (R.json_sink_job, R.JSON_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def _rows(spark, bodies):
    # Made-up responses for the test: valid, truncated, trailing text, error objects.
    data = [(i, 1, None, 0, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(data, R.RESPONSE_SCHEMA)


def test_scan_edge_bodies(spark):
    df = _rows(spark, [
        (200, '{"pagination": {"total": 3}, "data": [{"flight_date": "2026-05-01"}, {}]}'),
        (200, '{"data": [{"flight_date": "2026-05-01"'),
        (200, '{"data": []} trailing'),
        (429, '{"error": {"code": "usage_limit_reached", "message": "slow down"}}'),
        (429, '{"error": {"code": 429}}'),
        (500, None),
        (200, '[1, 2]'),
        (200, '{"data": {"not": "a list"}}'),
    ])
    got = {r["response_id"]: r for r in R.scan_responses(df).collect()}
    assert got[0]["parses"] and got[0]["record_count"] == 2 and got[0]["page_total"] == 3
    assert not got[1]["parses"] and got[1]["record_count"] is None
    assert not got[2]["parses"]
    assert got[3]["error_code"] == "usage_limit_reached"
    assert got[4]["parses"] and got[4]["error_code"] is None
    assert not got[5]["parses"] and not got[6]["parses"]
    assert got[7]["parses"] and got[7]["record_count"] is None


def test_strict_scan_fails_on_malformed_body(spark):
    df = _rows(spark, [(200, '{"data": []}'), (200, '{"data": [')])
    with pytest.raises(Exception):
        R.scan_responses(df, strict=True).collect()
    assert R.scan_responses(df.limit(1), strict=True).count() == 1


def test_unexpected_fields_finds_nested_leaves(spark):
    df = _rows(spark, [
        (200, '{"data": [{"flight_date": "d", "aircraft": {"registration": "X-1", "iata": null},'
              ' "live": null, "extra": {"deep": {"er": 1}}, "tags": [1]}]}'),
        (200, '{"data": [{"aircraft": {"registration": "Y-2"}}]}'),
        (429, '{"error": {"code": "x"}}'),
    ])
    got = {r["path"]: (r["records"], r["responses"]) for r in R.unexpected_fields(df).collect()}
    assert got == {"aircraft_registration": (2, 2), "extra_deep_er": (1, 1), "tags": (1, 1)}


def test_unexpected_fields_on_landed_responses(spark, small_dir):
    got = {r["path"] for r in R.unexpected_fields(read_responses(spark, small_dir)).collect()}
    assert "flight_date" not in got and "departure_gate" not in got


def test_json_round_trip_keeps_bodies(spark, small_dir):
    src = read_responses(spark, small_dir)
    out = tempfile.mkdtemp(prefix="landed-")
    back = R.json_sink(src, out)
    assert_same_rows(spark_rows(back), spark_rows(src))
    again = R.json_sink(src, out)
    assert again.count() == src.count()


def test_only_one_complete_object_parses(spark):
    """Made-up bodies, some deliberately broken."""
    bodies = {
        '{"data": []}': True, '\n{"data": []}\r\n': True, '{"a": 1, "a": 2}': True, "{}": True,
        '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, '{"a": 1} junk}': False, '{"a": 1},"<end>"': False,
        '{"a": [1, 2}': False, '{"a": 1': False, "[1]": False, '"{}"': False, "": False, None: False,
    }
    table = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, http_status int, body string")
    found = {r["response_id"]: r["parses"] for r in R.scan_responses(table).collect()}
    assert found == dict(enumerate(bodies.values()))


def test_unexpected_fields_reach_any_depth(spark):
    """Made-up records: a leaf ten levels down, and two ways to write one path in one record."""
    deep = '{"k":' * 9 + '{"leaf": 1}' + "}" * 9
    body = '{"data": [' + deep + ', {"x_y": 1, "x": {"y": 2}}, {"x_y": null}]}'
    table = spark.createDataFrame([(1, 200, body)], "response_id long, http_status int, body string")
    found = {r["path"]: (r["records"], r["responses"]) for r in R.unexpected_fields(table).collect()}
    assert found == {"_".join(["k"] * 9 + ["leaf"]): (1, 1), "x_y": (1, 1)}
