"""Landed responses streamed into the flights table, over several batches and restarts."""

from __future__ import annotations

import json

from flightdeck.schemas import RESPONSE_SCHEMA
from flightdeck.session import scratch_path
from flightdeck.sources.tables import read_responses
from flightdeck.streaming import page_loads as loads
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def test_all_landed_responses_match_sql(spark, mid_dir):
    assert_same_rows(spark_rows(loads.stream_etl_job(spark, mid_dir)), duck_rows(duck(mid_dir), loads.STREAM_ETL_SQL))


def test_batches_and_restarts_change_nothing(spark, mid_dir):
    out = scratch_path(spark, "page-loads")
    rows = read_responses(spark, mid_dir)
    for part in range(3):  # landed in any order, with a stop after each part
        rows.where(f"pmod(xxhash64(response_id), 3) = {part}").repartition(2).write.mode("append").parquet(f"{out}/landing")
        stream = loads.response_stream(spark, f"{out}/landing", max_files_per_trigger=1)
        loads.maintain_flights(stream, f"{out}/warehouse", f"{out}/progress").awaitTermination()
    assert_same_rows(spark_rows(loads.read_flights(spark, f"{out}/warehouse")), duck_rows(duck(mid_dir), loads.STREAM_ETL_SQL))
    bad = spark.read.parquet(f"{out}/warehouse/quarantine")
    good = rows.count() - bad.count()
    assert bad.where("reason is null").isEmpty() and 0 < good < rows.count()


def response(at: int, day: int, records, status: int = 200, offset: int = 0):
    """A landed response with made-up flights; ``records`` are flight numbers."""
    from datetime import datetime, timezone

    body = json.dumps({"data": [{"flight": {"number": n}} for n in records]}) if records is not None else None
    return (at, 1, datetime(2026, 5, day, tzinfo=timezone.utc), offset, status, body)


def test_the_newest_copy_of_a_page_wins_whenever_it_lands(spark):
    out = scratch_path(spark, "page-copies")

    def land(*rows) -> list:
        spark.createDataFrame(list(rows), RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/landing")
        stream = loads.response_stream(spark, f"{out}/landing")
        loads.maintain_flights(stream, out, f"{out}/progress").awaitTermination()
        return sorted((r["request_offset"], r["record_index"], r["flight_number"]) for r in loads.read_flights(spark, out).collect())

    assert land(response(1, 2, ["7", "8", None]), response(2, 2, ["9"], offset=100)) == [(0, 0, "7"), (0, 1, "8"), (0, 2, "0"), (100, 0, "9")]
    assert land(response(3, 1, ["older"]), response(4, 3, None, status=500)) == [(0, 0, "7"), (0, 1, "8"), (0, 2, "0"), (100, 0, "9")]
    assert land(response(5, 4, ["newer"])) == [(0, 0, "newer"), (100, 0, "9")]
    assert land(response(6, 5, []), response(7, 5, [], offset=100)) == []  # the pages are known to be empty now
    assert land(response(8, 4, ["late"])) == []


def test_nothing_landed_gives_no_flights(spark):
    assert loads.read_flights(spark, scratch_path(spark, "no-loads")).isEmpty()
