"""Fill rules, parsing, profiling and table projections against expected-result SQL."""

from __future__ import annotations

import os

import pytest


def test_fills_are_idempotent_and_keep_given_values(spark):
    from flightdeck.operators import cleaning as ops
    from flightdeck.schemas import FEED_SCHEMA

    # Invented rows: one all-null row, one fully given row with blank text.
    blank = {c: None for c in FEED_SCHEMA.fieldNames()}
    given = dict(blank, flight_status="Active", departure_terminal=" ", departure_gate="C7,C8",
                 flight_number="0740", departure_delay=3.0, arrival_iata="AAA")
    df = spark.createDataFrame([tuple(r[c] for c in FEED_SCHEMA.fieldNames()) for r in (blank, given)], FEED_SCHEMA)
    for op in (ops.fill_unknown, ops.fill_zero, ops.fill_codeshare, ops.fill_flight_codes,
               ops.fill_airline_codes, ops.fill_arrival_timezone):
        once = op(df)
        assert sorted(map(str, op(once).collect())) == sorted(map(str, once.collect()))
    rows = {r["flight_number"]: r for r in ops.fill_zero(ops.fill_unknown(df)).collect()}
    assert rows["0740"]["departure_gate"] == "C7,C8"
    assert rows["0740"]["departure_terminal"] == " "
    assert rows["0740"]["flight_status"] == "Active"
    assert rows["0"]["departure_delay"] == 0.0 and rows["0"]["flight_status"] == "unknown"


def test_empty_table_reports_no_empty_columns(spark):
    from flightdeck.operators.profile import empty_columns, null_profile
    from flightdeck.schemas import FEED_SCHEMA

    empty = spark.createDataFrame([], FEED_SCHEMA)
    assert empty_columns(empty).count() == 0
    assert {r["null_count"] for r in null_profile(empty).collect()} == {0}
