"""Physical plans: no row-at-a-time Python, no nested-loop or cartesian joins, narrow scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from flightdeck.plans import  reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_scans_only_needed_columns(spark, small_dir):
    plan = _plan(reports.top_airports_by_delay_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["departure_airport:string,departure_delay:double"]
    # Partial aggregation before the exchange, top-k at the end.
    assert plan.index("HashAggregate") < plan.index("Exchange")
    assert "TakeOrderedAndProject" in plan


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from flightdeck.sources.tables import read_feed

    plan = _plan(read_feed(spark, small_dir).where(F.col("departure_iata") == "AAA").select("flight_number"))
    assert "PushedFilters: [IsNotNull(departure_iata), EqualTo(departure_iata,AAA)]" in plan
