"""Operational reports against expected-result SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from flightdeck.plans import operations as ops
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (ops.delay_by_route_hour_job, ops.DELAY_BY_ROUTE_HOUR_SQL),
    (ops.codeshare_share_by_airport_job, ops.CODESHARE_SHARE_BY_AIRPORT_SQL),
    (ops.run_landing_lag_job, ops.RUN_LANDING_LAG_SQL),
], ids=["route_hour", "codeshare_share", "landing_lag"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def test_landing_lag_keeps_runs_without_responses(spark):
    from datetime import datetime

    from flightdeck.plans.operations import run_landing_lag

    feed = spark.createDataFrame([(1, datetime(2026, 5, 1)), (2, datetime(2026, 5, 1)), (2, datetime(2026, 5, 1))],
                                 "run_id long, observed_at timestamp")
    responses = spark.createDataFrame([(1, datetime(2026, 5, 1, 7))], "run_id long, fetched_at timestamp")
    rows = {r["run_id"]: tuple(r)[1:] for r in run_landing_lag(feed, responses).collect()}
    assert rows[1][0] == 1 and rows[1][2:] == (7.0, 1)
    assert rows[2] == (2, None, None, None)
