"""Dimension, registry, load-bookkeeping and poll-history jobs against expected-result SQL."""

from __future__ import annotations

import os

import pytest

from flightdeck.plans import history, warehouse
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (warehouse.surrogate_ids_job, warehouse.SURROGATE_IDS_SQL),
    (warehouse.link_dimensions_job, warehouse.LINK_DIMENSIONS_SQL),
    (warehouse.link_arrival_airports_job, warehouse.LINK_ARRIVAL_AIRPORTS_SQL),
    (warehouse.merge_airports_job, warehouse.MERGE_AIRPORTS_SQL),
    (warehouse.merge_airlines_job, warehouse.MERGE_AIRLINES_SQL),
    (warehouse.check_constraints_job, warehouse.CHECK_CONSTRAINTS_SQL),
    (warehouse.registry_duplicates_job, warehouse.REGISTRY_DUPLICATES_SQL),
    (warehouse.join_airport_flights_job, warehouse.JOIN_AIRPORT_FLIGHTS_SQL),
    (warehouse.join_departure_detail_job, warehouse.JOIN_DEPARTURE_DETAIL_SQL),
    (warehouse.airline_code_conflicts_job, warehouse.AIRLINE_CODE_CONFLICTS_SQL),
    (warehouse.restart_pending_loads_job, warehouse.RESTART_PENDING_LOADS_SQL),
    (warehouse.duplicate_load_runs_job, warehouse.DUPLICATE_LOAD_RUNS_SQL),
    (warehouse.write_flights_by_date_job, warehouse.WRITE_FLIGHTS_BY_DATE_SQL),
    (history.latest_flight_state_job, history.LATEST_FLIGHT_STATE_SQL),
    (history.status_transitions_job, history.STATUS_TRANSITIONS_SQL),
    (history.cancellation_rate_by_airline_job, history.CANCELLATION_RATE_BY_AIRLINE_SQL),
    (history.gate_changes_job, history.GATE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def test_merge_airlines_is_idempotent(spark, small_dir):
    from flightdeck.operators.dimensions import merged_airlines
    from flightdeck.sources.tables import read_airline_registry, read_feed

    feed = read_feed(spark, small_dir)
    once = merged_airlines(feed, read_airline_registry(spark, small_dir))
    twice = merged_airlines(feed, once)
    assert twice.count() == once.count()
    assert once.count() > read_airline_registry(spark, small_dir).count()


def test_current_state_merge_law(spark, small_dir):
    import tempfile

    from flightdeck.plans.history import current_state, merge_current_state
    from flightdeck.sources.tables import read_feed

    feed = read_feed(spark, small_dir)
    first, second = feed.randomSplit([0.5, 0.5], seed=11)
    path = tempfile.mkdtemp(prefix="state-") + "/state"
    merge_current_state(first, path)
    merged = merge_current_state(second, path)
    assert_same_rows(spark_rows(merged), spark_rows(current_state(feed)))
    again = merge_current_state(second, path)
    assert_same_rows(spark_rows(again), spark_rows(current_state(feed)))


def test_write_by_date_replaces_only_written_partitions(spark, small_dir):
    import tempfile

    from pyspark.sql import functions as F

    from flightdeck.plans.warehouse import write_flights_by_date
    from flightdeck.sources.tables import read_feed

    feed = read_feed(spark, small_dir)
    path = tempfile.mkdtemp(prefix="by-date-") + "/flights"
    may, june = feed.where(F.col("flight_date") < "2026-06-01"), feed.where(F.col("flight_date") >= "2026-06-01")
    write_flights_by_date(feed, path)
    # Rewrite June with only its first half: May stays, June days hold just the new rows.
    half = june.where(F.col("flight_date") < "2026-06-16")
    counts = {r["flight_date"].isoformat(): r["row_count"] for r in write_flights_by_date(half, path).collect()
              if r["flight_date"] is not None}
    may_counts = {r[0]: r[1] for r in may.groupBy("flight_date").count().collect()}
    for day, n in may_counts.items():
        assert counts[day] == n
    half_counts = {r[0]: r[1] for r in half.groupBy("flight_date").count().collect()}
    for day, n in half_counts.items():
        assert counts[day] == n
    late_june = {r[0] for r in june.where(F.col("flight_date") >= "2026-06-16").select("flight_date").collect()}
    for day in late_june:
        assert counts[day] == feed.where(F.col("flight_date") == day).count()
