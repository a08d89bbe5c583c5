"""What a task or the driver holds stays bounded as tables grow: checked on plans and on small invented rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import stored_keys as keys
from flightdeck.operators.cleaning import clean_feed
from flightdeck.operators.profile import drop_duplicates
from flightdeck.plans.history import gate_changes
from flightdeck.schemas import PARSED_TIME_COLUMNS
from flightdeck.session import scratch_path
from flightdeck.sources.csv import read_csv, write_csv
from flightdeck.sources.tables import read_feed, read_loaded
from flightdeck.streaming import feed_streams as fs
from tests.test_plans import _plan


def test_query_copies_are_not_broadcast(spark, monkeypatch):
    neighbours = pytest.importorskip("flightdeck.llm.neighbours")
    plans, compared = [], neighbours.compared
    monkeypatch.setattr(neighbours, "compared", lambda met, k: plans.append(_plan(met)) or compared(met, k))
    rows = spark.range(40).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id"), F.lit(0.5)).alias("embedding"))
    assert neighbours.nearest(rows, rows.where("vec_id % 10 = 0"), 3).count() == 12
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_record_joins_are_not_broadcast(spark, small_dir):
    plan = _plan(keys.record_links(read_loaded(spark, small_dir)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_csv_files_are_bounded(spark, small_dir):
    path = scratch_path(spark, "bounded-csv")
    feed = read_feed(spark, small_dir).limit(10).coalesce(1)
    write_csv(feed, path, rows_per_file=4)
    assert len([f for f in os.listdir(path.removeprefix("file:")) if f.endswith(".csv")]) == 3
    assert read_csv(spark, path).count() == 10


def test_duplicates_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", None), ("a", None), (None, 1.0), ("A", 1.0)], "`x.y` string, z double")
    found = drop_duplicates(rows.repartition(3))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == ["('A', 1.0)", "('a', 0.0)", "('a', None)", "(None, 1.0)"]
    tree = _plan(drop_duplicates(rows)).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "Aggregate" not in tree[tree.index("Exchange"):]


def test_gate_changes_copies_no_rows(spark, small_dir):
    assert "Expand" not in _plan(gate_changes(read_feed(spark, small_dir)))


def test_late_marks_follow_landing_order_without_moving_rows(spark):
    start = datetime(2026, 5, 1)
    hours = [5, 3, None, 9, 1, 2, 20, 4, 8, 30, 7, 6]
    rows = [(i, None if h is None else start + timedelta(hours=h)) for i, h in enumerate(hours)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "id int, observed_at timestamp")
    marked = fs.newest_landed_before(batch, fs.newest_by_partition(batch))
    want, newest = {}, None
    for i, at in rows:
        want[i] = newest
        newest = max(filter(None, (newest, at)), default=None)
    assert {r["id"]: r["_seen"] for r in marked.collect()} == want
    later = fs.newest_landed_before(batch, fs.newest_by_partition(batch), start + timedelta(hours=25))
    assert min(r["_seen"] for r in later.collect()) == start + timedelta(hours=25)
    stored = spark.createDataFrame([(0, start)], "part int, newest timestamp")
    assert "hashpartitioning" not in _plan(fs.newest_landed_before(batch, stored))


def test_cleaning_parses_each_time_once(spark, small_dir):
    plan = clean_feed(read_feed(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("gettimestamp(") == len([*PARSED_TIME_COLUMNS, "flight_date"])
