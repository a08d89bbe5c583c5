"""Streaming jobs: final results equal the batch answer, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from flightdeck.sources.tables import read_feed
from flightdeck.streaming import feed_streams as fs
from flightdeck.streaming import jobs
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_flight_dedup_job, jobs.STREAM_FLIGHT_DEDUP_SQL),
    (jobs.stream_latest_flight_state_job, jobs.STREAM_LATEST_FLIGHT_STATE_SQL),
    (jobs.stream_hourly_delay_job, jobs.STREAM_HOURLY_DELAY_SQL),
    (jobs.stream_run_progress_job, jobs.STREAM_RUN_PROGRESS_SQL),
], ids=["dedup", "state", "hourly", "runs"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck(base), sql))


def _land_in_pieces(feed, folder, pieces):
    """Split the feed into landing files, in observation order, to stream them one by one."""
    parts = feed.randomSplit([1.0] * pieces, seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(pieces)]


def test_restart_neither_loses_nor_repeats(spark, small_dir):
    feed = read_feed(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="stream-restart-")
    staged = _land_in_pieces(feed, f"{scratch}/staged", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    target, ckpt = f"{scratch}/rows", f"{scratch}/ckpt"
    state, state_ckpt = f"{scratch}/state", f"{scratch}/state_ckpt"
    for i, piece in enumerate(staged):
        # Land one more piece, then run (and stop) the stream again.
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"p{i}-{name}"))
        fs.land_distinct_rows(fs.feed_stream(spark, landing), target, ckpt).awaitTermination()
        fs.maintain_current_state(fs.feed_stream(spark, landing, max_files_per_trigger=1),
                                  state, state_ckpt).awaitTermination()
    got = spark.read.parquet(target)
    assert_same_rows(spark_rows(got), spark_rows(feed.distinct()))
    from flightdeck.plans.history import current_state
    assert_same_rows(spark_rows(spark.read.parquet(state).select(*current_state(feed).columns)),
                     spark_rows(current_state(feed)))


def _link_files(src, landing, prefix):
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(landing, f"{prefix}-{name}"))


def test_late_rows_are_diverted(spark, small_dir):
    out = tempfile.mkdtemp(prefix="late-")
    feed = read_feed(spark, small_dir)
    landing = f"{out}/landing"
    os.makedirs(landing)
    # Two landings: the second holds rows observed long before the first's newest.
    ordered = feed.orderBy("observed_at")
    n = feed.count()
    ordered.offset(n // 2).coalesce(1).write.parquet(f"{out}/staged/a")
    ordered.limit(n // 2).coalesce(1).write.parquet(f"{out}/staged/b")
    _link_files(f"{out}/staged/a", landing, "a")
    fs.divert_late_rows(fs.feed_stream(spark, landing), f"{out}/t", f"{out}/ckpt").awaitTermination()
    _link_files(f"{out}/staged/b", landing, "b")
    fs.divert_late_rows(fs.feed_stream(spark, landing), f"{out}/t", f"{out}/ckpt").awaitTermination()
    late = fs.read_late_rows(spark, f"{out}/t")
    on_time = fs.read_on_time_hourly(spark, f"{out}/t")
    assert late.count() > 0
    assert late.count() + on_time.agg({"row_count": "sum"}).first()[0] == n


def test_late_rows_within_one_landing_match_brute_force(spark, small_dir):
    import pandas as pd

    out = tempfile.mkdtemp(prefix="late-one-")
    landing = f"{out}/landing"
    os.makedirs(landing)
    feed = read_feed(spark, small_dir)
    # One landing file whose row order is the landing order.
    feed.coalesce(1).write.parquet(f"{out}/staged")
    _link_files(f"{out}/staged", landing, "a")
    fs.divert_late_rows(fs.feed_stream(spark, landing), f"{out}/t", f"{out}/ckpt").awaitTermination()
    rows = spark.read.parquet(f"{out}/staged").select("observed_at").toPandas()["observed_at"]
    seen = rows.cummax().shift(1)
    want = int((rows < seen - pd.Timedelta(hours=6)).sum())
    late = fs.read_late_rows(spark, f"{out}/t")
    assert late.count() == want
    on_time = fs.read_on_time_hourly(spark, f"{out}/t").agg({"row_count": "sum"}).first()[0]
    assert on_time + want == feed.count()


def test_jobs_read_a_table_folder_exactly(spark, small_dir):
    """Made-up rows: one lands nine days late, two differ by a microsecond, one has an empty flight date."""
    from pyspark.sql import functions as F

    base = tempfile.mkdtemp(prefix="stream-folder-")
    feed = read_feed(spark, small_dir)
    row = feed.where("departure_delay is not null").limit(1)
    odd = (row.withColumn("observed_at", F.expr("observed_at + INTERVAL 1 MICROSECOND"))
           .unionByName(row.withColumn("observed_at", F.expr("observed_at - INTERVAL 9 DAYS")))
           .unionByName(row.withColumn("flight_date", F.lit(""))).unionByName(row))
    feed.unionByName(odd).repartition(3).write.parquet(f"{base}/flight_feed.parquet")
    whole = spark.read.parquet(f"{base}/flight_feed.parquet")
    assert_same_rows(spark_rows(jobs.stream_flight_dedup_job(spark, base)), spark_rows(whole.distinct()))
    assert jobs.stream_hourly_delay_job(spark, base).agg({"row_count": "sum"}).first()[0] == whole.count()
    state = jobs.stream_latest_flight_state_job(spark, base)
    assert dict(state.dtypes)["flight_date"] == "string"
    assert state.where("flight_date = ''").count() == 1
