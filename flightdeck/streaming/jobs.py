"""Streaming jobs run once over a table folder: everything landed is processed, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.plans.history import FLIGHT_KEY
from flightdeck.schemas import FEED_COLUMNS
from flightdeck.session import scratch_path
from flightdeck.streaming import feed_streams as fs

FEED = "flight_feed.parque[t]"  # a file or a folder: as a pattern, Spark streams both


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return fs.feed_stream(spark, f"{base_dir}/{FEED}")


def stream_flight_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows landed exactly once by the de-duplicating stream."""
    out = scratch_path(spark, "stream-dedup")
    fs.land_distinct_rows(_feed(spark, base_dir), f"{out}/rows", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/rows").select(*FEED_COLUMNS)


def stream_latest_flight_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state table the streaming upsert keeps."""
    out = scratch_path(spark, "stream-state")
    fs.maintain_current_state(_feed(spark, base_dir), f"{out}/state", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/state").select(
        *FLIGHT_KEY, "observed_at", "flight_status", "departure_delay", "departure_actual")


def stream_hourly_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly observation windows per departure code: rows, reported delays, mean delay."""
    out = scratch_path(spark, "stream-hourly")
    fs.maintain_hourly_delay(_feed(spark, base_dir), f"{out}/hourly", f"{out}/checkpoint").awaitTermination()
    return fs.read_hourly_delay(spark, f"{out}/hourly")


def stream_run_progress_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: rows, observation span and flight dates, from the streaming rollup."""
    out = scratch_path(spark, "stream-runs")
    fs.maintain_run_progress(_feed(spark, base_dir), f"{out}/runs", f"{out}/checkpoint").awaitTermination()
    return fs.read_run_progress(spark, f"{out}/runs")


def stream_late_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows diverted from the hourly aggregates, with how late each landed."""
    out = scratch_path(spark, "stream-late")
    fs.divert_late_rows(_feed(spark, base_dir), out, f"{out}/checkpoint").awaitTermination()
    return fs.read_late_rows(spark, out).select(*FEED_COLUMNS, F.col("batch_id"))


STREAM_HOURLY_DELAY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, observed_at::TIMESTAMP) AS window_start, departure_iata, count(*) AS row_count,
       count(departure_delay) AS reported, avg(departure_delay) AS mean_delay
FROM flight_feed GROUP BY ALL
"""

STREAM_RUN_PROGRESS_SQL = """
SELECT run_id, count(*) AS row_count, min(observed_at)::TIMESTAMP AS first_observed,
       max(observed_at)::TIMESTAMP AS last_observed, count(DISTINCT flight_date) AS flight_dates
FROM flight_feed GROUP BY run_id
"""

STREAM_LATEST_FLIGHT_STATE_SQL = """
SELECT flight_date, departure_iata, airline_name, flight_number,
       arg_max_null(observed_at, k)::TIMESTAMP AS observed_at, arg_max_null(flight_status, k) AS flight_status,
       arg_max_null(departure_delay, k) AS departure_delay, arg_max_null(departure_actual, k) AS departure_actual
FROM (SELECT *, (observed_at, flight_status IS NOT NULL, flight_status, departure_actual IS NOT NULL, departure_actual,
                 departure_delay IS NOT NULL, departure_delay, arrival_scheduled IS NOT NULL, arrival_scheduled, run_id) AS k
      FROM flight_feed) GROUP BY ALL
"""

STREAM_FLIGHT_DEDUP_SQL = "SELECT DISTINCT * FROM flight_feed"
