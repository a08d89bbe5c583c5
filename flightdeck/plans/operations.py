"""Operational reports beyond the core set: route-hour delays, codeshare shares, landing lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.functions.times import clock_hour
from flightdeck.plans import sqlparts as q
from flightdeck.sources.tables import read_feed, read_responses

LATE_LANDING_HOURS = 6


def delay_by_route_hour(feed: DataFrame) -> DataFrame:
    """Mean whole-minute delay (unreported as zero) per route and scheduled departure hour.

    Rows whose scheduled departure does not parse are left out.
    """
    return (feed.select("departure_iata", "arrival_iata", clock_hour("departure_scheduled").alias("hour"),
                        rules.whole_minute_delay().alias("delay"))
            .where(F.col("hour").isNotNull())
            .groupBy("departure_iata", "arrival_iata", "hour")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay")))


DELAY_BY_ROUTE_HOUR_SQL = f"""
SELECT departure_iata, arrival_iata, CAST(hour({q.ts('departure_scheduled')}) AS INTEGER) AS hour,
       count(*) AS flights, avg({q.delay_rounded()}) AS avg_delay
FROM flight_feed WHERE {q.ts('departure_scheduled')} IS NOT NULL GROUP BY ALL
"""


def codeshare_share_by_airport(feed: DataFrame) -> DataFrame:
    """Per departure airport: rows, codeshare rows and their share."""
    return (feed.groupBy("departure_iata")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("flight_codeshared_airline_name").isNotNull()).alias("codeshare_rows"))
            .withColumn("codeshare_share", F.col("codeshare_rows") / F.col("flights")))


CODESHARE_SHARE_BY_AIRPORT_SQL = """
SELECT departure_iata, count(*) AS flights,
       count(*) FILTER (WHERE flight_codeshared_airline_name IS NOT NULL) AS codeshare_rows,
       count(*) FILTER (WHERE flight_codeshared_airline_name IS NOT NULL) / count(*) AS codeshare_share
FROM flight_feed GROUP BY departure_iata
"""


def run_landing_lag(feed: DataFrame, responses: DataFrame, late_hours: int = LATE_LANDING_HOURS) -> DataFrame:
    """Per extract run: rows, the run's first fetch, the longest wait from observation to
    that fetch, and rows observed more than ``late_hours`` before it.

    Runs without a landed response keep their row count; the other values are null.

    Feed rows are first counted per (run, observation time), so the join to
    the per-run fetch times moves one row per distinct observation.
    """
    fetches = responses.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    per_obs = feed.groupBy("run_id", "observed_at").agg(F.count(F.lit(1)).alias("n"))
    lag_hours = (F.unix_micros("first_fetch") - F.unix_micros("observed_at")) / F.lit(3.6e9)
    return (per_obs.join(fetches, "run_id", "left")
            .groupBy("run_id", "first_fetch")
            .agg(F.sum("n").alias("row_count"), F.max(lag_hours).alias("max_lag_hours"),
                 F.sum(F.when(lag_hours > late_hours, F.col("n")).when(lag_hours.isNotNull(), 0)).alias("late_rows"))
            .select("run_id", "row_count", "first_fetch", "max_lag_hours", "late_rows"))


RUN_LANDING_LAG_SQL = """
WITH f AS (SELECT run_id, min(fetched_at) AS first_fetch FROM api_responses GROUP BY run_id)
SELECT r.run_id, count(*) AS row_count, f.first_fetch::TIMESTAMP AS first_fetch,
       max((epoch_us(f.first_fetch) - epoch_us(r.observed_at)) / 3.6e9) AS max_lag_hours,
       CASE WHEN f.first_fetch IS NOT NULL THEN
         CAST(count(*) FILTER (WHERE (epoch_us(f.first_fetch) - epoch_us(r.observed_at)) / 3.6e9 > 6) AS BIGINT)
       END AS late_rows
FROM flight_feed r LEFT JOIN f USING (run_id) GROUP BY r.run_id, f.first_fetch
"""


def delay_by_route_hour_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and scheduled departure hour: rows and mean delay."""
    return delay_by_route_hour(read_feed(spark, base_dir))


def codeshare_share_by_airport_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure code: rows, codeshare rows and their share."""
    return codeshare_share_by_airport(read_feed(spark, base_dir))


def run_landing_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract run: rows, first fetch, longest observation-to-fetch wait, rows over six hours late."""
    return run_landing_lag(read_feed(spark, base_dir), read_responses(spark, base_dir))
