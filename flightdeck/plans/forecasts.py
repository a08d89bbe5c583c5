"""How good departure forecasts are: the provider's estimates, and delays predicted from the timetable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.times import clock_hour, time_seconds
from flightdeck.operators import delay_model
from flightdeck.plans import sqlparts as q
from flightdeck.plans.history import FLIGHT_KEY
from flightdeck.session import scratch_path, stage
from flightdeck.sources.tables import read_feed

PREDICTED_DATES = 7


def newest(value: Column) -> Column:
    """A flight's ``value`` from its newest poll that has one; ties go to the largest."""
    return F.max(F.when(value.isNotNull(), F.struct("observed_at", value.alias("value"))))["value"]


def estimate_accuracy(feed: DataFrame) -> DataFrame:
    """Per departure airport: how far estimated and scheduled departures miss the actual ones, in minutes.

    A forecast is one poll's estimate for a flight still scheduled; repeated
    rows count once. Times are compared in whole seconds, so sums are exact.
    """
    times = feed.select(*FLIGHT_KEY, "observed_at", "flight_status", time_seconds("departure_actual").alias("actual"),
                        time_seconds("departure_estimated").alias("estimated"), time_seconds("departure_scheduled").alias("scheduled"))
    departed = times.where("actual is not null").groupBy(*FLIGHT_KEY).agg(newest(F.col("actual")).alias("actual"))
    forecasts = (times.where("flight_status = 'scheduled' and estimated is not null and scheduled is not null")
                 .select(*FLIGHT_KEY, "observed_at", "estimated", "scheduled").distinct())
    same = reduce(lambda a, b: a & b, [forecasts[c].eqNullSafe(departed[c]) for c in FLIGHT_KEY])
    missed = forecasts.join(departed, same).select(
        forecasts["departure_iata"], (F.col("actual") - F.col("estimated")).alias("error"),
        F.abs(F.col("actual") - F.col("scheduled")).alias("timetable_error"))

    def minutes(seconds: Column) -> Column:
        return F.sum(seconds) / (F.count(F.lit(1)) * 60)
    return (missed.groupBy("departure_iata")
            .agg(F.count(F.lit(1)).alias("forecasts"), minutes(F.col("error")).alias("mean_error"),
                 minutes(F.abs("error")).alias("mean_abs_error"), minutes(F.col("timetable_error")).alias("timetable_abs_error")))


ESTIMATE_ACCURACY_SQL = f"""
WITH t AS (
  SELECT flight_date, departure_iata, airline_name, flight_number, observed_at, flight_status, {q.ts('departure_actual')} AS actual,
         {q.ts('departure_estimated')} AS estimated, {q.ts('departure_scheduled')} AS scheduled FROM flight_feed),
departed AS (
  SELECT flight_date, departure_iata, airline_name, flight_number, arg_max(actual, (observed_at, actual)) AS actual
  FROM t WHERE actual IS NOT NULL GROUP BY ALL),
forecasts AS (
  SELECT DISTINCT flight_date, departure_iata, airline_name, flight_number, observed_at, estimated, scheduled
  FROM t WHERE flight_status = 'scheduled' AND estimated IS NOT NULL AND scheduled IS NOT NULL)
SELECT f.departure_iata, count(*) AS forecasts, avg(epoch(d.actual) - epoch(f.estimated)) / 60 AS mean_error,
       avg(abs(epoch(d.actual) - epoch(f.estimated))) / 60 AS mean_abs_error,
       avg(abs(epoch(d.actual) - epoch(f.scheduled))) / 60 AS timetable_abs_error
FROM forecasts f JOIN departed d ON f.flight_date IS NOT DISTINCT FROM d.flight_date
  AND f.departure_iata IS NOT DISTINCT FROM d.departure_iata AND f.airline_name IS NOT DISTINCT FROM d.airline_name
  AND f.flight_number IS NOT DISTINCT FROM d.flight_number
GROUP BY f.departure_iata
"""


def timetable(feed: DataFrame) -> DataFrame:
    """One row per marketed flight: what is known before it departs, and its last reported delay.

    Flights with the same date, airports and scheduled time are taken for one
    departure sold under several codes; those with a delay share its weight of 1.
    """
    departure = Window.partitionBy("flight_date", "departure_iata", "arrival", "scheduled")
    return (feed.groupBy(*FLIGHT_KEY)
            .agg(newest(F.col("departure_delay")).alias("delay"),
                 newest(clock_hour("departure_scheduled")).cast("string").alias("hour"),
                 newest(F.col("arrival_iata")).alias("arrival"), newest(F.col("departure_scheduled")).alias("scheduled"))
            .withColumn("weight", 1 / F.greatest(F.count("delay").over(departure), F.lit(1)))
            .withColumn("airline", F.col("airline_name")).withColumn("airport", F.col("departure_iata")))


def predict_departure_delay(feed: DataFrame, model_path: str, dates: int = PREDICTED_DATES) -> DataFrame:
    """Fit a model on all but the latest ``dates`` flight dates, store it, and predict the flights on those."""
    flights = stage(timetable(feed), "timetable")
    latest = [r[0] for r in flights.select("flight_date").distinct().orderBy(F.desc("flight_date")).limit(dates).collect()]
    first = latest[-1] if latest else None
    is_late = F.coalesce(F.col("flight_date") >= F.lit(first).cast("string"), F.lit(False))
    delay_model.fit_delay_model(flights.where(~is_late)).write.parquet(model_path)
    model = feed.sparkSession.read.parquet(model_path)
    return delay_model.predict_delay(flights.where(is_late), model).select(*FLIGHT_KEY, "delay", "predicted_delay")


def estimate_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure airport: forecasts, and the mean errors of the estimates and of the timetable."""
    return estimate_accuracy(read_feed(spark, base_dir))


def predict_departure_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight of the latest seven dates with its reported and its predicted delay."""
    return predict_departure_delay(read_feed(spark, base_dir), scratch_path(spark, "delay-model"))
