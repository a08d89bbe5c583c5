"""Cleaning-stage jobs: each fill rule, parsing, duration and profiling, over the feed.

The per-rule outputs show exactly what one rule does to every feed row
(repeats kept), which is how the rules are checked one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.operators import cleaning, duration, profile
from flightdeck.plans import sqlparts as q
from flightdeck.schemas import FEED_COLUMNS
from flightdeck.sources.tables import read_feed


def _job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_feed(spark, base_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


fill_unknown_job = _job(cleaning.fill_unknown_view)
FILL_UNKNOWN_SQL = """
SELECT coalesce(flight_status, 'unknown') AS flight_status,
       coalesce(departure_terminal, 'unknown') AS departure_terminal,
       coalesce(arrival_terminal, 'unknown') AS arrival_terminal,
       coalesce(departure_gate, 'unknown') AS departure_gate,
       coalesce(arrival_gate, 'unknown') AS arrival_gate,
       coalesce(arrival_baggage, 'unknown') AS arrival_baggage
FROM flight_feed
"""

fill_zero_job = _job(cleaning.fill_zero_view)
FILL_ZERO_SQL = """
SELECT coalesce(departure_delay, 0.0) AS departure_delay, coalesce(flight_number, '0') AS flight_number
FROM flight_feed
"""

fill_actual_departure_job = _job(cleaning.fill_actual_departure_view)
FILL_ACTUAL_DEPARTURE_SQL = f"""
SELECT flight_status, {q.ts('departure_scheduled')} AS departure_scheduled,
       {q.actual_filled()} AS departure_actual
FROM flight_feed
"""

fill_runway_times_job = _job(cleaning.fill_runway_times_view)
FILL_RUNWAY_TIMES_SQL = f"""
SELECT flight_status, {q.actual_filled()} AS departure_actual,
       coalesce({q.ts('departure_estimated_runway')},
                CASE WHEN flight_status = 'active' THEN {q.actual_filled()} END) AS departure_estimated_runway,
       coalesce({q.ts('departure_actual_runway')},
                CASE WHEN flight_status = 'active' THEN {q.actual_filled()} END) AS departure_actual_runway
FROM flight_feed
"""

fill_codeshare_job = _job(cleaning.fill_codeshare_view)
FILL_CODESHARE_SQL = """
SELECT coalesce(flight_codeshared_airline_name, 'N/A') AS flight_codeshared_airline_name,
       coalesce(flight_codeshared_airline_iata, 'N/A') AS flight_codeshared_airline_iata,
       coalesce(flight_codeshared_airline_icao, 'N/A') AS flight_codeshared_airline_icao,
       coalesce(flight_codeshared_flight_number, 'N/A') AS flight_codeshared_flight_number,
       coalesce(flight_codeshared_flight_iata, 'N/A') AS flight_codeshared_flight_iata,
       coalesce(flight_codeshared_flight_icao, 'N/A') AS flight_codeshared_flight_icao
FROM flight_feed
"""

fill_arrival_timezone_job = _job(cleaning.fill_arrival_timezone_view)
FILL_ARRIVAL_TIMEZONE_SQL = """
SELECT arrival_iata, coalesce(arrival_timezone, arrival_iata) AS arrival_timezone FROM flight_feed
"""

fill_flight_codes_job = _job(cleaning.fill_flight_codes_view)
FILL_FLIGHT_CODES_SQL = """
SELECT coalesce(flight_number, '0') AS flight_number,
       coalesce(flight_iata, flight_icao, flight_number, '0') AS flight_iata,
       coalesce(flight_icao, flight_iata, flight_number, '0') AS flight_icao
FROM flight_feed
"""

fill_arrival_airport_job = _job(cleaning.fill_arrival_airport_view)
FILL_ARRIVAL_AIRPORT_SQL = """
SELECT arrival_iata, coalesce(arrival_airport, flight_number, '0') AS arrival_airport FROM flight_feed
"""

fill_airline_codes_job = _job(cleaning.fill_airline_codes_view)
FILL_AIRLINE_CODES_SQL = """
SELECT airline_name, coalesce(airline_iata, airline_icao, airline_name) AS airline_iata,
       coalesce(airline_icao, airline_iata, airline_name) AS airline_icao
FROM flight_feed
"""

parse_datetimes_job = _job(cleaning.parse_datetimes_view)
PARSE_DATETIMES_SQL = f"""
SELECT DISTINCT text, {q.ts('text')} AS value
FROM (SELECT unnest([departure_scheduled, departure_estimated, departure_actual,
                     departure_estimated_runway, departure_actual_runway, arrival_scheduled]) AS text
      FROM flight_feed)
WHERE text IS NOT NULL
"""

flight_duration_job = _job(duration.flight_duration_pairs)
FLIGHT_DURATION_SQL = f"""
SELECT DISTINCT departure_scheduled, arrival_scheduled, {q.duration_hours()} AS duration_hours
FROM flight_feed
"""

impute_mean_duration_job = _job(duration.impute_mean_duration)
IMPUTE_MEAN_DURATION_SQL = f"""
SELECT avg({q.duration_hours()}) AS mean_duration,
       count(*) FILTER (WHERE {q.duration_hours()} IS NULL) AS rows_imputed
FROM flight_feed
"""


def conform_types(feed: DataFrame) -> DataFrame:
    """Each distinct duration and delay value with its stored whole-number form.

    Halves round away from zero (0.5 -> 1, 2.5 -> 3); null stays null.
    """
    with_dur = duration.with_duration(feed)
    values = with_dur.select(F.explode(F.array(
        F.struct(F.lit("flight_duration").alias("kind"), F.col("flight_duration").alias("value")),
        F.struct(F.lit("delay").alias("kind"), rules.delay_or_zero().alias("value")),
    )).alias("v")).select("v.kind", "v.value").distinct()
    return values.withColumn("stored", rules.round_half_away(F.col("value")).cast("int"))


conform_types_job = _job(conform_types)
CONFORM_TYPES_SQL = f"""
WITH {q.stored_duration_cte()}
SELECT kind, value, CAST(round(value) AS INTEGER) AS stored FROM (
  SELECT DISTINCT 'flight_duration' AS kind, duration AS value FROM d
  UNION
  SELECT DISTINCT 'delay', coalesce(departure_delay, 0.0) FROM flight_feed)
"""

null_profile_job = _job(profile.null_profile)
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS column_position, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM flight_feed"
    for i, c in enumerate(FEED_COLUMNS))


def empty_feed_columns(feed: DataFrame) -> DataFrame:
    """Feed columns null in every row that cleaning would drop (required ones are kept)."""
    return profile.empty_columns(feed)


drop_empty_columns_job = _job(empty_feed_columns)
DROP_EMPTY_COLUMNS_SQL = f"""
SELECT column_name, column_position FROM ({NULL_PROFILE_SQL})
WHERE row_count > 0 AND null_count = row_count
  AND column_name NOT IN ('flight_date', 'flight_status', 'departure_delay', 'flight_number',
      'departure_scheduled', 'departure_estimated', 'departure_actual', 'departure_estimated_runway',
      'departure_actual_runway', 'arrival_scheduled')
"""

drop_duplicates_job = _job(profile.drop_duplicates)
DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM flight_feed"
