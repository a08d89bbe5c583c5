"""Reports over the flat feed: status, delays, durations, traffic and codeshares.

Every row of the feed counts (repeats and codeshare rows included) unless a
report says otherwise. Grouping keys are used exactly as given, and a null
key is a group of its own. Top-ten reports break ties by the key ascending
with nulls last, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions import rules
from flightdeck.functions.times import clock_hour, parse_date, time_seconds, zone_offset_hours
from flightdeck.plans import sqlparts as q
from flightdeck.sources.tables import read_feed

TOP_N = 10


def _top(df: DataFrame, value: str, key: str, n: int = TOP_N) -> DataFrame:
    """The n rows with the highest ``value``, ties by ``key`` ascending, nulls last.

    Planned as a per-partition top-n merged in one task, so at most
    n x partitions rows move.
    """
    return df.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last()).limit(n)


def _active_percentage_value() -> Column:
    """Whole percent of rows whose status is exactly 'active', truncated; null without rows."""
    return F.expr("(count_if(flight_status = 'active') * 100) div nullif(count(*), 0)")


# --- status -----------------------------------------------------------------

def active_percentage(feed: DataFrame) -> DataFrame:
    """Share of rows whose status is exactly 'active', truncated to a whole percent."""
    return feed.agg(_active_percentage_value().cast("bigint").alias("percentage_status"))


ACTIVE_PERCENTAGE_SQL = """
SELECT CAST((count(*) FILTER (WHERE flight_status = 'active') * 100) // nullif(count(*), 0) AS BIGINT)
       AS percentage_status
FROM flight_feed
"""


def status_share(feed: DataFrame) -> DataFrame:
    """The active percentage and its complement, labelled active and scheduled.

    The complement keeps the label 'scheduled' whatever other statuses it holds,
    as the status chart shows it.
    """
    p = active_percentage(feed)
    return p.select(F.explode(F.array(
        F.struct(F.lit("active").alias("label"), F.col("percentage_status").alias("percentage")),
        F.struct(F.lit("scheduled").alias("label"),
                 (F.lit(100) - F.col("percentage_status")).alias("percentage")),
    )).alias("s")).select("s.label", F.col("s.percentage").cast("bigint").alias("percentage"))


STATUS_SHARE_SQL = f"""
WITH p AS ({ACTIVE_PERCENTAGE_SQL})
SELECT 'active' AS label, percentage_status AS percentage FROM p
UNION ALL
SELECT 'scheduled', CAST(100 - percentage_status AS BIGINT) FROM p
"""


def daily_status_counts(feed: DataFrame) -> DataFrame:
    """Rows per flight date and status, with each status's share of its date."""
    counts = (feed.groupBy(parse_date("flight_date").alias("flight_date"),
                           rules.status_or_unknown().alias("flight_status"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    per_date = Window.partitionBy("flight_date")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(per_date))


DAILY_STATUS_COUNTS_SQL = f"""
SELECT flight_date, flight_status, row_count,
       row_count / sum(row_count) OVER (PARTITION BY flight_date) AS share
FROM (SELECT {q.date('flight_date')} AS flight_date,
             coalesce(flight_status, 'unknown') AS flight_status, count(*) AS row_count
      FROM flight_feed GROUP BY ALL)
"""


# --- delays -----------------------------------------------------------------

def top_airports_by_delay(feed: DataFrame) -> DataFrame:
    """Ten departure airports with the highest mean whole-minute delay (unreported = 0)."""
    means = (feed.groupBy("departure_airport")
             .agg(F.avg(rules.whole_minute_delay()).alias("avg_delay"))
             .where(F.col("avg_delay") > 0))
    return _top(means, "avg_delay", "departure_airport")


TOP_AIRPORTS_BY_DELAY_SQL = f"""
SELECT departure_airport, avg({q.delay_rounded()}) AS avg_delay
FROM flight_feed GROUP BY departure_airport
HAVING avg({q.delay_rounded()}) > 0
ORDER BY avg_delay DESC, departure_airport ASC NULLS LAST LIMIT 10
"""


def delay_whole_minutes(feed: DataFrame) -> DataFrame:
    """The top-ten delay report with means truncated toward zero for display."""
    return top_airports_by_delay(feed).select(
        "departure_airport", F.col("avg_delay").cast("int").alias("avg_delay"))


DELAY_WHOLE_MINUTES_SQL = f"""
SELECT departure_airport, CAST(trunc(avg_delay) AS INTEGER) AS avg_delay
FROM ({TOP_AIRPORTS_BY_DELAY_SQL})
"""


def top_airlines_by_delay(feed: DataFrame) -> DataFrame:
    """Ten marketing airlines with the highest mean whole-minute delay, with row counts."""
    means = (feed.groupBy("airline_name")
             .agg(F.avg(rules.whole_minute_delay()).alias("avg_delay"),
                  F.count(F.lit(1)).alias("flights"))
             .where(F.col("avg_delay") > 0))
    return _top(means, "avg_delay", "airline_name")


TOP_AIRLINES_BY_DELAY_SQL = f"""
SELECT airline_name, avg({q.delay_rounded()}) AS avg_delay, count(*) AS flights
FROM flight_feed GROUP BY airline_name
HAVING avg({q.delay_rounded()}) > 0
ORDER BY avg_delay DESC, airline_name ASC NULLS LAST LIMIT 10
"""


def _delay_by_actual_hour(feed: DataFrame) -> DataFrame:
    actual_text_hour = F.coalesce(
        clock_hour("departure_actual"),
        F.when(rules.is_active(), clock_hour("departure_scheduled")))
    return (feed.select(actual_text_hour.alias("hours"), rules.whole_minute_delay().alias("delay"))
            .where(F.col("hours").isNotNull()))


def delay_by_hour(feed: DataFrame) -> DataFrame:
    """Mean delay per hour of the (filled) actual departure, lowest mean first."""
    return (_delay_by_actual_hour(feed).groupBy("hours").agg(F.avg("delay").alias("avg_delay"))
            .orderBy("avg_delay", "hours"))


DELAY_BY_HOUR_SQL = f"""
SELECT CAST(hour({q.actual_filled()}) AS INTEGER) AS hours, avg({q.delay_rounded()}) AS avg_delay
FROM flight_feed WHERE {q.actual_filled()} IS NOT NULL
GROUP BY 1 ORDER BY avg_delay, hours
"""


def delay_by_morning_hour(feed: DataFrame) -> DataFrame:
    """Mean delay per hour of actual departure for hours 0 to 12 inclusive.

    The hour filter sits below the aggregate, so it is applied per row.
    """
    return (_delay_by_actual_hour(feed).where(F.col("hours").between(0, 12))
            .groupBy("hours").agg(F.avg("delay").alias("avg_delay"))
            .orderBy("avg_delay", "hours"))


DELAY_BY_MORNING_HOUR_SQL = f"""
SELECT CAST(hour({q.actual_filled()}) AS INTEGER) AS hours, avg({q.delay_rounded()}) AS avg_delay
FROM flight_feed WHERE hour({q.actual_filled()}) BETWEEN 0 AND 12
GROUP BY 1 ORDER BY avg_delay, hours
"""


def daily_delay_trend(feed: DataFrame) -> DataFrame:
    """Daily mean delay with a seven-day moving average over the dates present.

    The moving window runs over the per-date aggregate (one row per calendar
    day), so its single ordered partition stays small at any data size.
    """
    daily = (feed.select(parse_date("flight_date").alias("flight_date"),
                         rules.delay_or_zero().alias("delay"))
             .where(F.col("flight_date").isNotNull())
             .groupBy("flight_date")
             .agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("mean_delay")))
    day = F.unix_date("flight_date")
    last_week = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("moving_avg_7d", F.avg("mean_delay").over(last_week))


DAILY_DELAY_TREND_SQL = f"""
WITH daily AS (
  SELECT {q.date('flight_date')} AS flight_date, count(*) AS flights,
         avg(coalesce(departure_delay, 0)) AS mean_delay
  FROM flight_feed WHERE {q.date('flight_date')} IS NOT NULL GROUP BY 1)
SELECT flight_date, flights, mean_delay,
       avg(mean_delay) OVER (ORDER BY flight_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS moving_avg_7d
FROM daily
"""


def delay_percentiles_by_airport(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of reported delays per departure airport.

    Uses mergeable quantile sketches (relative rank error 1/accuracy), so a hot
    airport is summarised partially on every partition before the shuffle.
    """
    pct = F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy)
    return (feed.where(F.col("departure_delay").isNotNull())
            .groupBy("departure_iata")
            .agg(F.count(F.lit(1)).alias("reported"), pct.alias("p"))
            .select("departure_iata", "reported",
                    F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")))


def distinct_flights_approx(feed: DataFrame) -> DataFrame:
    """Rows and distinct flight IATA codes per departure airport.

    Spark plans the distinct count as a partial de-duplication of
    (airport, code) pairs on every partition, so a hot airport costs only its
    distinct codes in the shuffle and the count is exact.
    """
    return (feed.groupBy("departure_iata")
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.count_distinct("flight_iata").alias("flight_codes")))


DISTINCT_FLIGHTS_APPROX_SQL = """
SELECT departure_iata, count(*) AS exact_rows, count(DISTINCT flight_iata) AS flight_codes
FROM flight_feed GROUP BY departure_iata
"""


# --- durations --------------------------------------------------------------

def _with_stored_duration(feed: DataFrame) -> DataFrame:
    from flightdeck.operators.duration import with_duration

    return with_duration(feed)


def top_airports_by_duration(feed: DataFrame) -> DataFrame:
    """Ten departure airports with the highest mean stored whole-hour duration."""
    with_dur = _with_stored_duration(feed)
    means = (with_dur.groupBy(F.col("departure_airport").alias("airport"))
             .agg(F.avg(F.round("flight_duration", 0).cast("int")).alias("avg_duration"))
             .where(F.col("avg_duration") > 0))
    return _top(means, "avg_duration", "airport")


TOP_AIRPORTS_BY_DURATION_SQL = f"""
WITH {q.stored_duration_cte()}
SELECT departure_airport AS airport, avg(CAST(round(duration) AS INTEGER)) AS avg_duration
FROM d GROUP BY departure_airport HAVING avg(CAST(round(duration) AS INTEGER)) > 0
ORDER BY avg_duration DESC, airport ASC NULLS LAST LIMIT 10
"""


def elapsed_duration_by_route(feed: DataFrame) -> DataFrame:
    """Real elapsed scheduled time per route, correcting clock readings by their zones.

    Rows whose times do not parse or whose zone offset is unknown are left out.
    """
    dep_off = zone_offset_hours("departure_timezone")
    arr_off = zone_offset_hours("arrival_timezone")
    elapsed = ((time_seconds("arrival_scheduled") - arr_off * 3600)
               - (time_seconds("departure_scheduled") - dep_off * 3600)) / F.lit(3600.0)
    return (feed.select("departure_iata", "arrival_iata", elapsed.alias("hours"))
            .where(F.col("hours").isNotNull())
            .groupBy("departure_iata", "arrival_iata")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("hours").alias("mean_hours"),
                 F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours")))


def _offset_sql(column: str) -> str:
    return (f"(CASE WHEN {column} = 'Etc/GMT' THEN 0 "
            f"WHEN regexp_full_match({column}, 'Etc/GMT[+-]\\d{{1,2}}') "
            f"THEN -CAST(substr({column}, 8) AS INTEGER) "
            f"WHEN regexp_full_match({column}, '[+-]\\d{{1,2}}') THEN CAST({column} AS INTEGER) END)")


ELAPSED_DURATION_BY_ROUTE_SQL = f"""
WITH e AS (
  SELECT departure_iata, arrival_iata,
         ((epoch({q.ts('arrival_scheduled')}) - {_offset_sql('arrival_timezone')} * 3600)
          - (epoch({q.ts('departure_scheduled')}) - {_offset_sql('departure_timezone')} * 3600)) / 3600.0 AS hours
  FROM flight_feed)
SELECT departure_iata, arrival_iata, count(*) AS flights, avg(hours) AS mean_hours,
       min(hours) AS min_hours, max(hours) AS max_hours
FROM e WHERE hours IS NOT NULL GROUP BY ALL
"""


# --- traffic and codeshares -------------------------------------------------

def top_airports_by_flights(feed: DataFrame) -> DataFrame:
    """Ten departure IATA codes with the most rows carrying a flight code."""
    counts = (feed.groupBy(F.col("departure_iata").alias("iata"))
              .agg(F.count(rules.flight_code()).alias("flight_count")))
    return _top(counts, "flight_count", "iata")


TOP_AIRPORTS_BY_FLIGHTS_SQL = """
SELECT departure_iata AS iata, count(coalesce(flight_iata, flight_icao, flight_number, '0')) AS flight_count
FROM flight_feed GROUP BY departure_iata
ORDER BY flight_count DESC, iata ASC NULLS LAST LIMIT 10
"""


def route_traffic(feed: DataFrame) -> DataFrame:
    """Rows, flying days and marketing airlines per departure-arrival pair."""
    return (feed.groupBy("departure_iata", "arrival_iata")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("flight_date").alias("days"),
                 F.count_distinct("airline_name").alias("airlines")))


ROUTE_TRAFFIC_SQL = """
SELECT departure_iata, arrival_iata, count(*) AS row_count, count(DISTINCT flight_date) AS days,
       count(DISTINCT airline_name) AS airlines
FROM flight_feed GROUP BY ALL
"""


def _is_codeshare() -> Column:
    return F.col("flight_codeshared_airline_name").isNotNull()


def operating_flights(feed: DataFrame) -> DataFrame:
    """Collapse codeshare rows into operating flights, counting the codes each carries."""
    operating = F.upper(F.when(
        _is_codeshare(),
        F.coalesce("flight_codeshared_flight_icao", "flight_codeshared_flight_iata"),
    ).otherwise(F.coalesce("flight_icao", "flight_iata")))
    marketing = F.coalesce("flight_icao", "flight_iata", "flight_number")
    key = ["flight_date", "departure_iata", "operating_code"]
    # Two partial aggregations: per (flight, marketing code), then per flight,
    # so the distinct count needs no expanded copy of the rows.
    per_code = (feed.groupBy("flight_date", "departure_iata", operating.alias("operating_code"),
                             marketing.alias("marketing_code"))
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(_is_codeshare()).alias("cs")))
    return (per_code.groupBy(*key)
            .agg(F.sum("n").alias("row_count"), F.count("marketing_code").alias("marketing_codes"),
                 F.sum("cs").alias("codeshare_rows")))


OPERATING_FLIGHTS_SQL = """
SELECT flight_date, departure_iata,
       upper(CASE WHEN flight_codeshared_airline_name IS NOT NULL
                  THEN coalesce(flight_codeshared_flight_icao, flight_codeshared_flight_iata)
                  ELSE coalesce(flight_icao, flight_iata) END) AS operating_code,
       count(*) AS row_count,
       count(DISTINCT coalesce(flight_icao, flight_iata, flight_number)) AS marketing_codes,
       count(*) FILTER (WHERE flight_codeshared_airline_name IS NOT NULL) AS codeshare_rows
FROM flight_feed GROUP BY ALL
"""


def codeshare_partners(feed: DataFrame) -> DataFrame:
    """Per operating airline, the marketing airlines selling its flights and their rows."""
    operating = F.upper(F.coalesce("flight_codeshared_airline_icao", "flight_codeshared_airline_iata",
                                   "flight_codeshared_airline_name"))
    return (feed.where(_is_codeshare())
            .groupBy(operating.alias("operating_airline"))
            .agg(F.count_distinct("airline_name").alias("partners"),
                 F.count(F.lit(1)).alias("row_count")))


CODESHARE_PARTNERS_SQL = """
SELECT upper(coalesce(flight_codeshared_airline_icao, flight_codeshared_airline_iata,
                      flight_codeshared_airline_name)) AS operating_airline,
       count(DISTINCT airline_name) AS partners, count(*) AS row_count
FROM flight_feed WHERE flight_codeshared_airline_name IS NOT NULL GROUP BY 1
"""


# --- jobs over a table folder -------------------------------------------------

def _feed_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_feed(spark, base_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


active_percentage_job = _feed_job(active_percentage)
status_share_job = _feed_job(status_share)
daily_status_counts_job = _feed_job(daily_status_counts)
top_airports_by_delay_job = _feed_job(top_airports_by_delay)
delay_whole_minutes_job = _feed_job(delay_whole_minutes)
top_airlines_by_delay_job = _feed_job(top_airlines_by_delay)
delay_by_hour_job = _feed_job(delay_by_hour)
delay_by_morning_hour_job = _feed_job(delay_by_morning_hour)
daily_delay_trend_job = _feed_job(daily_delay_trend)
delay_percentiles_by_airport_job = _feed_job(delay_percentiles_by_airport)
distinct_flights_approx_job = _feed_job(distinct_flights_approx)
top_airports_by_duration_job = _feed_job(top_airports_by_duration)
elapsed_duration_by_route_job = _feed_job(elapsed_duration_by_route)
top_airports_by_flights_job = _feed_job(top_airports_by_flights)
route_traffic_job = _feed_job(route_traffic)
operating_flights_job = _feed_job(operating_flights)
codeshare_partners_job = _feed_job(codeshare_partners)
