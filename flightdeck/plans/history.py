"""Poll history of marketed flights: current state, status changes, cancellations, gates.

A marketed flight is (flight_date, departure_iata, airline_name,
flight_number) as given; nulls in the key group together. Every reduction
is a max/min over structs, which Spark aggregates partially on each
partition, so a flight polled many times never gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.session import checkpoint_root, scratch_path, stage
from flightdeck.sources.tables import read_feed

FLIGHT_KEY = ["flight_date", "departure_iata", "airline_name", "flight_number"]
STATE_VALUES = ["observed_at", "flight_status", "departure_delay", "departure_actual", "arrival_scheduled", "run_id"]


def current_state(rows: DataFrame) -> DataFrame:
    """One row per marketed flight: its newest observation.

    Ties on observed_at go to the largest status, then departure_actual,
    then delay (nulls lowest). The reduction is associative, so merging new
    polls into a stored state gives the same result as one run over all rows.
    """
    newest = F.max(F.struct("observed_at", "flight_status", "departure_actual", "departure_delay",
                            "arrival_scheduled", "run_id")).alias("s")
    return (rows.groupBy(*FLIGHT_KEY).agg(newest)
            .select(*FLIGHT_KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_VALUES]))


def merge_current_state(new_rows: DataFrame, state_path: str) -> DataFrame:
    """Merge new polls into the stored current-state table at ``state_path``.

    A newer observation replaces the stored row of its flight; an older one
    changes nothing. The merged state is checkpointed before it replaces the
    stored table, so the write never reads the files it overwrites.
    """
    spark = new_rows.sparkSession
    checkpoint_root(spark)
    incoming = new_rows.select(*FLIGHT_KEY, *STATE_VALUES)
    try:
        stored = spark.read.parquet(state_path).select(*FLIGHT_KEY, *STATE_VALUES)
        incoming = stored.unionByName(incoming)
    except Exception as err:  # the first merge has no stored table yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    merged = stage(current_state(incoming), "flight-state-merge")
    merged.write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path)


def latest_flight_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest poll of every marketed flight, merged into a stored state table."""
    return merge_current_state(read_feed(spark, base_dir), scratch_path(spark, "flight-state"))


LATEST_FLIGHT_STATE_SQL = """
SELECT flight_date, departure_iata, airline_name, flight_number,
       arg_max_null(observed_at, k)::TIMESTAMP AS observed_at,
       arg_max_null(flight_status, k) AS flight_status,
       arg_max_null(departure_delay, k) AS departure_delay,
       arg_max_null(departure_actual, k) AS departure_actual,
       arg_max_null(arrival_scheduled, k) AS arrival_scheduled,
       arg_max_null(run_id, k) AS run_id
FROM (SELECT *, (observed_at, flight_status IS NOT NULL, flight_status, departure_actual IS NOT NULL, departure_actual, departure_delay IS NOT NULL, departure_delay, arrival_scheduled IS NOT NULL, arrival_scheduled, run_id) AS k FROM flight_feed) GROUP BY ALL
"""


def status_transitions(feed: DataFrame) -> DataFrame:
    """Counts of status changes between successive polls of each marketed flight.

    Distinct (observed_at, status) polls are ordered per flight by time, then
    status with null first; each consecutive pair with different statuses
    (null-safe) is one transition.
    """
    # Hash-partitioning by the flight alone serves both the de-duplication
    # (its keys include the flight) and the per-flight window: one shuffle.
    polls = feed.select(*FLIGHT_KEY, "observed_at", "flight_status").repartition(*FLIGHT_KEY).distinct()
    order = Window.partitionBy(*FLIGHT_KEY).orderBy(F.col("observed_at"), F.col("flight_status").asc_nulls_first())
    steps = polls.select(F.lag("flight_status").over(order).alias("from_status"),
                         F.col("flight_status").alias("to_status"),
                         F.row_number().over(order).alias("k"))
    return (steps.where((F.col("k") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions")))


STATUS_TRANSITIONS_SQL = """
WITH polls AS (SELECT DISTINCT flight_date, departure_iata, airline_name, flight_number, observed_at, flight_status
               FROM flight_feed),
s AS (SELECT lag(flight_status) OVER w AS from_status, flight_status AS to_status, row_number() OVER w AS k
      FROM polls
      WINDOW w AS (PARTITION BY flight_date, departure_iata, airline_name, flight_number
                   ORDER BY observed_at, flight_status ASC NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions
FROM s WHERE k > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


def cancellation_rate_by_airline(feed: DataFrame) -> DataFrame:
    """Per marketing airline: flights, those whose latest status is cancelled, and the rate."""
    latest = (feed.groupBy(*FLIGHT_KEY)
              .agg(F.max(F.struct("observed_at", "flight_status")).alias("s")))
    return (latest.groupBy("airline_name")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("s.flight_status") == "cancelled").alias("cancelled"))
            .withColumn("rate", F.col("cancelled") / F.col("flights")))


CANCELLATION_RATE_BY_AIRLINE_SQL = """
WITH latest AS (SELECT airline_name, arg_max_null(flight_status, (observed_at, flight_status IS NOT NULL, flight_status)) AS status
                FROM flight_feed GROUP BY flight_date, departure_iata, airline_name, flight_number)
SELECT airline_name, count(*) AS flights, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'cancelled') / count(*) AS rate
FROM latest GROUP BY airline_name
"""


def gate_changes(feed: DataFrame) -> DataFrame:
    """Marketed flights given two or more distinct departure gates across polls.

    Polls are first reduced to the time span of each flight's gates. Polling
    times are counted on their own: counting two distinct values at once
    would copy every row for each of them and sort the copies.
    """
    gate = F.col("departure_gate")
    spans = (feed.where(gate.isNotNull()).groupBy(*FLIGHT_KEY, gate)
             .agg(F.min("observed_at").alias("since"), F.max("observed_at").alias("until")))
    # Latest poll with a gate; among ties the smallest gate.
    latest_key = F.struct((-F.unix_micros("until")).alias("t"), gate.alias("g"))
    changed = (spans.groupBy(*FLIGHT_KEY)
               .agg(F.count(F.lit(1)).alias("gates"), F.min(F.struct("since", gate.alias("gate")))["gate"].alias("first_gate"),
                    F.min(latest_key)["g"].alias("last_gate"))
               .where("gates >= 2"))
    polls = (feed.groupBy(*[F.col(c).alias(f"_{c}") for c in FLIGHT_KEY])
             .agg(F.count_distinct("observed_at").alias("polls")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FLIGHT_KEY])
    return changed.join(polls, same).select(*FLIGHT_KEY, "gates", "first_gate", "last_gate", "polls")


GATE_CHANGES_SQL = """
SELECT flight_date, departure_iata, airline_name, flight_number, count(DISTINCT departure_gate) AS gates,
       min_by(departure_gate, (observed_at, departure_gate)) FILTER (WHERE departure_gate IS NOT NULL) AS first_gate,
       min_by(departure_gate, (-epoch_us(observed_at), departure_gate)) FILTER (WHERE departure_gate IS NOT NULL) AS last_gate,
       count(DISTINCT observed_at) AS polls
FROM flight_feed GROUP BY ALL HAVING count(DISTINCT departure_gate) >= 2
"""


def _job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_feed(spark, base_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


status_transitions_job = _job(status_transitions)
cancellation_rate_by_airline_job = _job(cancellation_rate_by_airline)
gate_changes_job = _job(gate_changes)


# --- periods of equal state ------------------------------------------------------------

PERIOD_STATE = ["flight_status", "departure_gate", "departure_delay"]


def state_periods(feed: DataFrame) -> DataFrame:
    """When every status, gate and delay of a marketed flight began and ended.

    Polls taken at the same time count as the one with the largest state,
    nulls lowest. Successive polls with equal state form a period, which lasts
    until the next one begins; the last has no end. Polls are reduced to one
    per flight and time before they are put in order, and every later step
    keeps that one dealing of rows by flight.
    """
    polls = feed.groupBy(*FLIGHT_KEY, "observed_at").agg(F.max(F.struct(*PERIOD_STATE)).alias("state"))
    in_time = Window.partitionBy(*FLIGHT_KEY).orderBy("observed_at")
    started = F.lag("observed_at").over(in_time).isNull() | ~F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    periods = (polls.withColumn("_started", started.cast("int")).withColumn("_period", F.sum("_started").over(in_time))
               .groupBy(*FLIGHT_KEY, "_period").agg(F.min("observed_at").alias("valid_from"), F.first("state").alias("state"),
                                                    F.count(F.lit(1)).alias("observations")))
    following = F.lead("valid_from").over(Window.partitionBy(*FLIGHT_KEY).orderBy("_period"))
    return periods.withColumn("valid_to", following).select(*FLIGHT_KEY, "valid_from", "valid_to", "state.*", "observations")


def state_at(periods: DataFrame, moment: str) -> DataFrame:
    """The state every flight was in at a moment, from its periods; flights not yet seen are left out."""
    at = F.lit(moment).cast("timestamp")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def flight_state_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every marketed flight's periods of equal status, gate and delay, written to a history table."""
    return stage(state_periods(read_feed(spark, base_dir)), "flight-state-history")


FLIGHT_STATE_HISTORY_SQL = """
WITH polls AS (
  SELECT * FROM (
    SELECT flight_date, departure_iata, airline_name, flight_number, observed_at::TIMESTAMP AS observed_at, flight_status,
           departure_gate, departure_delay,
           row_number() OVER (PARTITION BY flight_date, departure_iata, airline_name, flight_number, observed_at
             ORDER BY flight_status DESC NULLS LAST, departure_gate DESC NULLS LAST, departure_delay DESC NULLS LAST) AS pick
    FROM flight_feed) WHERE pick = 1),
changes AS (
  SELECT *, CASE WHEN lag(observed_at) OVER w IS NULL OR lag(flight_status) OVER w IS DISTINCT FROM flight_status
                   OR lag(departure_gate) OVER w IS DISTINCT FROM departure_gate
                   OR lag(departure_delay) OVER w IS DISTINCT FROM departure_delay THEN 1 ELSE 0 END AS started
  FROM polls WINDOW w AS (PARTITION BY flight_date, departure_iata, airline_name, flight_number ORDER BY observed_at)),
numbered AS (
  SELECT *, sum(started) OVER (PARTITION BY flight_date, departure_iata, airline_name, flight_number ORDER BY observed_at) AS period
  FROM changes),
periods AS (
  SELECT flight_date, departure_iata, airline_name, flight_number, period, min(observed_at) AS valid_from, flight_status,
         departure_gate, departure_delay, count(*) AS observations FROM numbered GROUP BY ALL)
SELECT flight_date, departure_iata, airline_name, flight_number, valid_from,
       lead(valid_from) OVER (PARTITION BY flight_date, departure_iata, airline_name, flight_number ORDER BY period) AS valid_to,
       flight_status, departure_gate, departure_delay, observations
FROM periods
"""
