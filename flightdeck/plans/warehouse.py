"""Warehouse jobs: dimension ids and links, registry upserts, checks and load bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.times import parse_date
from flightdeck.operators import dimensions as dims
from flightdeck.schemas import TARGET_TABLES
from flightdeck.session import scratch_path
from flightdeck.sources.tables import (
    read_airline_registry,
    read_airport_registry,
    read_feed,
    read_load_log,
)

_AIRLINE_FILL = ("coalesce(airline_iata, airline_icao, airline_name) AS iata_code, "
                 "coalesce(airline_icao, airline_iata, airline_name) AS icao_code")
_DEP = ("departure_airport AS name, departure_iata AS iata_code, departure_icao AS icao_code, "
        "departure_timezone AS timezone")


def surrogate_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New departure airports with dense ids after the registry's highest."""
    return dims.surrogate_ids(read_feed(spark, base_dir), read_airport_registry(spark, base_dir))


SURROGATE_IDS_SQL = f"""
WITH t AS (SELECT DISTINCT {_DEP} FROM flight_feed),
n AS (SELECT * FROM t WHERE NOT EXISTS (
        SELECT 1 FROM airport_registry r WHERE r.name IS NOT DISTINCT FROM t.name
          AND r.iata_code IS NOT DISTINCT FROM t.iata_code AND r.icao_code IS NOT DISTINCT FROM t.icao_code
          AND r.timezone IS NOT DISTINCT FROM t.timezone))
SELECT (SELECT coalesce(max(id), 0) FROM airport_registry)
       + row_number() OVER (ORDER BY iata_code ASC NULLS FIRST, icao_code ASC NULLS FIRST,
                                     name ASC NULLS FIRST, timezone ASC NULLS FIRST) AS id,
       name, iata_code, icao_code, timezone
FROM n
"""


def link_dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct feed airlines and departure airports with their lowest matching registry id."""
    return dims.link_dimensions(read_feed(spark, base_dir), read_airline_registry(spark, base_dir),
                                read_airport_registry(spark, base_dir))


LINK_DIMENSIONS_SQL = f"""
WITH al AS (SELECT DISTINCT airline_name AS name, {_AIRLINE_FILL} FROM flight_feed),
ap AS (SELECT DISTINCT {_DEP} FROM flight_feed)
SELECT 'airline' AS dimension, name, iata_code, icao_code, CAST(NULL AS VARCHAR) AS timezone,
       (SELECT min(r.id) FROM airline_registry r WHERE r.name IS NOT DISTINCT FROM al.name
          AND r.iata_code IS NOT DISTINCT FROM al.iata_code AND r.icao_code IS NOT DISTINCT FROM al.icao_code) AS id
FROM al
UNION ALL
SELECT 'airport', name, iata_code, icao_code, timezone,
       (SELECT min(r.id) FROM airport_registry r WHERE r.name IS NOT DISTINCT FROM ap.name
          AND r.iata_code IS NOT DISTINCT FROM ap.iata_code AND r.icao_code IS NOT DISTINCT FROM ap.icao_code
          AND r.timezone IS NOT DISTINCT FROM ap.timezone)
FROM ap
"""


def link_arrival_airports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct arrival code pairs with their lowest matching registry id."""
    return dims.link_arrival_airports(read_feed(spark, base_dir), read_airport_registry(spark, base_dir))


LINK_ARRIVAL_AIRPORTS_SQL = """
SELECT arrival_iata, arrival_icao,
       (SELECT min(id) FROM airport_registry r WHERE r.iata_code = p.arrival_iata AND r.icao_code = p.arrival_icao)
         AS arrival_airport_id
FROM (SELECT DISTINCT arrival_iata, arrival_icao FROM flight_feed) p
"""


def merge_airports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry with unseen airports or airlines appended, written in place of the old one."""
    return dims.merge_airports(read_feed(spark, base_dir), read_airport_registry(spark, base_dir),
                               scratch_path(spark, "airport-registry"))


MERGE_AIRPORTS_SQL = """
WITH t AS (
  SELECT departure_iata AS iata_code, departure_icao AS icao_code, departure_airport AS name,
         departure_timezone AS timezone FROM flight_feed
  UNION ALL
  SELECT arrival_iata, arrival_icao, arrival_airport, arrival_timezone FROM flight_feed),
p AS (SELECT iata_code, icao_code, min(name) AS name, min(timezone) AS timezone FROM t GROUP BY ALL),
n AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM airport_registry r WHERE r.iata_code IS NOT DISTINCT FROM p.iata_code
          AND r.icao_code IS NOT DISTINCT FROM p.icao_code))
SELECT id, name, iata_code, icao_code, timezone, loaded_at::TIMESTAMP AS loaded_at FROM airport_registry
UNION ALL
SELECT (SELECT max(id) FROM airport_registry)
       + row_number() OVER (ORDER BY iata_code ASC NULLS FIRST, icao_code ASC NULLS FIRST),
       name, iata_code, icao_code, timezone, NULL
FROM n
"""


def merge_airlines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry with unseen airports or airlines appended, written in place of the old one."""
    return dims.merge_airlines(read_feed(spark, base_dir), read_airline_registry(spark, base_dir),
                               scratch_path(spark, "airline-registry"))


MERGE_AIRLINES_SQL = f"""
WITH t AS (SELECT DISTINCT airline_name AS name, {_AIRLINE_FILL} FROM flight_feed),
n AS (SELECT * FROM t WHERE NOT EXISTS (
        SELECT 1 FROM airline_registry r WHERE r.name IS NOT DISTINCT FROM t.name
          AND r.iata_code IS NOT DISTINCT FROM t.iata_code AND r.icao_code IS NOT DISTINCT FROM t.icao_code))
SELECT id, name, iata_code, icao_code, loaded_at::TIMESTAMP AS loaded_at FROM airline_registry
UNION ALL
SELECT (SELECT max(id) FROM airline_registry)
       + row_number() OVER (ORDER BY name ASC NULLS FIRST, iata_code ASC NULLS FIRST, icao_code ASC NULLS FIRST),
       name, iata_code, icao_code, NULL
FROM n
"""


def check_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows with over-long codes, missing names or repeated ids."""
    return dims.check_constraints(read_airline_registry(spark, base_dir), read_airport_registry(spark, base_dir))


def _violations_sql(table: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, id, 'iata_too_long' AS rule, iata_code AS value FROM {source} WHERE length(iata_code) > 3
UNION ALL SELECT '{table}', id, 'icao_too_long', icao_code FROM {source} WHERE length(icao_code) > 4
UNION ALL SELECT '{table}', id, 'name_missing', NULL FROM {source} WHERE name IS NULL
UNION ALL SELECT '{table}', id, 'id_repeated', NULL
  FROM (SELECT id, row_number() OVER (PARTITION BY id) AS k FROM {source}) WHERE k > 1"""


CHECK_CONSTRAINTS_SQL = (_violations_sql("airlines", "airline_registry") + "\nUNION ALL"
                         + _violations_sql("airports", "airport_registry"))


def registry_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of registry rows with equal attributes, the id to keep and the others."""
    return dims.registry_duplicates(read_airline_registry(spark, base_dir), read_airport_registry(spark, base_dir))


REGISTRY_DUPLICATES_SQL = """
SELECT 'airline' AS dimension, name, iata_code, icao_code, CAST(NULL AS VARCHAR) AS timezone, count(*) AS copies,
       min(id) AS keep_id, list_sort(list(id))[2:] AS other_ids
FROM airline_registry GROUP BY name, iata_code, icao_code HAVING count(*) >= 2
UNION ALL
SELECT 'airport', name, iata_code, icao_code, timezone, count(*), min(id), list_sort(list(id))[2:]
FROM airport_registry GROUP BY name, iata_code, icao_code, timezone HAVING count(*) >= 2
"""


def join_airport_flights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linked registry airport: name and departing rows."""
    return dims.join_airport_flights(read_feed(spark, base_dir), read_airport_registry(spark, base_dir))


_LINKED_SQL = """
WITH ids AS (SELECT name, iata_code, icao_code, timezone, min(id) AS id FROM airport_registry GROUP BY ALL),
linked AS (
  SELECT ids.id, coalesce(f.departure_delay, 0) AS delay
  FROM flight_feed f JOIN ids
    ON f.departure_airport IS NOT DISTINCT FROM ids.name AND f.departure_iata IS NOT DISTINCT FROM ids.iata_code
   AND f.departure_icao IS NOT DISTINCT FROM ids.icao_code AND f.departure_timezone IS NOT DISTINCT FROM ids.timezone)"""

JOIN_AIRPORT_FLIGHTS_SQL = f"""{_LINKED_SQL}
SELECT l.id, any_value(r.name) AS name, count(*) AS flights
FROM linked l JOIN airport_registry r ON r.id = l.id GROUP BY l.id
"""


def join_departure_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per linked registry airport: rows, delay sum and mean."""
    return dims.join_departure_detail(read_feed(spark, base_dir), read_airport_registry(spark, base_dir))


JOIN_DEPARTURE_DETAIL_SQL = f"""{_LINKED_SQL}
SELECT id, count(*) AS flights, sum(delay) AS delay_sum, sum(delay) / count(*) AS delay_mean
FROM linked GROUP BY id
"""


def airline_code_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline IATA codes used with two or more names."""
    return dims.airline_code_conflicts(read_feed(spark, base_dir))


AIRLINE_CODE_CONFLICTS_SQL = """
SELECT airline_iata, list_sort(list(DISTINCT airline_name) FILTER (WHERE airline_name IS NOT NULL)) AS names,
       count(*) AS row_count
FROM flight_feed WHERE airline_iata IS NOT NULL GROUP BY airline_iata
HAVING count(DISTINCT airline_name) + max(CASE WHEN airline_name IS NULL THEN 1 ELSE 0 END) >= 2
"""


# --- load bookkeeping ------------------------------------------------------------

def restart_pending_loads(load_log: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Every (run, target table) still to load after a stop, with the reason.

    ``run_ids`` holds the runs that landed rows. A pair with any committed
    load is done. Otherwise: 'never_loaded' when the run has no log row,
    'missing' when only this table has none, and for the pair's latest
    attempt 'failed' or 'stopped' (started but never finished).
    """
    runs = run_ids.select("run_id").distinct()
    pairs = runs.select("run_id", F.explode(F.array(*[F.lit(t) for t in TARGET_TABLES])).alias("target_table"))
    per_pair = (load_log.groupBy("run_id", "target_table")
                .agg(F.max(F.col("status") == "committed").alias("done"),
                     F.max(F.struct("started_at", "log_id", "status")).alias("latest")))
    logged_runs = load_log.select("run_id").distinct().withColumn("logged", F.lit(True))
    joined = (pairs.join(per_pair, ["run_id", "target_table"], "left")
              .join(logged_runs, "run_id", "left"))
    reason = (F.when(F.col("logged").isNull(), F.lit("never_loaded"))
              .when(F.col("latest").isNull(), F.lit("missing"))
              .when(F.col("latest.status") == "failed", F.lit("failed"))
              .when(F.col("latest.status") == "started", F.lit("stopped"))
              .otherwise(F.col("latest.status")))
    return (joined.where(~F.coalesce(F.col("done"), F.lit(False)))
            .select("run_id", "target_table", reason.alias("reason")))


def restart_pending_loads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run and table pairs still to load, with why."""
    return restart_pending_loads(read_load_log(spark, base_dir), read_feed(spark, base_dir).select("run_id"))


RESTART_PENDING_LOADS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM flight_feed),
pairs AS (SELECT run_id, unnest(['airlines', 'airports', 'flights', 'departure_detail', 'arrival_detail'])
                 AS target_table FROM runs),
pp AS (SELECT run_id, target_table, bool_or(status = 'committed') AS done,
              arg_max_null(status, (started_at, log_id)) AS latest
       FROM load_log GROUP BY ALL),
lr AS (SELECT DISTINCT run_id FROM load_log)
SELECT p.run_id, p.target_table,
       CASE WHEN lr.run_id IS NULL THEN 'never_loaded' WHEN pp.run_id IS NULL THEN 'missing'
            WHEN pp.latest = 'failed' THEN 'failed' WHEN pp.latest = 'started' THEN 'stopped'
            ELSE pp.latest END AS reason
FROM pairs p LEFT JOIN pp USING (run_id, target_table) LEFT JOIN lr ON lr.run_id = p.run_id
WHERE NOT coalesce(pp.done, false)
"""


def duplicate_load_runs(load_log: DataFrame) -> DataFrame:
    """(run, table) pairs committed more than once, whose rows a rerun appended twice."""
    return (load_log.where(F.col("status") == "committed")
            .groupBy("run_id", "target_table")
            .agg(F.count(F.lit(1)).alias("commits"), F.min("finished_at").alias("first_committed"),
                 F.max("finished_at").alias("last_committed"))
            .where("commits >= 2"))


def duplicate_load_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run and table pairs committed more than once."""
    return duplicate_load_runs(read_load_log(spark, base_dir))


DUPLICATE_LOAD_RUNS_SQL = """
SELECT run_id, target_table, count(*) AS commits, min(finished_at)::TIMESTAMP AS first_committed,
       max(finished_at)::TIMESTAMP AS last_committed
FROM load_log WHERE status = 'committed' GROUP BY ALL HAVING count(*) >= 2
"""


# --- partitioned landing -----------------------------------------------------------

PARTITION_COLUMN = "partition_date"


def write_flights_by_date(feed: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> DataFrame:
    """Write feed rows as Parquet partitioned by parsed flight date; report rows per partition.

    Text that is not a real date goes to the null-date partition. Only the
    partitions present in this batch are replaced (dynamic overwrite). Rows
    are range-partitioned on (date, observation time) first, so a busy day
    is split over several tasks while each task writes few day folders.
    """
    out = feed.withColumn(PARTITION_COLUMN, parse_date("flight_date"))
    (out.repartitionByRange(PARTITION_COLUMN, "observed_at")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(PARTITION_COLUMN).parquet(path))
    back = feed.sparkSession.read.parquet(path)
    return (back.groupBy(F.col(PARTITION_COLUMN).cast("date").alias("flight_date"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def write_flights_by_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per date partition of the feed written partitioned by flight date."""
    return write_flights_by_date(read_feed(spark, base_dir), scratch_path(spark, "flights-by-date"))


WRITE_FLIGHTS_BY_DATE_SQL = """
SELECT CASE WHEN regexp_full_match(flight_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(flight_date, '%Y-%m-%d')::DATE END
         AS flight_date, count(*) AS row_count
FROM flight_feed GROUP BY 1
"""
