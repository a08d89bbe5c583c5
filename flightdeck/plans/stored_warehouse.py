"""Jobs over the loaded warehouse: declared tables, checks, repair and the standing questions.

They read the ``loaded_`` tables: the five warehouse tables as earlier loads
left them, each row with the run and record it came from.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.rules import ACTIVE
from flightdeck.operators import stored_keys as keys
from flightdeck.schemas import TARGET_TABLES
from flightdeck.session import scratch_path, stage
from flightdeck.sources.tables import read_load_log, read_loaded
from flightdeck.sources.warehouse import append_rows, column_counts, create_tables

TOP = 10


# --- declared tables --------------------------------------------------------------

def create_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared columns of a new warehouse, with the values each holds once the loaded rows are appended."""
    database = f"warehouse_{uuid.uuid4().hex}"
    create_tables(spark, scratch_path(spark, "declared-warehouse"), database)
    for name, rows in read_loaded(spark, base_dir).items():
        append_rows(rows, name, database)
    return column_counts(spark, database)


def _columns_sql(table: str, *columns: tuple[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST({i} AS INTEGER) AS position, "
        f"'{kind}' AS data_type, count({name}) AS value_count FROM loaded_{table}"
        for i, (name, kind) in enumerate(columns, 1))


CREATE_TABLES_SQL = "\nUNION ALL ".join([
    _columns_sql("airlines", ("id", "bigint"), ("name", "string"), ("iata_code", "string"), ("icao_code", "string")),
    _columns_sql("airports", ("id", "bigint"), ("name", "string"), ("iata_code", "string"), ("icao_code", "string"),
                 ("timezone", "string")),
    _columns_sql("flights", ("id", "bigint"), ("flight_date", "date"), ("flight_status", "string"),
                 ("airline_id", "bigint"), ("departure_airport_id", "bigint"), ("arrival_airport_id", "bigint"),
                 ("flight_number", "string"), ("flight_iata", "string"), ("flight_icao", "string"),
                 ("flight_duration", "int"), ("delay_outlier", "boolean"), ("flight_duration_outlier", "boolean")),
    _columns_sql("departure_detail", ("flight_id", "bigint"), ("gate", "string"), ("terminal", "string"),
                 ("delay", "int"), ("scheduled", "timestamp"), ("estimated", "timestamp"), ("actual", "timestamp"),
                 ("estimated_runway", "timestamp"), ("actual_runway", "timestamp")),
    _columns_sql("arrival_detail", ("flight_id", "bigint"), ("gate", "string"), ("terminal", "string"),
                 ("baggage", "string"), ("scheduled", "timestamp")),
])


# --- the standing questions -----------------------------------------------------------

def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total), F.sum(count))


def airport_totals(airports: DataFrame, flights: DataFrame, details: DataFrame) -> DataFrame:
    """Flight, duration and delay totals per airport name and code.

    Each table is read and joined once. Details are summed per flight first,
    so a flight with several details joins as one row, and a flight without
    any still counts for durations and traffic.
    """
    delays = details.groupBy("flight_id").agg(F.sum("delay").alias("delay_sum"), F.count("delay").alias("delays"))
    linked = (flights.select("id", "departure_airport_id", "flight_duration", "flight_iata")
              .join(delays, F.col("id") == F.col("flight_id"), "left").drop("id")
              .join(airports.select("id", "name", "iata_code"), F.col("departure_airport_id") == F.col("id")))
    return linked.groupBy("name", "iata_code").agg(
        F.count("flight_iata").alias("coded"), F.sum("flight_duration").alias("duration_sum"),
        F.count("flight_duration").alias("durations"), F.sum("delay_sum").alias("delay_sum"), F.sum("delays").alias("delays"))


def warehouse_report(airports: DataFrame, flights: DataFrame, details: DataFrame) -> DataFrame:
    """The five standing questions answered from the joined tables: question, position, label, value.

    active_percentage, delay_by_airport, duration_by_airport, delay_by_hour
    and flights_by_airport. Means skip nulls. Equal values stand by label.
    """
    share = flights.agg(F.floor(F.try_divide(100 * F.count_if(F.col("flight_status") == ACTIVE), F.count(F.lit(1))))
                        .cast("double").alias("value"))
    lines = [share.select(F.lit("active_percentage").alias("question"), F.lit(ACTIVE).alias("label"), "value",
                          F.lit(0.0).alias("_order"), F.lit(0).alias("_hour"))]
    # One small row per name and code, grouped once by each.
    totals = stage(airport_totals(airports, flights, details), "airport-totals")
    by_place = (totals.groupingSets([[F.col("name")], [F.col("iata_code")]], "name", "iata_code")
                .agg(F.grouping("name").alias("by_code"), _mean("delay_sum", "delays").alias("delay"),
                     _mean("duration_sum", "durations").alias("duration"), F.sum("coded").cast("double").alias("flights")))
    answers = F.array(
        F.when((F.col("by_code") == 0) & (F.col("delay") > 0),
               F.struct(F.lit("delay_by_airport").alias("question"), F.col("name").alias("label"), F.col("delay").alias("value"))),
        F.when((F.col("by_code") == 0) & (F.col("duration") > 0),
               F.struct(F.lit("duration_by_airport").alias("question"), F.col("name").alias("label"), F.col("duration").alias("value"))),
        F.when(F.col("by_code") == 1,
               F.struct(F.lit("flights_by_airport").alias("question"), F.col("iata_code").alias("label"), F.col("flights").alias("value"))))
    lines.append(by_place.select(F.inline(F.array_compact(answers)))
                 .withColumns({"_order": -F.col("value"), "_hour": F.lit(0)}))
    hour = F.pmod(F.floor(F.unix_timestamp("actual") / 3600), F.lit(24)).cast("int")
    lines.append(details.where("actual is not null").groupBy(hour.alias("_hour")).agg(F.avg("delay").alias("value"))
                 .select(F.lit("delay_by_hour").alias("question"), F.col("_hour").cast("string").alias("label"), "value",
                         F.col("value").alias("_order"), "_hour"))
    every = reduce(DataFrame.unionByName, lines)
    ranked = Window.partitionBy("question").orderBy(F.col("_order").asc_nulls_last(), "_hour", F.col("label").asc_nulls_last())
    return (every.withColumn("position", F.row_number().over(ranked)).where("position <= 24")
            .where((F.col("position") <= TOP) | (F.col("question") == "delay_by_hour"))
            .select("question", "position", "label", "value"))


def warehouse_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five standing questions on status, delays, durations and traffic, from the loaded tables."""
    tables = read_loaded(spark, base_dir)
    return warehouse_report(tables["airports"], tables["flights"], tables["departure_detail"])


WAREHOUSE_REPORT_SQL = """
WITH af AS (SELECT a.name, a.iata_code, f.* FROM loaded_airports a JOIN loaded_flights f ON a.id = f.departure_airport_id),
lines AS (
  SELECT 'active_percentage' AS question, 'active' AS label, 0 AS k, 0 AS hour,
         CAST(100 * count(*) FILTER (WHERE flight_status = 'active') // count(*) AS DOUBLE) AS value FROM loaded_flights
  UNION ALL
  SELECT 'delay_by_airport', name, -avg(d.delay), 0, avg(d.delay)
  FROM af JOIN loaded_departure_detail d ON d.flight_id = af.id GROUP BY name HAVING avg(d.delay) > 0
  UNION ALL
  SELECT 'duration_by_airport', name, -avg(flight_duration), 0, avg(flight_duration)
  FROM af GROUP BY name HAVING avg(flight_duration) > 0
  UNION ALL
  SELECT 'flights_by_airport', iata_code, -count(flight_iata), 0, count(flight_iata) FROM af GROUP BY iata_code
  UNION ALL
  SELECT 'delay_by_hour', CAST(h AS VARCHAR), avg(delay), h, avg(delay)
  FROM (SELECT hour(actual) AS h, delay FROM loaded_departure_detail WHERE actual IS NOT NULL) GROUP BY h),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question ORDER BY k NULLS LAST, hour, label NULLS LAST) AS position FROM lines)
SELECT question, CAST(position AS INTEGER) AS position, label, value FROM ranked
WHERE position <= 10 OR question = 'delay_by_hour'
"""


# --- checks and repair ------------------------------------------------------------------

def check_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, repeated, orphaned and over-long keys and codes of the loaded tables."""
    return keys.check_warehouse(read_loaded(spark, base_dir))


def _null_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'null' AS rule, CAST(NULL AS VARCHAR) AS value, "
            f"count(*) AS row_count FROM loaded_{table} WHERE {column} IS NULL HAVING count(*) > 0")


def _repeated_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}', '{column}', 'repeated', CAST({column} AS VARCHAR), count(*) FROM loaded_{table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


def _orphan_sql(table: str, column: str, owner: str) -> str:
    return (f"SELECT '{table}', '{column}', 'orphan', CAST({column} AS VARCHAR), count(*) FROM loaded_{table} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM loaded_{owner} WHERE id IS NOT NULL) GROUP BY {column}")


def _long_sql(table: str, column: str, longest: int) -> str:
    return (f"SELECT '{table}', '{column}', 'too_long', {column}, count(*) FROM loaded_{table} "
            f"WHERE length({column}) > {longest} GROUP BY {column}")


CHECK_WAREHOUSE_SQL = "\nUNION ALL ".join(
    [_null_sql(t, c) for t, c in [("airlines", "id"), ("airports", "id"), ("flights", "id"), ("flights", "airline_id"),
                                  ("flights", "departure_airport_id"), ("flights", "arrival_airport_id"),
                                  ("departure_detail", "flight_id"), ("arrival_detail", "flight_id")]]
    + [_repeated_sql(t, c) for t, c in [("airlines", "id"), ("airports", "id"), ("flights", "id"),
                                        ("departure_detail", "flight_id"), ("arrival_detail", "flight_id")]]
    + [_orphan_sql(*u) for u in [("flights", "airline_id", "airlines"), ("flights", "departure_airport_id", "airports"),
                                 ("flights", "arrival_airport_id", "airports"), ("departure_detail", "flight_id", "flights"),
                                 ("arrival_detail", "flight_id", "flights")]]
    + [_long_sql(t, c, n) for t in ("airlines", "airports") for c, n in (("iata_code", 3), ("icao_code", 4))])


def warehouse_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows against committed loads for every run and target table."""
    return keys.reconcile_loads(read_loaded(spark, base_dir), read_load_log(spark, base_dir))


WAREHOUSE_RECONCILIATION_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT '{t}' AS target_table, run_id, run_row FROM loaded_{t}" for t in TARGET_TABLES)}),
runs AS (SELECT run_id, count(DISTINCT run_row) AS records FROM s GROUP BY run_id),
stored AS (SELECT run_id, target_table, count(*) AS row_count, count(DISTINCT run_row) AS held FROM s GROUP BY ALL),
committed AS (SELECT run_id, target_table, count(*) AS commits FROM load_log WHERE status = 'committed' GROUP BY ALL),
pairs AS (
  SELECT run_id, target_table, coalesce(commits, 0) AS commits, coalesce(row_count, 0) AS row_count,
         coalesce(held, 0) AS held
  FROM stored FULL JOIN committed USING (run_id, target_table))
SELECT run_id, target_table, commits, row_count, row_count - held AS repeated_rows,
       coalesce(records, 0) - held AS missing_rows,
       CASE WHEN commits = 0 THEN 'uncommitted' WHEN row_count = 0 THEN 'lost' WHEN row_count > held THEN 'appended_twice'
            WHEN coalesce(records, 0) > held THEN 'incomplete' ELSE 'ok' END AS finding
FROM pairs LEFT JOIN runs USING (run_id)
"""


def rebuild_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's kept flight with its repaired keys, after writing the warehouse anew."""
    loaded = read_loaded(spark, base_dir)
    rebuilt = keys.rebuild_warehouse(loaded, scratch_path(spark, "rebuilt-warehouse"))
    details = {name: loaded[name] for name in keys.DETAIL_TABLES}
    return keys.record_links({"flights": rebuilt["flights"], **details})


_KEPT = """(SELECT a.id AS old, b.kept FROM loaded_{table} a JOIN (
  SELECT {attrs}, min(id) AS kept FROM loaded_{table} GROUP BY ALL) b ON {on})"""


def _kept_sql(table: str, *attrs: str) -> str:
    return _KEPT.format(table=table, attrs=", ".join(attrs),
                        on=" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in attrs))


REBUILD_WAREHOUSE_SQL = f"""
WITH al AS {_kept_sql("airlines", "name", "iata_code", "icao_code")},
ap AS {_kept_sql("airports", "name", "iata_code", "icao_code", "timezone")},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, run_row ORDER BY id) AS k FROM loaded_flights) WHERE k = 1)
SELECT f.id, f.run_id, f.run_row, al.kept AS airline_id, d.kept AS departure_airport_id, a.kept AS arrival_airport_id,
       (f.run_id, f.run_row) IN (SELECT (run_id, run_row) FROM loaded_departure_detail) AS has_departure_detail,
       (f.run_id, f.run_row) IN (SELECT (run_id, run_row) FROM loaded_arrival_detail) AS has_arrival_detail
FROM f LEFT JOIN al ON al.old = f.airline_id LEFT JOIN ap d ON d.old = f.departure_airport_id
LEFT JOIN ap a ON a.old = f.arrival_airport_id
"""
