"""The warehouse's five typed tables, declared in Spark's catalog over Parquet folders.

Types follow the warehouse design: long keys, whole-number duration and
delay, boolean flags, a date and UTC timestamps. Declaring the tables up
front fixes their schema, so every append is checked and cast against it.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Column names and types of each warehouse table, parents first.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "airlines": _schema(("id", L), ("name", S), ("iata_code", S), ("icao_code", S)),
    "airports": _schema(("id", L), ("name", S), ("iata_code", S), ("icao_code", S), ("timezone", S)),
    "flights": _schema(("id", L), ("flight_date", D), ("flight_status", S), ("airline_id", L),
                       ("departure_airport_id", L), ("arrival_airport_id", L), ("flight_number", S),
                       ("flight_iata", S), ("flight_icao", S), ("flight_duration", I), ("delay_outlier", B),
                       ("flight_duration_outlier", B)),
    "departure_detail": _schema(("flight_id", L), ("gate", S), ("terminal", S), ("delay", I), ("scheduled", TS),
                                ("estimated", TS), ("actual", TS), ("estimated_runway", TS),
                                ("actual_runway", TS)),
    "arrival_detail": _schema(("flight_id", L), ("gate", S), ("terminal", S), ("baggage", S), ("scheduled", TS)),
}


def database_of(warehouse_dir: str) -> str:
    """The name under which a warehouse folder's tables are declared: one per folder."""
    return f"warehouse_{hashlib.md5(warehouse_dir.rstrip('/').encode()).hexdigest()}"


def create_tables(spark: SparkSession, warehouse_dir: str, database: str | None = None) -> list[str]:
    """Declare the five tables (if absent) as Parquet tables at ``<warehouse_dir>/<table>``.

    ``database`` is created there if absent. Returns the qualified table names.
    """
    names = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse_dir}'")
    for table, schema in WAREHOUSE_SCHEMAS.items():
        name = f"{database}.{table}" if database else table
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"LOCATION '{warehouse_dir.rstrip('/')}/{table}'")
        names.append(name)
    return names


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` in the table's column order and types.

    Fractional whole-number columns round half away from zero, as the
    warehouse stores them; a missing column is an error.
    """
    schema = WAREHOUSE_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType) and not isinstance(df.schema[f.name].dataType, T.IntegralType):
            c = F.round(c, 0)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_rows(df: DataFrame, table: str, database: str | None = None) -> None:
    """Append rows to a declared table by column name, conformed to its types."""
    conform(df, table).write.insertInto(f"{database}.{table}" if database else table)


def column_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per declared column: its place and type, and how many stored rows hold a value.

    Counts come from one aggregate per table; only a row per column is unfolded.
    """
    described = []
    for table in WAREHOUSE_SCHEMAS:
        stored = spark.table(f"{database}.{table}" if database else table)
        counts = stored.agg(*[F.count(f"`{c}`").alias(c) for c in stored.columns])
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"`{f.name}`").alias("value_count"))
                            for i, f in enumerate(stored.schema.fields, 1)])
        described.append(counts.select(F.lit(table).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, described)
