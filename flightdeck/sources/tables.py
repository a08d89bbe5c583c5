"""Readers of the engine's Parquet tables, one file or folder per table, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightdeck.schemas import (
    AIRLINE_REGISTRY_SCHEMA,
    AIRPORT_REGISTRY_SCHEMA,
    FEED_SCHEMA,
    LOAD_LOG_SCHEMA,
    RESPONSE_SCHEMA,
    TARGET_TABLES,
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``, with ``schema`` when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_feed", FEED_SCHEMA)


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses", RESPONSE_SCHEMA)


def read_load_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_log", LOAD_LOG_SCHEMA)


def read_airport_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airport_registry", AIRPORT_REGISTRY_SCHEMA)


def read_airline_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airline_registry", AIRLINE_REGISTRY_SCHEMA)


def read_loaded(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The loaded warehouse: each target table with the run_id and run_row its rows came from."""
    return {name: read_table(spark, base_dir, f"loaded_{name}") for name in TARGET_TABLES}
