"""Pipeline stages run over a table folder, writing under the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.plans import pipeline
from flightdeck.session import scratch_path
from flightdeck.sources.tables import read_airline_registry, read_airport_registry, read_feed, read_responses


def transform_flights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage and table: rows written or the error."""
    return pipeline.transform_flights(read_feed(spark, base_dir), scratch_path(spark, "transform"))


def load_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage and table: rows written or the error."""
    out = scratch_path(spark, "load")
    pipeline.transform_flights(read_feed(spark, base_dir), f"{out}/tables").collect()
    return pipeline.load_tables(f"{out}/tables", f"{out}/warehouse", read_airline_registry(spark, base_dir),
                                read_airport_registry(spark, base_dir))


def etl_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stage and table: rows written or the error."""
    return pipeline.etl_run(read_responses(spark, base_dir), scratch_path(spark, "etl"),
                            read_airline_registry(spark, base_dir), read_airport_registry(spark, base_dir))
