"""Idempotent table writes used by streaming micro-batches.

A micro-batch may run again after a failure, so every sink here gives the
same table whether a batch is applied once or twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.session import checkpoint_root, stage


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``rows``; the rows are checkpointed first."""
    checkpoint_root(rows.sparkSession)
    stable = stage(rows, "batch-merge")
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def touched(existing: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Stored rows in the partitions a batch touches (null partition values included)."""
    parts = batch.select(partition_col).distinct()
    return existing.join(parts, _null_safe(existing, parts, [partition_col]), "left_semi")


def upsert(batch: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace stored rows by key with the batch's rows, rewriting only touched partitions."""
    existing = read_if_exists(batch.sparkSession, path, batch.schema)
    merged = batch
    if existing is not None:
        kept = touched(existing, batch, partition_col)
        merged = kept.join(batch, _null_safe(kept, batch, keys), "left_anti").unionByName(batch)
    replace_partitions(merged, path, partition_col)


def write_batch_part(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own id, replacing an earlier attempt of it."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
