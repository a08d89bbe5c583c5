"""Profiling: null counts per column, wholly empty columns and exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.schemas import REQUIRED_COLUMNS


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its 1-based position, null count and the row count.

    All counts come from a single aggregate over the table (one pass, partial
    aggregation), unpivoted into rows afterwards.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"),
                 F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])
    return (counts.select(F.explode(pairs).alias("p"), "row_count")
            .select("p.column_name", "p.column_position", "p.null_count", "row_count"))


def empty_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Columns that are null in every row, by name and 1-based position.

    Columns in ``keep`` are never reported; an empty table reports nothing,
    so nothing is dropped from a batch that holds no rows.
    """
    keep = list(REQUIRED_COLUMNS if keep is None else keep)
    empty = (F.col("row_count") > 0) & (F.col("null_count") == F.col("row_count"))
    if keep:
        empty = empty & ~F.col("column_name").isin(*keep)
    return null_profile(df).where(empty).select("column_name", F.col("column_position").cast("int"))


def drop_empty_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop the wholly null columns. The schema depends on the data, so this runs one job."""
    names = [r["column_name"] for r in empty_columns(df, keep).collect()]
    return df.drop(*names)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and text compares exactly.

    Rows are dealt out by content before they are compared, so a task holds
    its share of the distinct rows and not all those of a large input file.
    Fractions don't take part in the dealing: 0.0 equals -0.0 but hashes apart.
    """
    dealt = [F.col(f"`{name}`") for name, kind in df.dtypes if "double" not in kind and "float" not in kind]
    return (df.repartition(*dealt) if dealt else df).dropDuplicates()
