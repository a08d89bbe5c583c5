"""Shared helpers for operators that read whole document texts."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import stage

# Words are runs of ASCII digits, lower-case ASCII letters and any non-ASCII character.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after setting its session to hand Python workers at most 1,000 rows at once.

    The default of 10,000 rows suits numbers; with whole texts it takes
    hundreds of megabytes in every worker, and as much again outside the heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(name)) <= 1000:
        docs.sparkSession.conf.set(name, 1000)
    return docs


def per_text(docs: DataFrame, measure: Callable[[list[str]], list[tuple]], schema: str,
             names: list[str] | None = None) -> DataFrame:
    """One output row (doc_id, then ``schema``) for each input row; null text counts as empty.

    ``measure`` maps a block of texts to one tuple each. No row moves, so
    repeated, null or skewed ids make no difference.
    """
    names = names or [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                block = batch.iloc[at:at + 500]
                out = pd.DataFrame(measure(block["text"].tolist()), columns=names)
                out.insert(0, "doc_id", block["doc_id"].astype("Int64").values)
                yield out

    narrow = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInPandas(run, f"doc_id long, {schema}")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The array of words of a text, in order; null and empty texts have none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def hash_sample(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``: those with the smallest hashes of ``keys``.

    Equal tables give equal samples. Rows are first cut at the hash under
    which a few more than that lie, so hardly more are ever ordered, on however
    many partitions the table lies. Where repeated keys leave too few under
    the cut, the smallest hashes are taken from all rows.
    """
    total = df.count()
    if total <= rows:
        return df
    small = F.xxhash64(*keys)
    share = (rows + 10 * math.sqrt(rows) + 64) / total
    if share < 0.5:
        found = stage(df.where(small < int((share * 2 - 1) * 2 ** 63)).orderBy(small, *keys).limit(rows), "sample")
        if found.count() == rows:
            return found
    return df.orderBy(small, *keys).limit(rows)


class BoundedCache(dict):
    """A dict that computes missing values and starts afresh once it holds ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        if len(key) <= 256:
            self[key] = value
        return value
