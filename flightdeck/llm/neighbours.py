"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns each unit vector; its bucket is the nearest signed axis. Queries probe
several axes in each of several tables, and all candidates found are ranked
by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.texts import read_table
from flightdeck.session import stage


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows after a fast Hadamard pseudo-rotation; ``signs`` has one row for each of its rounds."""
    size = signs.shape[1]
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for sign in signs:
        out = out * sign
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def hashed(rows: DataFrame, tables: int, probes: int, seed: int = 7) -> DataFrame:
    """(tab, bucket, keys, vectors): blocks of vectors at one of their ``probes`` nearest signed axes in each table.

    A block holds what one batch puts into a bucket, so its size is bounded
    however many vectors share the bucket.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                keys, vectors = same["key"].to_numpy(np.int64), np.stack(same["vector"].to_numpy()).astype(float)
                units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                size = 1 << max(1, int(width - 1).bit_length())
                for table in range(tables):
                    signs = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, size))
                    turned = rotated(units, signs)
                    both = np.concatenate([turned, -turned], axis=1)
                    near = np.argsort(-both, axis=1, kind="stable")[:, :probes]
                    order = np.argsort(near.ravel(), kind="stable")
                    buckets, starts = np.unique(near.ravel()[order], return_index=True)
                    blocks = np.split(order // near.shape[1], starts[1:])
                    yield pd.DataFrame({"tab": table, "bucket": buckets + (width << 32), "keys": [keys[x].tobytes() for x in blocks],
                                        "vectors": [vectors[x].tobytes() for x in blocks]})
    return rows.select("key", "vector").mapInPandas(run, "tab int, bucket long, keys binary, vectors binary")


def compared(met: DataFrame, k: int) -> DataFrame:
    """(query_key, key, score): of the blocks that met, each query's ``k`` nearest vectors by exact distance."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for query_keys, wanted, keys, vectors in batch.itertuples(index=False):
                query_keys, keys = np.frombuffer(query_keys, np.int64), np.frombuffer(keys, np.int64)
                vectors = np.frombuffer(vectors).reshape(len(keys), -1)
                for query, own in zip(query_keys.tolist(), np.frombuffer(wanted).reshape(len(query_keys), -1)):
                    score, key = np.sqrt(((vectors - own) ** 2).sum(axis=1)), keys
                    if query in best:
                        new = ~np.isin(key, best[query][1])
                        score, key = np.append(best[query][0], score[new]), np.append(best[query][1], key[new])
                    order = np.lexsort((key, score))[:k]
                    best[query] = score[order], key[order]
            if best:
                scores, keys = (np.concatenate(x) for x in zip(*best.values()))
                yield pd.DataFrame({"query_key": np.repeat(list(best), [len(x) for x, _ in best.values()]), "key": keys, "score": scores})
    return met.select("query_keys", "wanted", "keys", "vectors").mapInPandas(run, "query_key long, key long, score double")


def usable(column: str) -> Column:
    """Not null or zero, and all components finite numbers."""
    v = F.col(column)
    return (v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(v, lambda x: x != 0))


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, tables: int = 10, probes: int = 12) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of ``rows`` for every query, itself left out.

    Both inputs hold vec_id and embedding. Equal vectors are hashed and
    compared once; only their ``k`` + 1 smallest ids can be among the nearest,
    so a much repeated vector costs no more than others. Null, zero and
    non-finite vectors take no part, nor do those of another length.
    Queries that meet fewer than ``k`` candidates are compared with all rows.
    """
    def clean(frame: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
        return (frame.where(usable("embedding") & F.col("vec_id").isNotNull())
                .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .withColumn("key", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)))

    salted = clean(rows).withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    some = (salted.withColumn("n", F.row_number().over(Window.partitionBy("key", "salt").orderBy("vec_id"))).where(F.col("n") <= k + 1)
            .groupBy("key").agg(F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"), F.first("vector").alias("vector"))
            .withColumn("key", F.col("ids")[0]))
    some = stage(some, "distinct-vectors")
    wanted = clean(queries)
    asked = stage(wanted.join(wanted.groupBy("key").agg(F.min("vec_id").alias("least")), "key")
                  .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"), F.col("least").alias("key")), "query-vectors")
    wanted = asked.groupBy("key").agg(F.first("wanted").alias("vector"))
    asking = hashed(wanted, tables, probes).withColumnsRenamed({"keys": "query_keys", "vectors": "wanted"})
    # Each query stands in tables x probes buckets, far more than its stored size tells: sorted, the copies never gather in one place.
    pairs = compared(asking.hint("merge").join(hashed(some, tables, 1), ["tab", "bucket"]), k + 1)
    distance = F.sqrt(F.aggregate(F.zip_with("wanted", "vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))

    def ranked(pairs: DataFrame) -> DataFrame:
        """The nearest distinct vectors, then the nearest rows that hold them."""
        near = Window.partitionBy("query_key").orderBy("score", "key")
        best = pairs.groupBy("query_key", "key").agg(F.min("score").alias("score")).withColumn("n", F.row_number().over(near))
        each = (best.where(F.col("n") <= k + 1).select("query_key", "key").join(some, "key")
                .join(asked.withColumnRenamed("key", "query_key"), "query_key").where(F.size("wanted") == F.size("vector"))
                .select("query_id", distance.alias("score"), F.explode("ids").alias("vec_id")).where("vec_id <> query_id"))
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stage(ranked(pairs), "nearest")
    short = asked.join(found.where(F.col("rank") == k), "query_id", "left_anti").select(F.col("key").alias("query_key"), "wanted").distinct()
    short = stage(short, "short-queries")
    if short.isEmpty():
        return found
    rest = (short.withColumn("width", F.size("wanted")).join(some.withColumn("width", F.size("vector")), "width")
            .select("query_key", "key", distance.alias("score")))
    again = ranked(rest)
    return found.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.where(F.col("vec_id") % 100 == 0), 10)
