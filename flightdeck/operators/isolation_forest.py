"""A one-feature isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fit and score follow the usual defaults: 100 trees, each grown on
min(256, n) rows drawn without replacement, uniform split points, a depth
limit of ceil(log2(sample size)), and the score 2^(-mean path / c(sample)).
A row is flagged when its score is strictly above the interpolated
(1 - contamination) quantile of all rows' scores.

How it scales:

* Sampling reads the data once: a seeded hash of each row gives a uniform
  key; an oversampled Bernoulli filter keeps a few times the 100 x 256
  rows needed and the smallest keys are taken. Only that bounded sample is
  materialised (checkpointed), never the table.
* Trees grow in parallel, one pandas group per tree.
* With one feature the forest is a step function over at most
  trees x (sample - 1) breakpoints, so the model that reaches the driver
  and is broadcast is bounded by the parameters, not by the data.
* Rows are scored on the JVM with a binary-search ``Bucketizer`` and a
  broadcast join to the per-interval flags; the threshold comes from row
  counts per interval, again bounded by the model size.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.session import checkpoint_root, stage

# Tree growing runs in Python workers; ship this module's code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
PATH_SCALE = 1_000_000_000  # paths are summed as scaled integers so equal sums tie exactly


def average_path_length(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def grow_tree(values: np.ndarray, depth_limit: int, rng: np.random.Generator) -> tuple[list[float], list[float]]:
    """Grow one isolation tree on a 1-D sample.

    Returns the sorted split points and the path length of each of the
    len(splits) + 1 intervals they cut the line into; a value x falls in
    interval ``searchsorted(splits, x, side="right")``. Values below a split
    go left. The walk is in order, so splits come out ascending.
    """
    splits: list[float] = []
    paths: list[float] = []

    def grow(node: np.ndarray, depth: int) -> None:
        if depth >= depth_limit or len(node) <= 1 or node[0] == node[-1]:
            paths.append(depth + average_path_length(len(node)))
            return
        lo, hi = node[0], node[-1]
        p = lo + rng.random() * (hi - lo)
        grow(node[node < p], depth + 1)
        splits.append(float(p))
        grow(node[node >= p], depth + 1)

    grow(np.sort(np.asarray(values, dtype=float)), 0)
    return splits, paths


def _grow_tree_frame(seed: int, depth_limit: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        splits, paths = grow_tree(pdf["value"].to_numpy(dtype=float), depth_limit, rng)
        uppers = list(splits) + [np.inf]
        return pd.DataFrame({"tree": tree, "upper": uppers, "path": paths})
    return grow


@dataclass
class IsolationForestModel:
    """A fitted one-feature forest as per-interval flags.

    ``splits`` are Bucketizer edges (with -inf and +inf); ``flags`` holds
    one boolean per interval. ``None`` splits mean every row scores alike,
    so nothing is flagged.
    """

    splits: list[float] | None
    scores: list[float]
    flags: list[bool]
    threshold: float | None
    rows: int
    values: DataFrame | None = None

    def distinct_flags(self, value_col: str, output_col: str) -> DataFrame | None:
        """Each distinct value (null included, never flagged) with its flag, from the staged values."""
        if self.values is None:
            return None
        distinct = self.values.select(F.col("value").alias(value_col)).distinct()
        return self.transform(distinct, value_col, output_col)

    def transform(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``: whether the row's value is an outlier (null value: false)."""
        if self.splits is None:
            return df.withColumn(output_col, F.lit(False))
        bucket = f"_{output_col}_bucket"
        spark = df.sparkSession
        table = spark.createDataFrame(
            [(float(i), f) for i, f in enumerate(self.flags)],
            T.StructType([T.StructField(bucket, T.DoubleType()), T.StructField(output_col, T.BooleanType())]))
        src = df.withColumn(bucket, F.coalesce(F.col(value_col).cast("double"), F.lit(float("nan"))))
        bucketed = Bucketizer(splits=self.splits, inputCol=bucket, outputCol=f"{bucket}_i",
                              handleInvalid="keep").transform(src)
        # The interval table is bounded by trees x sample size, so it is broadcast.
        joined = bucketed.join(F.broadcast(table.withColumnRenamed(bucket, f"{bucket}_i")), f"{bucket}_i", "left")
        return joined.withColumn(output_col, F.coalesce(F.col(output_col), F.lit(False))).drop(bucket, f"{bucket}_i")


def _uniform_key(df: DataFrame, seed: int):
    """A uniform [0, 1) key from a seeded hash of the whole row.

    Deterministic for given rows, so recomputing a lost partition draws the
    same sample, and independent of partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def fit_isolation_forest(df: DataFrame, value_col: str, seed: int = 42, trees: int = 100,
                         max_samples: int = 256, contamination: float = 0.1,
                         key_col: str | None = None, input_staged: bool = False) -> IsolationForestModel:
    """Fit a forest on the non-null, non-NaN values of ``value_col`` and derive the flag threshold.

    The (value, sampling key) pairs are projected and staged once, so
    counting, sampling and the threshold's interval counts read 16 bytes per
    row instead of re-deriving the value from the source each time.
    ``key_col`` names a precomputed uniform [0, 1) key; by default the key is
    a seeded hash of the frame's row. Rows with equal keys are sampled
    together, so a frame holding only the value column should be given a key
    computed from the full source rows (see :func:`uniform_key`).
    ``input_staged`` says ``df`` is already a stored narrow copy, so the
    pairs are read from it instead of being staged again.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key = F.col(key_col) if key_col else _uniform_key(df, seed)
    pairs = df.select(F.col(value_col).cast("double").alias("value"), key.alias("u"))
    # An input that is itself a staged narrow copy is read as it is.
    staged = pairs if input_staged else stage(pairs, "forest-values")
    keyed = staged.where(F.col("value").isNotNull() & ~F.isnan("value"))
    n = keyed.count()
    if n < 2:
        return IsolationForestModel(None, [], [], None, n, staged)
    psi = min(max_samples, n)
    pool = min(trees * psi, n)
    fraction = min(1.0, (1.5 * pool + 10 * math.sqrt(pool) + 64) / n)
    sample = stage(keyed.where(F.col("u") < fraction).orderBy("u", "value").limit(pool), "forest-sample")
    if sample.count() < pool:
        sample = stage(keyed.orderBy("u", "value").limit(pool), "forest-sample")
    # The pool is bounded by trees x psi rows, so ranking it in one task is fine.
    ranked = sample.withColumn("rank", F.row_number().over(Window.orderBy("u", "value")) - 1)
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    # Tree t takes ranks t*psi .. t*psi + psi - 1, wrapping around the pool.
    assigned = (ranked.select("value", "rank", tree.alias("tree"))
                .where(F.pmod(F.col("rank") - F.col("tree") * psi, F.lit(pool)) < psi))
    depth_limit = int(math.ceil(math.log2(max(psi, 2))))
    forest = (assigned.select("tree", "value").groupBy("tree")
              .applyInPandas(_grow_tree_frame(seed, depth_limit), "tree int, upper double, path double")
              .toPandas())
    model = _model_from_forest(keyed, forest, trees, psi, contamination, n)
    model.values = staged
    return model


def uniform_key(df: DataFrame, seed: int, columns: list[str] | None = None):
    """A uniform [0, 1) sampling key from a seeded hash of ``columns`` (default: all).

    Hashing a few identifying columns instead of the whole row keeps the
    fit's scan narrow; rows equal on them share a key and are sampled together.
    """
    return _uniform_key(df.select(*columns) if columns else df, seed)


def _model_from_forest(keyed: DataFrame, forest: pd.DataFrame, trees: int, psi: int,
                       contamination: float, n: int) -> IsolationForestModel:
    per_tree = []
    for _, g in forest.sort_values(["tree", "upper"]).groupby("tree"):
        uppers = g["upper"].to_numpy()
        per_tree.append((uppers[:-1], np.round(g["path"].to_numpy() * PATH_SCALE).astype(np.int64)))
    edges = np.unique(np.concatenate([t[0] for t in per_tree])) if per_tree else np.array([])
    if len(edges) == 0:
        return IsolationForestModel(None, [], [], None, n)
    starts = np.concatenate([[-np.inf], edges])
    total = np.zeros(len(starts), dtype=np.int64)
    for splits, paths in per_tree:
        total += paths[np.searchsorted(splits, starts, side="right")]
    mean_path = total / (len(per_tree) * PATH_SCALE)
    scores = np.power(2.0, -mean_path / average_path_length(psi))
    splits = [-math.inf] + edges.tolist() + [math.inf]
    probe = IsolationForestModel(splits, scores.tolist(), [False] * len(scores), None, n)
    counts = _interval_counts(probe, keyed)
    threshold = _rank_threshold(scores, counts, n, 1.0 - contamination)
    flags = [bool(s > threshold) for s in scores]
    return IsolationForestModel(splits, scores.tolist(), flags, threshold, n)


def _interval_counts(model: IsolationForestModel, keyed: DataFrame) -> np.ndarray:
    """Rows per model interval: one partial aggregate, bounded output."""
    bucketed = Bucketizer(splits=model.splits, inputCol="value", outputCol="b",
                          handleInvalid="keep").transform(keyed.select("value"))
    counts = np.zeros(len(model.scores), dtype=np.int64)
    for row in bucketed.groupBy("b").count().collect():
        if int(row["b"]) < len(counts):
            counts[int(row["b"])] = row["count"]
    return counts


def _rank_threshold(scores: np.ndarray, counts: np.ndarray, n: int, q: float) -> float:
    """The score at 0-based rank floor(q (n - 1)) of all rows' scores.

    A score is strictly above the linearly interpolated q-quantile exactly
    when it is strictly above this order statistic.
    """
    k = int(math.floor(q * (n - 1)))
    order = np.argsort(scores, kind="stable")
    cumulative = np.cumsum(counts[order])
    return float(scores[order][np.searchsorted(cumulative, k + 1)])


def isolation_forest_flags(df: DataFrame, value_col: str, output_col: str, seed: int = 42,
                           **params) -> DataFrame:
    """One row per distinct value of ``value_col`` with its outlier flag."""
    model = fit_isolation_forest(df, value_col, seed=seed, **params)
    return model.transform(df.select(value_col).distinct(), value_col, output_col)
