"""Outliers by distance to the k-th nearest other row, in one dimension.

In one dimension the k nearest other rows of a value lie among the rows
sharing that value and its k nearest distinct values on each side. Values
are collapsed to (value, count), given a dense rank in value order, and
joined to the ranks k below and k above: a bounded fan-out per distinct
value, with no pairs within a group and no single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.ranking import weighted_quantile, with_global_index
from flightdeck.session import stage


# Distances are rounded to this many decimals so that gaps equal in exact
# arithmetic (durations are whole seconds) compare equal despite float error.
DISTANCE_DECIMALS = 9


def _distance(a, b):
    return F.round(F.abs(a - b), DISTANCE_DECIMALS)


def knn_distances(df: DataFrame, value_col: str, k: int = 5) -> DataFrame:
    """One row per distinct non-null value: value, rows holding it, k-th neighbour distance.

    The distance is null when the table holds k rows or fewer.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("cnt")))
    ranked = with_global_index(counts, ["value"], "rank", start=0)
    total = ranked.agg(F.sum("cnt")).scalar()
    offsets = [d for d in range(-k, k + 1) if d != 0]
    shifted = ranked.select(F.explode(F.array(*[F.lit(d) for d in offsets])).alias("d"),
                            F.col("rank").alias("n_rank"), F.col("value").alias("n_value"),
                            F.col("cnt").alias("n_cnt"))
    neighbours = (ranked.join(shifted, ranked["rank"] == shifted["n_rank"] + shifted["d"])
                  .select("value", _distance(F.col("n_value"), F.col("value")).alias("dist"),
                          F.col("n_cnt").alias("cnt")))
    itself = ranked.select("value", F.lit(0.0).alias("dist"), (F.col("cnt") - 1).alias("cnt"))
    candidates = (itself.unionByName(neighbours).groupBy("value")
                  .agg(F.array_sort(F.collect_list(F.struct("dist", "cnt"))).alias("c")))
    # Walk the (at most 2k + 1) candidates by distance until k rows are covered.
    walk = F.aggregate(
        "c", F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("double").alias("kth")),
        lambda acc, x: F.struct(
            (acc["seen"] + x["cnt"]).alias("seen"),
            F.coalesce(acc["kth"], F.when(acc["seen"] + x["cnt"] >= k, x["dist"])).alias("kth")))
    distances = candidates.select("value", walk["kth"].alias("knn_distance"))
    return (ranked.join(distances, "value")
            .select("value", "cnt", F.when(total > k, F.col("knn_distance")).alias("knn_distance")))


def knn_outliers(df: DataFrame, value_col: str, k: int = 5, quantile: float = 0.9) -> DataFrame:
    """Distinct values with their k-th neighbour distance and whether it is an outlier.

    A value is an outlier when its distance is strictly above the linearly
    interpolated ``quantile`` of all rows' distances (each distinct value
    weighted by its rows), computed exactly without gathering the distances
    in one task.
    """
    dist = stage(knn_distances(df, value_col, k), "knn-distances")
    per_distance = dist.groupBy("knn_distance").agg(F.sum("cnt").alias("rows"))
    cut = weighted_quantile(per_distance, "knn_distance", "rows", quantile)
    flag = F.col("knn_distance") > F.lit(cut) if cut is not None else F.lit(False)
    return dist.select(F.col("value").alias(value_col), "knn_distance",
                       F.coalesce(flag, F.lit(False)).alias("is_outlier"))
