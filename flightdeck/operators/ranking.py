"""Dense row numbers in a global order without moving every row to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import checkpoint_root, stage


def with_global_index(df: DataFrame, order_cols: list[str], name: str, start: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: start, start + 1, ... in the order of ``order_cols``.

    The rows are range-partitioned on the order, the partitioned result is
    checkpointed so every later use sees the same partitions, partition
    sizes (one row per partition) give broadcast offsets, and rows are
    numbered within their own partition. Rows equal on ``order_cols`` get
    distinct numbers in an unspecified order, so callers number distinct keys.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps them in order.
    ranged = ((df.repartitionByRange(partitions, *ordering) if partitions else df.repartitionByRange(*ordering))
              .withColumn("_part", F.spark_partition_id()))
    ranged = stage(ranged, "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*ordering))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + within + (start - 1)).cast("bigint"))
            .drop("_part", "_offset"))


def dense_index_from_key(df: DataFrame, key_col: str, name: str, start: int = 1) -> DataFrame:
    """Add ``name``: dense numbers from a stored ``monotonically_increasing_id`` column.

    That id holds the partition index in its upper bits and the position
    within the partition (0, 1, ...) in its lower 33 bits, so per-partition
    sizes (one row per partition, broadcast) turn it into dense numbers
    without sorting or shuffling the rows. The key must have been stored
    with the rows, so every read sees the same numbers.
    """
    part = F.shiftright(F.col(key_col), 33)
    pos = F.col(key_col).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = df.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + pos + start).cast("bigint"))
            .drop("_part", "_offset"))


def with_dense_index(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name``: dense numbers start, start + 1, ... in the rows' stored order.

    The frame is staged once with its ``monotonically_increasing_id``, then
    numbered by :func:`dense_index_from_key`: no sort and no shuffle of rows.
    """
    checkpoint_root(df.sparkSession)
    stable = stage(df.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    return dense_index_from_key(stable, "_mid", name, start).drop("_mid")


def weighted_quantile(df: DataFrame, value_col: str, weight_col: str, q: float) -> float | None:
    """Exact linearly interpolated ``q``-quantile of values repeated ``weight`` times.

    The values are range-partitioned and staged; per-partition weight totals
    (one row per partition, broadcast) give each value's span of 0-based
    ranks [start, end) with a running sum inside its partition. Only the two
    rows holding ranks floor(q (n - 1)) and the next reach the driver.
    Returns None when the total weight is zero.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    data = df.where(F.col(value_col).isNotNull() & (F.col(weight_col) > 0)).select(
        F.col(value_col).alias("v"), F.col(weight_col).cast("bigint").alias("w"))
    ranged = stage(data.repartitionByRange("v").withColumn("_part", F.spark_partition_id()), "quantile")
    sizes = ranged.groupBy("_part").agg(F.sum("w").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    running = Window.partitionBy("_part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    spans = (ranged.join(F.broadcast(offsets), "_part")
             .withColumn("end", F.col("_offset") + F.sum("w").over(running))
             .withColumn("start", F.col("end") - F.col("w")))
    total = sizes.agg(F.sum("_size")).first()[0]
    if not total:
        return None
    position = q * (total - 1)
    lo = int(position // 1)
    hi = min(lo + 1, total - 1)
    picked = {}
    for row in spans.where(((F.col("start") <= lo) & (lo < F.col("end")))
                           | ((F.col("start") <= hi) & (hi < F.col("end")))).select("v", "start", "end").collect():
        for k in (lo, hi):
            if row["start"] <= k < row["end"]:
                picked[k] = row["v"]
    return picked[lo] + (position - lo) * (picked[hi] - picked[lo])
