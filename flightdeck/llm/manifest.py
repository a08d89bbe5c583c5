"""A Merkle manifest: one root hash for a table, and a proof for each of its rows.

The rows of a group, in order of their id, are the leaves of a tree in which
every ``WIDTH`` consecutive nodes hash to their parent. Aligned blocks of
leaves keep each level as one hex string, so a parent is the hash of a
fixed-width piece of it, and a node's siblings are the pieces on both sides.
What a block comes to is a leaf of the next, smaller table of blocks, until
one node is left; the groups' nodes form a last tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import stage

WIDTH = 16
LEVELS = 2  # of a block
BLOCK = WIDTH ** LEVELS
HEX = 64  # characters of a digest
PATH = "array<struct<left: binary, right: binary>>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.transform(F.array(value), then)[0]


def digest(data: Column) -> Column:
    """SHA-256 as hex text in bytes, whose substrings don't need counting from the start."""
    return F.sha2(data, 256).cast("binary")


def leaf(values: list[Column]) -> Column:
    """Hash of a row's values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return digest(F.concat(*parts).cast("binary"))


def nodes(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level from the one at place ``first``."""
    return F.substring(level, first * HEX + 1, F.lit(count) * HEX)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place in its tree, from 0, and the tree's number of rows.

    Rows are dealt by ranges of tree and ``order``, so a tree of any size is
    spread over tasks; how many of its rows lie in earlier ranges comes from
    one row per range and tree.
    """
    ranged = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("row", F.monotonically_increasing_id()))
    ranged = stage(ranged, "manifest-order")
    part = F.shiftright("row", 33)
    sizes = ranged.groupBy("tree", part.alias("part")).agg(F.min("row").alias("start"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = sizes.select("tree", "part", "start", F.coalesce(before, F.lit(0)).alias("before"), F.sum("size").over(tree).alias("total"))
    return (ranged.withColumn("part", part).join(ranges, ["tree", "part"])
            .withColumn("place", F.col("row") - F.col("start") + F.col("before")).drop("part", "row", "start", "before"))


def blocks(rows: DataFrame, carried: list[str]) -> DataFrame:
    """One row per block: its levels, and its members' places and ``carried`` columns in order.

    ``rows`` has tree, place, total and node. Where a level of the tree has a
    single node there is nothing left to hash, and the next one equals it.
    """
    members = F.sort_array(F.collect_list(F.struct("place", "node", *carried)))
    table = rows.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.first("total").alias("total"), members.alias("members"))
    table = table.withColumn("level0", F.array_join(F.transform("members", lambda m: m["node"].cast("string")), "").cast("binary"))
    for k in range(LEVELS):
        below = F.col(f"level{k}")
        runs = F.sequence(F.lit(0), F.floor((F.octet_length(below) / HEX - 1) / WIDTH).cast("int"))
        above = F.array_join(F.transform(runs, lambda i: F.sha2(nodes(below, i * WIDTH, WIDTH), 256)), "").cast("binary")
        table = table.withColumn(f"level{k + 1}", F.when(F.col("total") > WIDTH ** k, above).otherwise(below))
    kept = F.transform("members", lambda m: F.struct(*[m[c].alias(c) for c in ["place", *carried]]))
    # Stored once, read twice: for the blocks above, and for the members' proofs.
    return stage(table.withColumn("members", kept), "manifest-blocks")


def grow(rows: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The tables of blocks from the leaves up; in the last one each tree is a single block."""
    tables = [blocks(rows, carried)]
    while not tables[-1].where(F.col("total") > BLOCK).isEmpty():
        tables.append(blocks(tables[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                               F.col(f"level{LEVELS}").alias("node")), []))
    return tables


def steps(at: Column) -> Column:
    """From a block's member up to the block's node: the siblings before and after it at each hash."""
    found = []
    for k in range(LEVELS):
        place = F.floor(at / WIDTH ** k).cast("int")
        start = place - place % WIDTH
        found.append(F.when(F.col("total") > WIDTH ** k, F.struct(
            nodes(F.col(f"level{k}"), start, place - start).alias("left"),
            nodes(F.col(f"level{k}"), place + 1, start + WIDTH - 1 - place).alias("right"))))
    return F.array_compact(F.array(*found))


def descend(tables: list[DataFrame], tops: DataFrame, member: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """What ``member`` makes of each leaf, its own digest and its path to the root, with the columns of ``tops``.

    ``tops`` has a row per tree with the path from the tree's node on. Paths
    are made from the top down: one row per block, never one per leaf, is
    joined to the table below.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    passed = [c for c in tops.columns if c not in ("tree", "path")]
    for table in tables[:0:-1]:
        below = F.transform("members", lambda m, i: F.struct(m["place"].alias("block"), F.concat(steps(i), F.col("above")).alias("path")))
        above = table.join(above.withColumnRenamed("path", "above"), ["tree", "block"]).select("tree", *passed, F.inline(below))
    made = F.transform("members", lambda m, i: let(F.concat(steps(i), F.col("above")), lambda path: member(m, nodes(F.col("level0"), i, 1), path)))
    return tables[0].join(above.withColumnRenamed("path", "above"), ["tree", "block"]).select(*passed, F.inline(made))


def fold(node: Column, path: Column) -> Column:
    """The root that a node and its siblings come to."""
    return F.aggregate(path, node, lambda own, step: digest(F.concat(step["left"], own, step["right"])))


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf's level to the root's, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"]).cast("string")), "")


def merkle_manifest(docs: DataFrame, fields: list[str], group: str, suspect: Column | None = None,
                    found: dict[str, Column] | None = None) -> DataFrame:
    """For every row: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``fields`` are hashed into the leaf. Rows of one ``group`` (null included)
    form a tree, ordered by doc_id, null first, then by leaf, so null or
    repeated ids and equal rows do no harm. When the proofs are checked,
    ``suspect`` rows read as ``found`` says, by column; a row that changed
    folds to another root and isn't verified. Other columns play no part. An
    empty table gives no rows.
    """
    later = leaf([(found or {}).get(c, F.col(c)) for c in fields])
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),  # null sorts first, then bytes
                         F.col("doc_id").cast("long").alias("doc_id"), leaf([F.col(c) for c in fields]).alias("node"),
                         F.when(F.lit(False) if suspect is None else suspect, later).alias("found"))
    # Texts are read and hashed once; dealing rows by range reads its input twice.
    trees = grow(placed(stage(leaves, "manifest-leaves"), ["doc_id", "node", "found"]), ["doc_id", "found"])
    groups = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col(f"level{LEVELS}").alias("node"))
    crown = grow(placed(groups, ["name"]), ["name"])
    top = crown[-1].select("tree", F.col(f"level{LEVELS}").cast("string").alias("root"), F.array().cast(PATH).alias("path"))
    named = descend(crown, top, lambda m, node, path: F.struct(m["name"].alias("tree"), node.cast("string").alias("subroot"), path.alias("path")))
    proofs = descend(trees, named, lambda m, node, path: F.struct(
        m["doc_id"].alias("doc_id"), node.cast("string").alias("leaf"), F.sha2(siblings(path), 256).alias("proof_sha256"),
        fold(F.coalesce(m["found"], node), path).cast("string").alias("folded_root")))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
