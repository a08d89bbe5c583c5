"""SimHash near-duplicates, found by a pigeonhole rule with unequal parts.

Bits that vary together are grouped into parts. Each part gets its own
distance threshold, chosen by dynamic programming over estimated candidate
counts, so that any two fingerprints within the distance limit agree within
the threshold on at least one part. Buckets are probed by part and verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.texts import hash_sample, per_text, read_table
from flightdeck.session import stage

PARTS = 3
BUSY = 200  # fingerprints in a bucket from which links go through shared neighbours instead of pairs


def fingerprint(text: str, size: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; zero without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    if len(words) < size:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 20_000):
        bits = np.unpackbits(hashes[at:at + 20_000].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """doc_id and fp (64 bits in a long) for every row; null text counts as empty."""
    return per_text(docs, lambda texts: [(fingerprint(t, size),) for t in texts], "fp long")


def fingerprint_of(text: Column, size: int = 3) -> Column:
    """The same fingerprint as a column of the table that holds the texts."""
    @F.pandas_udf("long")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t or "", size)).astype("int64")
    return measured(text)


def choose_parts(sample: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of the parts to probe.

    The sample only steers cost: any choice it leads to finds every link,
    since the thresholds plus one add up to ``distance`` + 1.
    """
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, 64).astype(float)
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, parts = set(range(64)), []
    for i in range(PARTS):
        part = [min(left)]
        left.discard(part[0])
        while len(part) < (64 + PARTS - 1 - i) // PARTS:
            best = max(sorted(left), key=lambda b: alike[b, part].sum())
            part.append(best)
            left.discard(best)
        parts.append(part)
    cost = np.full((PARTS, distance + 2), 0.0)
    few = bits[:1000]
    for i, part in enumerate(parts):
        own = few[:, part]
        apart = own @ (1 - own).T
        apart += apart.T
        for t in range(distance + 1):
            probes = sum(1 for k in range(t + 1) for _ in combinations(part, k))
            cost[i, t + 1] = (apart <= t).sum() + probes * len(few)
    best = {0: (0.0, [])}
    for i in range(PARTS):
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, picks) in best.items():
            for share in range(distance + 2 - used):
                offer = (so_far + cost[i, share], [*picks, share - 1])
                if used + share not in nxt or offer[0] < nxt[used + share][0]:
                    nxt[used + share] = offer
        best = nxt
    masks = [sum(1 << b for b in part) for part in parts]
    return [(m, t) for m, t in zip(masks, best[distance + 1][1]) if t >= 0]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``distance`` (2 at most) bits.

    Small buckets give every close pair. In a busy bucket each fingerprint
    joins the smallest one that shares a neighbour one bit away: two that
    differ in at most two bits always share one, so the same groups result
    from a number of rows that is linear in the bucket.
    """
    if distance > 2:
        raise ValueError("shared neighbours connect fingerprints up to two bits apart")
    sample = [r["fp"] for r in hash_sample(prints, ["fp"], 4000).collect()]
    if len(sample) < 2:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    data, probes = None, None
    for i, (mask, threshold) in enumerate(choose_parts(np.array(sample, np.int64), distance)):
        places = [b for b in range(64) if mask >> b & 1]
        flips = [signed(sum(1 << b for b in c)) for k in range(threshold + 1) for c in combinations(places, k)]
        key = F.col("fp").bitwiseAND(F.lit(signed(mask)))
        stored = prints.select(F.lit(i).alias("part"), key.alias("key"), "fp")
        asked = prints.select(F.lit(i).alias("part"), key.alias("own"), F.col("fp").alias("a"),
                              F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        asked = asked.select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "a")
        data = stored if data is None else data.unionByName(stored)
        probes = asked if probes is None else probes.unionByName(asked)
    busy = stage(data.groupBy("part", "key").count().where(F.col("count") > BUSY).select("part", "key"), "busy-buckets")
    quiet = data.join(busy, ["part", "key"], "left_anti")
    pairs = (probes.join(quiet, ["part", "key"])
             .where((F.col("a") < F.col("fp")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fp"))) <= distance))
             .select("a", F.col("fp").alias("b")))
    # At threshold 0 probes equal the stored keys; with more, those that reach a busy bucket belong to it too.
    crowded = probes.join(busy, ["part", "key"], "left_semi").select("a").distinct()
    near = [0, *(signed(1 << b) for b in range(64))] if distance == 2 else [signed(1 << b) for b in range(64)]
    around = crowded.select("a", F.explode(F.array(*map(F.lit, [0, *near]))).alias("flip")) \
        .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("near"))
    if distance < 2:
        return pairs.distinct() if distance == 0 else pairs.unionByName(
            around.select("near", "a").join(crowded.withColumnRenamed("a", "near"), "near", "left_semi")
            .where("a < near").select("a", F.col("near").alias("b"))).distinct()
    least = around.groupBy("near").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    shared = around.join(least, "near").where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(shared).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node connected to each node that has a link.

    Each round points all neighbours of a node to the smallest of them, first
    for the larger neighbours and then for the smaller, until links form stars.
    """
    now = stage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root"), "links")
    before = None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
        )).alias("x")).select("x.*").where("node <> root").distinct()
        now = stage(small, "links")
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return now
        before = state


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fp and component_id, the smallest doc_id linked to the row directly or through others.

    One row for each input row. ``root``, a fingerprint, names the component
    where ids can't. Rows without words share fingerprint zero.
    Repeated ids are allowed; a null id never names a component unless all
    its members lack one.
    """
    prints = stage(fingerprints(docs, size), "fingerprints")
    smallest = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(links(smallest.select("fp"), distance))
    rooted = smallest.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fp", "component_id", "root"), "fp").select(
        "doc_id", "fp", "component_id", "root")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), 3, 2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
