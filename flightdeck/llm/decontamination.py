"""Finds benchmark passages in documents with a prefix-filtered join.

Every run of consecutive item words (a window) must occur whole, so its
rarest three-word shingle in the corpus is the only prefix token to join on;
a window of fewer words is its own shingle. That shingle's place in the window
gives the one possible start. The window must fit between there and the
document's end; the remaining candidates are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.texts import read_table, words
from flightdeck.session import stage

ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows with the ids of their items; an item shorter than ``size`` is one window."""
    listed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = listed.select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("at"))
    return (starts.select(F.col("item_id").cast("string").alias("item"), F.slice("words", F.col("at"), F.lit(size)).alias("window"))
            .groupBy("window").agg(F.sort_array(F.collect_set(F.coalesce("item", F.lit("")))).alias("items")))


def shingles(text_words: Column, size: int) -> Column:
    """Hashes of each run of ``size`` words, in order; empty for shorter lists."""
    return F.transform(F.array(text_words), lambda own: F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - size + 1, F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(own, i + k) for k in range(1, size)])))[0]


def placed_shingles(text_words: Column, sizes: list[int]) -> Column:
    """Every shingle of each of the given sizes with its place, and the number of words of the text."""
    return F.transform(F.array(text_words), lambda own: F.flatten(F.array(*[
        F.transform(shingles(own, size), lambda shingle, i: F.struct(i.alias("pos"), shingle.alias("shingle"), F.size(own).alias("length")))
        for size in sizes])))[0]


def by_size(windows: DataFrame, longest: int = 3) -> list[tuple[int, DataFrame]]:
    """The windows by the size of their shingles: ``longest`` words, or all words of a shorter window."""
    size = F.least(F.size("window"), F.lit(longest))
    return [(r[0], windows.where(size == r[0])) for r in windows.select(size.alias("size")).distinct().orderBy("size").collect()]


def anchors(placed: DataFrame, windows: DataFrame, gram: int) -> DataFrame:
    """Each window's rarest shingle over all documents and its place; a window with an unseen shingle can't occur."""
    counts = placed.groupBy("shingle").count()
    own = windows.select("window", "items", F.posexplode(shingles(F.col("window"), gram)).alias("place", "shingle"))
    return (own.join(counts, "shingle").groupBy("window")
            .agg(F.min(F.struct("count", "shingle", "place")).alias("rare"), F.count("*").alias("known"), F.first("items").alias("items"))
            .where(F.col("known") == F.size("window") - gram + 1)
            .select("rare.shingle", "rare.place", "window", "items"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 13) -> DataFrame:
    """All columns of ``docs`` plus n_words, n_hit and hit_items (sorted ids as text), which replace any so named.

    One row for each input row. A null text has no words. Rows are matched to
    their candidates by id and text, so null or repeated ids do no harm.
    """
    windows = stage(item_windows(items, size), "benchmark-windows")
    groups = by_size(windows) or [(3, windows)]
    wanted = stage(reduce(DataFrame.unionByName, [own.select(F.explode(shingles(F.col("window"), gram)).alias("shingle")) for gram, own in groups])
                   .distinct(), "benchmark-shingles")
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64("text").alias("_hash")]
    placed = stage(docs.select(*key, F.inline(placed_shingles(words(F.col("text")), [gram for gram, _ in groups])))
                   .join(wanted, "shingle", "left_semi"), "benchmark-places")
    rare = reduce(DataFrame.unionByName, [anchors(placed, own, gram) for gram, own in groups])
    start = F.col("pos") - F.col("place")
    starts = (placed.join(rare, "shingle").where((start >= 0) & (start + F.size("window") <= F.col("length")))
              .groupBy("_id", "_hash")
              .agg(F.sort_array(F.collect_set(F.struct(start.alias("start"), "window", "items"))).alias("_found")))
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *key).join(starts, ["_id", "_hash"], "left")
    true = F.transform(F.array(words(F.col("_row.text"))), lambda own: F.filter(
        "_found", lambda f: F.slice(own, f["start"] + 1, F.size(f["window"])) == f["window"]))[0]
    joined = joined.withColumn("_true", F.when(F.col("_found").isNotNull(), true))
    covered = F.aggregate(
        "_true", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda s, f: F.struct(
            F.greatest(s["end"], f["start"] + F.size(f["window"])).alias("end"),
            (s["total"] + F.greatest(F.lit(0), f["start"] + F.size(f["window"]) - F.greatest(s["end"], f["start"]))).alias("total")),
        lambda s: s["total"])
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("_true", lambda f: f["items"]))))
    n_words = F.regexp_count(F.coalesce("_row.text", F.lit("")), F.lit(ANY_CASE_WORD)).cast("long")
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in ("n_words", "n_hit", "hit_items")]
    return joined.select(*kept, n_words.alias("n_words"), F.coalesce(covered, F.lit(0)).alias("n_hit"),
                         F.coalesce(names, F.array().cast("array<string>")).alias("hit_items"))


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
