"""Finds license notices: exact phrases, and text blocks that contain most of a license template's words.

The templates' words are ordered by their frequency over all documents. To
share enough words with a template, a block must hold one of its rarest ones
(the prefix), so documents meet templates in a join on those words alone. Only
blocks around them are compared in full. Blocks overlap and may cross line
ends, so a notice may be wrapped and hold some more words, such as "the terms
of".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.license_texts import GRANTS, NOTICES, Template
from flightdeck.llm.texts import read_table, words

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
TEMPLATES = NOTICES + GRANTS
OVERLAP = 4  # blocks that hold a word; each is twice as long as its template


def array_of(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def ranked_templates(docs: DataFrame, templates: list[Template], threshold: float) -> DataFrame:
    """One row for each template: its distinct words, rarest first, the prefix, the words needed and the step between blocks."""
    listed = docs.sparkSession.createDataFrame([(n, *t) for n, t in enumerate(templates)],
                                               "template int, label string, telling array<string>, text string")
    listed = listed.withColumn("own", words(F.col("text")))
    wanted = [r[0] for r in listed.select(F.explode("own")).distinct().collect()]
    counts = (docs.select(F.explode(F.filter(words(F.col("text")), lambda w: w.isin(wanted))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")))
    order = F.transform(F.array_sort(F.collect_set(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))), lambda w: w["word"])
    ranked = (listed.select("template", "label", "telling", F.ceil(F.size("own") * 2 / OVERLAP).cast("int").alias("step"), F.explode("own").alias("word"))
              .join(counts, "word", "left").groupBy("template", "label", "telling", "step").agg(order.alias("ranked")))
    need = F.ceil(F.size("ranked") * threshold - 1e-9).cast("int")
    ranked = ranked.withColumn("need", need).withColumn("prefix", F.slice("ranked", 1, F.size("ranked") - F.col("need") + 1))
    return docs.sparkSession.createDataFrame(ranked.collect(), ranked.schema)  # as many rows as templates, counted once


def best_share() -> Column:
    """The largest share of the template's words in a block with all telling phrases; null if none holds enough."""
    size = F.col("step") * OVERLAP
    rare = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("prefix", F.get("words", i)))
    last = F.transform(rare, lambda i: F.floor(i / F.col("step")).cast("int"))
    numbers = F.array_distinct(F.flatten(F.transform(last, lambda b: F.sequence(F.greatest(b - (OVERLAP - 1), F.lit(0)), b))))
    blocks = F.transform(numbers, lambda b: F.slice("words", b * F.col("step") + 1, size))
    shared = F.transform(F.filter(blocks, lambda b: F.size(b) >= F.col("need")), lambda b: F.struct(
        F.size(F.array_intersect(b, "ranked")).alias("n"), F.concat(F.lit(" "), F.array_join(b, " "), F.lit(" ")).alias("text")))
    alike = F.filter(shared, lambda s: (s["n"] >= F.col("need")) & F.forall(
        "telling", lambda phrase: F.contains(s["text"], F.concat(F.lit(" "), phrase, F.lit(" ")))))
    return F.array_max(F.transform(alike, lambda s: s["n"])) / F.size("ranked")


def similar_texts(listed: DataFrame, templates: DataFrame) -> DataFrame:
    """The labels and best share of each text (by ``_id`` and ``_hash``) with a block similar to a template."""
    prefix = [r[0] for r in templates.select(F.explode("prefix")).distinct().collect()]
    # an outer explode keeps Spark from repeating the split into words in a filter before it
    held = listed.withColumn("held", F.array_intersect(array_of(sorted(prefix)), "words")).withColumn("word", F.explode_outer("held"))
    met = held.join(F.broadcast(templates.withColumn("word", F.explode("prefix"))), "word")
    once = F.get(F.array_intersect("prefix", "held"), 0) == F.col("word")  # a text meets a template by its rarest common word only
    return (met.where(once & (F.size("words") >= F.col("need"))).select("_id", "_hash", "label", best_share().alias("share"))
            .groupBy("_id", "_hash")
            .agg(F.array_sort(F.collect_set(F.when(F.col("share").isNotNull(), F.col("label")))).alias("similar_labels"), F.max("share").alias("share")))


def phrase_places(label: str, own: list[str]) -> Column:
    """Places (start, label) where the phrase's words stand consecutively."""
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                  lambda i: (F.get("words", i) == own[0]) & (F.slice("words", i + 1, F.lit(len(own))) == array_of(own)))
    found = F.transform(at, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.array_contains("words", max(own, key=len)), found)


def scan_licenses(docs: DataFrame, phrases: dict[str, str], templates: list[Template], threshold: float = 0.8) -> DataFrame:
    """doc_id, n_words, places (start, label) of exact phrases, labels of similar blocks and the best share.

    One row for each input row; rows meet their labels by id and text, so null or repeated ids do no harm. A null text is
    empty: it has no words, places or labels. Other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    listed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.xxhash64(text).alias("_hash"),
                         words(text).alias("words"))
    empty = F.array().cast("array<struct<start:bigint,label:string>>")
    places = F.array_sort(F.concat(*[F.coalesce(phrase_places(label, phrase.split()), empty) for label, phrase in phrases.items()]))
    exact = listed.select("doc_id", "_id", "_hash", F.size("words").cast("long").alias("n_words"), places.alias("places"))
    similar = similar_texts(listed.drop("doc_id"), ranked_templates(docs, templates, threshold))
    return exact.join(similar, ["_id", "_hash"], "left").select(
        "doc_id", "n_words", "places", F.coalesce("similar_labels", F.array().cast("array<string>")).alias("similar_labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents."""
    found = scan_licenses(read_table(spark, folder, "documents"), PHRASES, TEMPLATES)
    base = F.array_sort(F.array_distinct(F.col("places.label")))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
                        F.concat_ws(",", base).alias("base_labels"),
                        F.concat_ws(",", F.array_sort(F.array_union(base, F.col("similar_labels")))).alias("labels"), "score")
