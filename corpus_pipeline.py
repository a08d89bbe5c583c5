"""Prepares a document table for training: each stage filters or rewrites what the one before it kept.

``run`` writes every stage's result as Parquet in the shared checkpoint folder
and reads it back, so a lost executor repeats one stage at most. Stages decide
by row: an id may be null or stand in several rows. A null text counts as
empty and stays null. Columns beyond id and text pass through untouched,
whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import bpe_codec, decontamination, personal_data, simhash, toxicity
from flightdeck.llm.texts import read_table
from flightdeck.session import stage


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and the whole row in one column, so that no other column's name can clash."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose predicted toxicity is below one half; all, where nothing is labelled toxic."""
    chain = toxicity.fit_chain(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(packed(docs), chain).where("p_toxic < 0.5").select("whole_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, a null id counting last.

    Rows that repeat an id keep their own groups, and of rows equal in id and
    fingerprint one stays.
    """
    found = simhash.near_duplicates(docs, 3, 2)
    rows = found.groupBy("root", "doc_id", "fp").count()
    kept = stage(rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", "count")).alias("row"))
                 .select(F.col("row.doc_id").alias("kept_id"), F.col("row.fp").alias("kept_fp"), F.col("row.count").alias("copies")),
                 "kept-documents")
    own = packed(docs).withColumn("fp", simhash.fingerprint_of(F.col("text")))
    left = own.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")) & (F.col("fp") == F.col("kept_fp")))
    if not kept.where("copies > 1").isEmpty():
        left = left.dropDuplicates(["kept_id", "kept_fp"])
    return left.select("whole_row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to one twentieth or more."""
    found = decontamination.contamination(packed(docs), read_table(spark, folder, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select("whole_row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    clean = personal_data.redact(docs, personal_data.fit_skip_chain(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents."""
    ranks = bpe_codec.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe_codec.encode_documents(docs, ranks).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
