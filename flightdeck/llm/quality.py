"""Quality rules that judge a document, and the host it comes from.

A rule that a document breaks says little; one that most documents of a host
break says what its other pages are like. Failures are counted by host and
rule, and a host's rate is drawn towards what all hosts show, the more the
fewer documents it has. Hosts that fail lose all their documents.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.texts import in_small_batches, read_table
from flightdeck.session import stage

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

# What a document breaks, as a condition on its measures. The first two also reject it by themselves.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > n_words",
}
OWN_RULES = ["few_words", "repeated_words"]


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """How many words lie in a run of ``size`` words that occurs twice or more."""
    runs = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    total = end = 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            total += at + size - max(at, end)
            end = at + size
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text. Words end at ASCII white space, lines at line feeds; lines without a word don't count."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


def with_measures(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the ``MEASURES`` of each row's whole text."""
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES, dtype="int64")
    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).alias("host"), measured("text").alias("m")).select("doc_id", "host", "m.*")


def beta_prior(hosts: DataFrame, rules: list[str], least: float = 5.0) -> dict[str, tuple[float, float]]:
    """By rule, the mean failure rate and the weight of the beta prior, in documents, from the spread of all hosts' rates.

    The spread beyond what chance gives hosts of their sizes is what hosts
    differ by. If there is none, the prior outweighs every host. It counts as
    ``least`` documents at least, so that no host falls by one or two.
    """
    sums = [F.sum(r).alias(r) for r in rules] + [F.sum(F.col(r) * F.col(r) / F.col("size")).alias(f"{r}_squares") for r in rules]
    row = hosts.agg(F.count("*").alias("hosts"), F.sum("size").alias("size"), F.sum(F.col("size").cast("double") ** 2).alias("size_squares"), *sums).first()
    out = {}
    for rule in rules:
        total = row["size"] or 0
        mean = row[rule] / total if total else 0.0
        chance, spread = mean * (1 - mean), 0.0
        room = total - row["size_squares"] / total - (row["hosts"] - 1) if total else 0.0
        if chance > 0 and room > 0:
            beyond = row[f"{rule}_squares"] - row[rule] ** 2 / total - chance * (row["hosts"] - 1)
            spread = min(max(beyond / (chance * room), 0.0), 0.999)
        out[rule] = mean, max(least, 1 / spread - 1) if spread > 0 else 1e12
    return out


def host_rates(measures: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(host, host_rate): for each host, the largest of its shrunken failure rates. Rows without a host have none."""
    hosts = stage(measures.where("host is not null").groupBy("host")
                  .agg(F.count("*").alias("size"), *[F.count_if(F.expr(broken)).alias(rule) for rule, broken in rules.items()]), "host-failures")
    prior = beta_prior(hosts, list(rules))
    rates = [(F.col(rule) + mean * weight) / (F.col("size") + weight) for rule, (mean, weight) in prior.items()]
    return hosts.select("host", F.greatest(*rates).alias("host_rate"))


def judge(docs: DataFrame, host: str, rules: dict[str, str] = RULES, own_rules: list[str] = OWN_RULES, limit: float = 0.5) -> DataFrame:
    """doc_id, the measures, base_failed, kept and host_rate for each row of ``docs``.

    A row is dropped if it breaks one of ``own_rules``, or if its host breaks
    any rule at a shrunken rate above ``limit``. Rows without a host are
    judged by themselves. A null text has no words. Repeated and null ids and
    columns of any other name do no harm.
    """
    measures = stage(with_measures(docs, host), "quality-measures")
    failed: Column = F.greatest(*[F.expr(rules[r]) for r in own_rules]) if len(own_rules) > 1 else F.expr(rules[own_rules[0]])
    return (measures.withColumn("base_failed", failed).join(host_rates(measures, rules), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= limit))
            .select("doc_id", *MEASURES[:-1], "base_failed", "kept", "host_rate", "n_lines"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of all documents; their source is their host."""
    return judge(read_table(spark, folder, "documents"), "source")
