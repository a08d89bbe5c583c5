"""Toxicity categories predicted by a chain of linear classifiers.

Each category's model sees the words of a text, their beginnings (so that a
stem counts with endings never seen before) and the probabilities that the
earlier models gave. In training these come from models that did not see the
row (out-of-fold), so later models learn from honest inputs. The models are
fitted on a bounded number of labelled documents; scoring runs on all. Words
are counted and chosen by Spark, so the session's own process only holds which
of a few hundred chosen ones each example has.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.texts import hash_sample, in_small_batches, read_table
from flightdeck.session import stage

CATEGORIES = ["junk", "toxic"]
FOLDS = 3
PIECES = 32  # tasks over which the examples are dealt for counting
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_and_stems(text: str | None) -> set[str]:
    """The distinct words, and their first three to seven characters with an asterisk."""
    own = {w.decode() for w in set(WORD.findall((text or "").encode().lower()))}
    return own | {w[:n] + "*" for w in own for n in range(3, min(len(w), 7) + 1)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class LinearModel:
    """Logistic regression on the words and stems most tied to a label, and on earlier probabilities."""

    def __init__(self, texts: list[set[str]], earlier: np.ndarray, label: np.ndarray, features: int, ridge: float = 1.0):
        counts, among = Counter(), Counter()
        for own, one in zip(texts, label):
            counts.update(own)
            if one:
                among.update(own)
        rows, ones = len(texts), float(label.sum())
        self.words: dict[str, int] = {}
        if 0 < ones < rows:
            known = sorted(w for w, n in counts.items() if n >= 3)
            total = np.array([counts[w] for w in known], float)
            inside = np.array([among[w] for w in known], float)
            spread = np.sqrt(total * (1 - total / (rows + 1)) * ones / rows * (1 - ones / rows)) + 0.5
            tie = np.abs(inside - total * ones / rows) / spread
            self.words = {known[i]: k for k, i in enumerate(np.argsort(-tie, kind="stable")[:features])}
        x = self.inputs(texts, earlier)
        # Without both answers there is nothing to learn, and no text is suspected.
        share = (ones + 0.5) / (rows + 1) if 0 < ones < rows else 1e-9
        weights = np.zeros(x.shape[1])
        weights[-1] = np.log(share / (1 - share))
        penalty = np.full(len(weights), ridge)
        penalty[-1] = 1e-3
        for _ in range(25 if 0 < ones < rows else 0):  # Newton steps
            p = sigmoid(x @ weights)
            slope = x.T @ (p - label) + penalty * weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, slope)
            weights -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
            if np.abs(step).max() < 1e-6:
                break
        self.weights = weights

    def inputs(self, texts: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words) + earlier.shape[1] + 1))
        for row, own in enumerate(texts):
            x[row, [self.words[w] for w in own & self.words.keys()]] = 1
        x[:, len(self.words):-1] = earlier
        x[:, -1] = 1
        return x

    def predict(self, texts: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(texts, earlier) @ self.weights)


class ToxicityChain:
    """One linear model for each category, in order."""

    def __init__(self, own: list[set[str]], labels: np.ndarray, fold: np.ndarray, features: int = 300):
        """``own`` holds each example's words and stems, ``labels`` a 0/1 column per category, ``fold`` its part."""
        earlier = np.zeros((len(own), 0))
        self.models = []
        for label in labels.T:
            self.models.append(LinearModel(own, earlier, label, features))
            unseen = np.zeros(len(own))
            for k in range(FOLDS):
                inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                part = LinearModel([own[i] for i in inside], earlier[inside], label[inside], features)
                unseen[outside] = part.predict([own[i] for i in outside], earlier[outside])
            earlier = np.column_stack([earlier, unseen])

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """A column of probabilities for each category."""
        out = np.zeros((len(texts), len(self.models)))
        for at in range(0, len(texts), 500):
            own = [words_and_stems(t) for t in texts[at:at + 500]]
            for k, model in enumerate(self.models):
                out[at:at + 500, k] = model.predict(own, out[at:at + 500, :k])
        return out


def strongest_words(examples: DataFrame, features: int) -> DataFrame:
    """The words and stems most tied to a category, for each model of the chain, in column ``word``.

    Each model leaves out one fold, or none. All counts come from a single
    grouping by word; the measure is that of :class:`LinearModel`.
    """
    held, ones = [f"n{k}" for k in range(FOLDS)], [[f"{c}{k}" for k in range(FOLDS)] for c in CATEGORIES]
    counters = [F.count_if(F.col("fold") == k).alias(held[k]) for k in range(FOLDS)]
    counters += [F.count_if((F.col("fold") == k) & (F.col(c) == 1)).alias(ones[i][k])
                 for i, c in enumerate(CATEGORIES) for k in range(FOLDS)]
    sizes = examples.agg(*counters).first()
    counts = examples.select("fold", *CATEGORIES, F.explode("own").alias("word")).groupBy("word").agg(*counters)
    ties = []
    for i in range(len(CATEGORIES)):
        for left_out in [None, *range(FOLDS)]:
            among = [k for k in range(FOLDS) if k != left_out]
            rows, positive = sum(sizes[held[k]] for k in among), sum(sizes[ones[i][k]] for k in among)
            if not 0 < positive < rows:
                continue
            total, inside = sum(F.col(held[k]) for k in among), sum(F.col(ones[i][k]) for k in among)
            spread = F.sqrt(total * (1 - total / (rows + 1)) * (positive / rows * (1 - positive / rows))) + 0.5
            ties.append(F.when(total >= 3, F.struct(F.lit(len(ties)).alias("model"),
                                                    F.abs((inside - total * (positive / rows)) / spread).alias("tie"))))
    if not ties:
        return counts.select("word").limit(0)
    best = Window.partitionBy("model").orderBy(F.desc("tie"), "word")
    return (counts.select("word", F.inline(F.array_compact(F.array(*ties))))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= features).select("word").distinct())


def fit_chain(docs: DataFrame, labels: DataFrame, examples: int = 6000, features: int = 300) -> ToxicityChain:
    """Fits on at most ``examples`` labelled documents, chosen by a hash of their ids.

    Labels with a null are left out. A category without labels of both kinds
    can't be learned; all its probabilities are about zero.
    """
    in_small_batches(docs)
    known = labels.where("doc_id is not null and toxic is not null and quality is not null").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chosen = hash_sample(known, ["doc_id"], examples)  # some ten bytes each
    texts = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")

    @F.pandas_udf("array<string>")
    def listed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(words_and_stems(text)))
    fold = F.pmod(F.xxhash64("doc_id", "text"), F.lit(FOLDS)).cast("int")
    rows = stage(hash_sample(texts, ["doc_id", "text"], examples).repartition(PIECES, F.xxhash64("doc_id", "text"))
                 .select(fold.alias("fold"), *CATEGORIES, listed("text").alias("own")), "toxicity-words")
    words = sorted(r["word"] for r in strongest_words(rows, features).collect())
    place = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("array<int>")
    def places(own: pd.Series) -> pd.Series:
        return own.map(lambda listed: [place[w] for w in listed if w in place])
    found = rows.select("fold", *CATEGORIES, places("own").alias("own")).toPandas()
    return ToxicityChain([{words[i] for i in own} for own in found["own"]], found[CATEGORIES].to_numpy(float),
                         found["fold"].to_numpy(), features)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` with p_junk and p_toxic; columns of these names are replaced. Null texts count as empty."""
    names = [f"p_{c}" for c in CATEGORIES]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict(texts.tolist()), columns=names)
    out = in_small_batches(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in names]).alias("_row"), scored("text").alias("_p"))
    return out.select("_row.*", "_p.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Category probabilities of all documents, and whether each is rejected as toxic."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_chain(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", "p_junk", "p_toxic", (F.col("p_toxic") >= 0.5).alias("rejected"))
