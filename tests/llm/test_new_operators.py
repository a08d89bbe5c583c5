"""The manifest, the quality rules and the hard negatives against plain versions, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import hard_negatives as mining
from flightdeck.llm import manifest, quality
from flightdeck.llm.texts import lower_ascii
from tests.llm import brute

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, kept string, host string, tree string"


def documents(sizes: dict) -> list[tuple]:
    rows, rng = [], random.Random(8)
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows) * 3
            text = rng.choice([None, "", "Some WORDS é ÉCOLE", f"Text {i} " * rng.randint(1, 30)])
            rows.append((i, source, rng.choice([None, "en"]), rng.choice([None, 7]), text))
    rng.shuffle(rows)
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "own", "own", "own", "own") for r in rows], SCHEMA).repartition(5)


# One leaf, whole runs, a run of one at the end, more than one block, more sources than a run.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 16, "": 17, "b": 256, "é": 257, "z": 3, "B": 1}, {"a": 4400, "b": 2}, {f"s{i}": 2 for i in range(300)}],
                         ids=["one", "edges", "deep", "wide"])
def test_manifest(spark, sizes):
    rows = documents(sizes)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = manifest.merkle_manifest(table(spark, rows), FIELDS, "source", changed, {"text": lower_ascii(F.col("text"))})
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == brute.manifest(rows)


def test_manifest_of_repeated_rows_and_none(spark):
    rows = [(1, "a", None, None, "x")] * 3 + [(None, "a", None, None, None), (1, "a", None, None, "y")]
    found = manifest.merkle_manifest(table(spark, rows), FIELDS, "source").collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["leaf"] for r in found}) == 3
    assert manifest.merkle_manifest(table(spark, []), FIELDS, "source").isEmpty()


def quality_texts() -> list:
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcé#$", k=rng.randint(1, 5)))
    texts = [None, "", " \n\t\n ", "one", "a b c d e f g h", "a " * 40, "x\n" * 9, "line one\nline one\n line one\n\n\nline one"]
    for _ in range(40):
        part = [word() for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice([" ", "\n", "  ", "\r\n"]).join(part * rng.randint(1, 3) + [word() for _ in range(20)]))
    return texts


def test_quality_measures(spark):
    rows = [(i, "h", None, None, t) for i, t in enumerate(quality_texts())] + [(None, None, None, None, "x"), (1, "h", None, None, "x")]
    judged = quality.judge(table(spark, rows), "source").collect()
    assert len(judged) == len(rows)
    found = {r["doc_id"]: tuple(r)[1:6] for r in judged if r["doc_id"] not in (None, 1)}
    assert found == {i: brute.quality(t) for i, _, _, _, t in rows if i not in (None, 1)}
    for r in judged:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge(table(spark, []), "source").isEmpty()


def test_bad_hosts_lose_all_documents_and_small_ones_get_the_benefit_of_the_doubt(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("abcdefg", k=6)) for _ in range(40))
    hosts = {f"good{i}": (50, 1) for i in range(20)} | {"bad": (50, 45), "new": (1, 1), "mixed": (50, 10)} | {f"bad{i}": (40, 36) for i in range(2)}
    rows = []
    for host, (size, broken) in hosts.items():
        rows += [(len(rows) + i, host, None, None, good() + " $ # %% &" * 3 * (i < broken)) for i in range(size)]
    rows.append((len(rows), None, None, None, good() + " $$$$$$$$$"))
    judged = quality.judge(table(spark, rows), "source").join(spark.createDataFrame([r[:2] for r in rows], "doc_id long, source string"), "doc_id")
    kept = {r["source"]: r["kept"] for r in judged.groupBy("source").agg(F.min("kept").alias("kept")).collect()}
    assert {h for h, k in kept.items() if not k} == {"bad", "bad0", "bad1"}
    assert judged.where("base_failed").isEmpty()


def test_hard_negatives(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    vectors = [(centres[i % 6] + rng.normal(size=12) * 0.4).round(2).tolist() for i in range(900)]
    vectors[5] = vectors[11] = vectors[17]  # equal vectors under several labels
    rows = [(i, i % 4, v) for i, v in enumerate(vectors)]
    odd = [(1000, None, vectors[0]), (1001, 1, None), (1002, 1, [float("nan")] * 12), (1003, 1, [None] * 12), (1004, 1, [float("inf")] * 12),
           (1005, 1, [9.0, 9.0]), (1006, 1, [0.0] * 12), (None, 1, vectors[0])]
    frame = spark.createDataFrame([(*r, "own") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string").repartition(4)
    whole = [(i, c, np.floor(256 * np.array(v)).astype(int).tolist()) for i, c, v in rows + [odd[6]]]
    asked = {i for i in range(0, 900, 30)} | {5, 11}
    found = mining.hard_negatives(frame, frame.where(F.col("vec_id").isin([*asked, 1005])))
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute.hard_negatives(whole, asked))
    assert mining.hard_negatives(frame.where("false"), frame.where("false")).isEmpty()


def test_cover_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8)) * 300
    vectors = np.floor(np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 8)) * 5).astype(np.int64)
    labels = rng.integers(0, 3, 4000)
    tree = mining.CoverTree(np.arange(4000), labels, vectors)
    opened = []
    scores = tree.scores
    tree.scores = lambda start, end, vector: opened.append(end - start) or scores(start, end, vector)
    for anchor in range(0, 4000, 400):
        least, greatest = tree.bounds(vectors[[anchor]].astype(float))
        exact = vectors @ vectors[anchor]
        top = int(exact[anchor])
        windows = [(float("-inf"), float("inf")), (0.9 * top, 0.99 * top)]
        got = tree.best(anchor, labels[anchor], False, vectors[anchor], (least[0], greatest[0]), windows, 5)
        for (low, high), best in zip(windows, got):
            rest = [(-int(s), i) for i, s in enumerate(exact) if low <= s <= high and labels[i] != labels[anchor]]
            assert best == [(-s, i) for s, i in sorted(rest)[:5]]
    assert sum(opened) < 10 * 4000 / 2  # grouped vectors leave more than half unread
