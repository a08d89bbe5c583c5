"""Each operator against a plain version, on small rows with odd cases.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm import (
    bpe_codec,
    decontamination,
    licenses,
    neighbours,
    passages,
    personal_data,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from flightdeck.llm.texts import read_table
from tests.conftest import data_dir
from tests.llm import brute

SCHEMA = "doc_id long, text string, n_hit string, p_toxic string"  # two names clash with results
ITEMS = [(1, "The quick brown fox jumps over one lazy dog while seven geese look on quietly"), (2, "two words"), (3, None), (4, "")]


def invented() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " more", "x " + texts[5][10:200], None, "", "   ", "short", "a" * 3000, "İ ẞ ÉCOLE 日本語 🙂"]
    texts += ["Well, " + ITEMS[0][1] + ". " + ITEMS[0][1].upper(), "here are two words", "two"]
    texts += ["mail a.b@c.example and a@b@d.example.org, 10.0.0.256 then 10.0.0.255", "card 4111 1111 1111 1111, call +1 (555) 010-9999 or 5550109999",
              "Released under the MIT License.\nLicensed under CC BY-NC 4.0. cc by nc", "Apache License, Version 2.0 <|endoftext|> x"]
    return [(i, t, "kept", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """A null id, a repeated row and one id with two texts."""
    return spark.createDataFrame([(None, "two words 12", "", ""), (1, "same", "", ""), (1, "same", "", ""), (1, "other", "", "")], SCHEMA)


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def test_personal_data(docs, rows, odd):
    model = personal_data.fit_skip_chain(docs)
    found = by_id(personal_data.find_personal_data(docs, model), "base", "spans")
    assert {i: b for i, (b, _) in found.items()} == {i: brute.personal_data(t) for i, t, *_ in rows}
    assert all(set(base) <= set(spans) for base, spans in found.values())
    assert personal_data.find_personal_data(odd, model).count() == 4
    mail = personal_data.redact(docs.where("text like 'mail%'"), model).first()["text"]
    assert mail == "mail <EMAIL> and a@<EMAIL>, 10.0.0.256 then <IP>"
    assert personal_data.redact(docs, model).where("text is null").count() == 1


def test_plain_numbers_are_no_cards_where_cards_are_common(spark):
    texts = [f"paid with {n} today" for n in range(4111111111111111, 4111111111112111) if personal_data.luhn(str(n))]  # made-up card numbers
    model = personal_data.fit_skip_chain(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for text in ("in the year 2024 we sold 15000 units", "order 4111111111111112 came", "version 999.888.777.666"):
        assert personal_data.all_spans(text, model) == ([], [])


def test_repeats_of_a_known_number_share_its_label():
    counts = {("shape", personal_data.shape("5550109999"), 0): 2, ("shape", personal_data.shape("5550109999"), 4): 2}
    base, spans = personal_data.all_spans("call +1 (555) 010-9999 today, then 5550109999 again", personal_data.SkipChain(counts))
    assert base == [("phone", 5, 22)] and ("phone", 35, 45) in spans


def test_all_repeats_of_a_known_number_are_found_with_a_fitted_model(spark):
    # Made-up phone numbers; most bare ones stand alone, so their form by itself speaks for ordinary text.
    texts = [f"call +1 (555) 010-{n} or 555-010-{n}, 555-010-{n}" for n in range(1000, 1010)] + [f"part 555-010-{n}" for n in range(2000, 2100)]
    model = personal_data.fit_skip_chain(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for form in ("555-010-9999", "5550109999"):
        for before, after in ((0, 1), (0, 3), (2, 2), (0, 20)):
            text = f"{form} or " * before + "+1 (555) 010-9999" + f" or {form}" * after + " in 2024"
            assert [kind for kind, *_ in personal_data.all_spans(text, model)[1]] == ["phone"] * (before + after + 1)


def test_fitting_counts_long_documents_to_their_end(spark):
    text = "7 " * 3000 + "12345 " * 5
    model = personal_data.fit_skip_chain(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert personal_data.shape("12345") in model.shapes


def test_contamination(spark, docs, rows, odd):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.contamination(docs.drop("n_hit"), items)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], len(r["hit_items"]), brute.sha(",".join(r["hit_items"])), r["bad"])
           for r in found.withColumn("bad", decontamination.is_contaminated()).collect()}
    assert got == brute.contamination([r[:2] for r in rows], ITEMS)
    assert decontamination.contamination(odd.drop("n_hit"), items).where("n_hit = 2").count() == 1
    assert decontamination.contamination(docs.drop("n_hit"), items.where("false")).where("n_hit > 0").isEmpty()


def test_a_short_item_leaves_other_join_keys_alone(spark, docs, rows):
    short = [(5, "the"), (6, "Brown fox"), (7, "...")]
    items = spark.createDataFrame([*ITEMS, *short], "item_id long, text string")
    found = decontamination.contamination(docs, items)  # docs has a column n_hit of its own
    assert found.columns == ["doc_id", "text", "p_toxic", "n_words", "n_hit", "hit_items"]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], len(r["hit_items"]), brute.sha(",".join(r["hit_items"])), r["bad"])
           for r in found.withColumn("bad", decontamination.is_contaminated()).collect()}
    assert got == brute.contamination([r[:2] for r in rows], [*ITEMS, *short])
    windows = decontamination.item_windows(items, 13)
    sizes = {size: {len(r["window"]) for r in own.collect()} for size, own in decontamination.by_size(windows)}
    assert sizes[1] == {1} and sizes[2] == {2} and min(sizes[3]) >= 3


def test_passages(docs, rows, odd):
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], brute.sha(bytes(r["kept"]))) for r in passages.remove_repeats(docs).collect()}
    assert found == brute.passages([r[:2] for r in rows])
    assert passages.remove_repeats(odd).count() == 4
    assert passages.remove_repeats(docs.where("false")).isEmpty()


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(60)]
    make = lambda bad: " ".join(rng.choices(plain, k=30) + ["nasty", "vile"] * bad)
    labels = np.array([[0, i % 5 == 0] for i in range(600)], float)
    chain = toxicity.ToxicityChain([toxicity.words_and_stems(make(bool(t))) for _, t in labels], labels, np.arange(600) % 3)
    fresh = [(i, make(i % 2 == 0), "", "old") for i in range(100)] + [(100, None, "", "old")]
    scored = toxicity.score_toxicity(spark.createDataFrame(fresh, SCHEMA), chain)
    right = sum((p >= 0.5) == (i % 2 == 0) for i, (p,) in by_id(scored, "p_toxic").items() if i < 100)
    assert right >= 95 and scored.count() == 101


def test_toxic_stems_are_found_with_new_endings():
    rng = random.Random(4)
    ending = lambda: "".join(rng.choices("aeilmnorstu", k=6))
    make = lambda bad: " ".join(rng.choices([f"w{i}" for i in range(60)], k=30) + ["vérsk" + ending()] * bad)  # a made-up stem
    labels = np.array([[0, i % 5 == 0] for i in range(600)], float)
    chain = toxicity.ToxicityChain([toxicity.words_and_stems(make(bool(t))) for _, t in labels], labels, np.arange(600) % 3)
    found = chain.predict([make(i % 2 == 0) for i in range(100)])[:, 1] >= 0.5
    assert sum(f == (i % 2 == 0) for i, f in enumerate(found)) >= 95


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16)).round(3).tolist()
    vectors[7] = vectors[8] = vectors[9]
    good = list(enumerate(vectors))
    table = spark.createDataFrame([*good, (500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [])], "vec_id long, embedding array<double>")
    asked = [i for i, _ in good if i % 20 == 0] + [7]
    found = neighbours.nearest(table, table.where(f"vec_id in ({','.join(map(str, asked))})")).collect()
    want = brute.nearest(good, asked)
    got = {q: [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in asked}
    assert all(len(v) == 10 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in asked]) >= 0.9
    assert [i for i, _ in got[7][:2]] == [8, 9]
    few = table.where("vec_id < 4")
    assert neighbours.nearest(few, few).count() == 12


def test_neighbours_of_random_vectors_are_found(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(1000, 64)).round(3).tolist()))
    asked = [i for i, _ in rows if i % 10 == 0]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(table, table.where("vec_id % 10 = 0")).collect()}
    want = brute.nearest(rows, asked)
    assert np.mean([(q, i) in found for q in asked for i, _ in want[q]]) >= 0.9


def test_simhash(docs, rows, odd):
    prints = {i: brute.simhash(t) for i, t, *_ in rows}
    found = by_id(simhash.near_duplicates(docs), "fp", "component_id")
    assert {i: fp % (1 << 64) for i, (fp, _) in found.items()} == prints
    assert {i: c for i, (_, c) in found.items()} == brute.groups(prints)
    assert simhash.near_duplicates(odd).count() == 4


@pytest.mark.parametrize("busy", [0, 200])
def test_simhash_links_with_busy_buckets(spark, monkeypatch, busy):
    monkeypatch.setattr(simhash, "BUSY", busy)
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in values for _ in range(8)]
    prints = {v - (1 << 64) if v >> 63 else v: v for v in values}
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = {r["node"]: r["root"] for r in simhash.components(simhash.links(table, 2)).collect()}
    assert {p: roots.get(p, p) for p in prints} == brute.groups(prints)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_codec(docs, rows, tokenizers):
    ranks = bpe_codec.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    codec = bpe_codec.codec_of(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe_codec.SPLIT.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                              mergeable_ranks=codec.ranks, special_tokens={})
    for r in bpe_codec.encode_documents(docs, ranks).collect():
        text = rows[r["doc_id"]][1] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == known.encode_ordinary(text) and r["decoded"] == text


def test_prefixes_take_appends_and_edits(tokenizers):
    codec = bpe_codec.codec_of(bpe_codec.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken"))
    grown = bpe_codec.Prefixes(codec, b"internat")
    grown.append(b"ionalisation")
    assert grown.ids() == bpe_codec.Prefixes(codec, b"internationalisation").ids()
    grown.replace(5, 8, b"mitt")
    assert grown.ids() == bpe_codec.Prefixes(codec, b"intermittionalisation").ids()


def test_token_counts(docs, rows, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    known = Tokenizer.from_file(path)
    with open(path) as f:
        found = by_id(token_counts.count_tokens(docs, f.read(), 20), "n_bytes", "n_tokens", "over_limit")
    for i, text, *_ in rows:
        n = len(known.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 20)


def test_url_filter(spark):
    urls = ["http://A.example.org/es/1?x", "https://example.org/en/12#t", "http://b.org", "x.com/fr/", None, "http://shop.com/de/x", "ftp://notcom/fr/", "http://good.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://good.net/b", "allow"), ("http://spam.net/q", "block")] * 5, "url string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, url_filter.RULES, labelled).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1][2:] == ("example.org/en/1", "block") and found[5][2:] == ("com/de/", "block")
    assert found[2][:3] == ("b.org", "", None) and found[3][:3] == found[4][:3] == ("", "", None)
    assert found[6][2] is None and found[7][3] == "allow"


def test_url_model_agrees_with_rules_it_does_not_see(spark):
    """Of the pages that a rule decides, the model learns from half and judges the others without rules."""
    pages = url_filter.split_url(read_table(spark, data_dir("sf0.1"), "pages")).withColumn("found", url_filter.matching_rule(url_filter.RULES))
    decided = pages.where("found is not null").select("page_id", "url", "found.verdict", (F.abs(F.xxhash64("url")) % 2).alias("half"))
    judged = url_filter.filter_urls(decided.where("half = 1"), [], decided.where("half = 0")).withColumnRenamed("verdict", "judged")
    right, n = judged.join(decided, "page_id").agg(F.count_if(F.col("judged") == F.col("verdict")), F.count("*")).first()
    assert n > 400 and right >= 0.9 * n


def test_licenses(docs, rows):
    found = licenses.scan_licenses(docs, licenses.PHRASES, licenses.TEMPLATES).collect()
    for r in found:
        starts = [p["start"] for p in r["places"]]
        labels = ",".join(sorted({p["label"] for p in r["places"]}))
        assert (r["n_words"], len(starts), min(starts, default=None), max(starts, default=None), labels) == brute.licenses(rows[r["doc_id"]][1])
    assert {x for r in found for x in r["similar_labels"]} >= {"mit", "cc-by-nc"}


def test_similar_license_notices(spark):
    texts = {
        "This work is licensed under the GNU General\nPublic License, version 3.": ["gpl-3"],
        "# Released under the terms\n# of the MIT License": ["mit"],
        "Released under the BSD License": [],
        "den mit.\nEiner im dem. Licensed under the Apache License, Version 2.0": ["apache-2"],
        "This work is licensed under the GNU General Public License, version 2.": [],
        "released " + "x " * 20 + "under the " + "y " * 20 + "license " + "z " * 20 + "mit": [],
        "": [],
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(table, licenses.PHRASES, licenses.TEMPLATES), "similar_labels")
    assert [found[i][0] for i in range(len(texts))] == list(texts.values())


def test_license_texts_against_every_block(spark):
    """Whole texts, texts with words lost or added, and pieces of several licenses."""
    rng = random.Random(4)
    texts = [None, "", *[t.text for t in licenses.TEMPLATES]]
    assert [brute.similar_licenses(t, licenses.TEMPLATES) for t in texts[2:]] == [[t.label] for t in licenses.TEMPLATES]
    for _ in range(150):
        own = [w for t in rng.sample(licenses.TEMPLATES, rng.randint(1, 3)) for w in t.text.split() if rng.random() < rng.choice([0.7, 0.9, 1])]
        for _ in range(rng.randint(0, 40)):
            own.insert(rng.randint(0, len(own)), rng.choice(["the", "software", "x", "license", "#\n"]))
        texts.append(" ".join(["before"] * rng.randint(0, 60) + own))
    rows = [(i if i % 9 else None, text, "x") for i, text in enumerate(texts + texts[:5])]
    table = spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(3)
    found = licenses.scan_licenses(table, licenses.PHRASES, licenses.TEMPLATES).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted([(i, brute.similar_licenses(text, licenses.TEMPLATES)) for i, text, _ in rows], key=key)
    assert sorted([(r["doc_id"], r["similar_labels"]) for r in found], key=key) == want
    assert 20 < sum(1 for _, labels in want if labels) < len(want)
