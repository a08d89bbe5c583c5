"""The stages of the corpus pipeline and the registered table-folder jobs, on small invented tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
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
from flightdeck.session import scratch_path

PLAIN = 300  # ordinary documents; every fourth holds a toxic word
ITEM = "which planet of the outer system turns on its side while all others stand upright"
# Two of the extra columns carry names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_hit string, p_toxic string"


def sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))


@pytest.fixture(scope="module")
def folder(spark):
    """Documents with repeated and null ids, equal rows, null and empty texts, and what each stage looks for."""
    texts = [(i, sentence(i) + (" vilest" if i % 4 == 0 else "")) for i in range(PLAIN)]
    texts += [(1000, sentence(1)), (1001, sentence(1001)), (1001, sentence(2)), (1002, sentence(1002)), (1002, sentence(1002)), (None, sentence(1003)),
              (None, sentence(1003)), (1004, None), (1005, ""), (1006, ITEM), (1007, sentence(1007) + " mail a.b@c.example now")]
    rows = [(i, t, None, "web", len(t or ""), "own", "own") for i, t in texts]
    out = scratch_path(spark, "small-corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.com/de/1"), (2, None)], "page_id long, url string").write.parquet(f"{out}/pages.parquet")
    vectors = [(i, [float(i % 7), 1.0, float(i)]) for i in range(101)] + [(200, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    return out


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(frame) -> list:
    return sorted((r["doc_id"] for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, docs, folder):
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns and left.where("p_toxic = 'own'").count() == left.count()
    gone = [i for i in range(PLAIN) if i % 4 == 0]
    assert not set(gone) & set(ids(left)) and left.count() == docs.count() - len(gone)


def test_nothing_goes_where_nothing_is_labelled(spark, docs):
    chain = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert toxicity.score_toxicity(docs, chain).where("p_toxic >= 0.5 or p_junk >= 0.5").isEmpty()


def test_one_document_of_each_near_copy_group_stays(spark, docs, folder):
    left = pipeline.drop_near_copies(spark, docs, folder)
    # 1000 copies 1; one text of 1001 copies 2, the other is its own; 1004 and 1005 have no words.
    want = [*range(PLAIN), 1001, 1002, 1004, 1006, 1007, None]
    assert left.columns == docs.columns and ids(left) == want
    assert left.where("doc_id = 1001").first()["text"] == sentence(1001)


def test_contaminated_documents_go(spark, docs, folder):
    left = pipeline.drop_contaminated(spark, docs, folder)
    assert left.columns == docs.columns and left.where("n_hit = 'own'").count() == docs.count() - 1
    assert 1006 not in ids(left)


def test_personal_data_is_redacted(spark, docs, folder):
    clean = pipeline.redact_personal_data(spark, docs, folder)
    row = clean.where("doc_id = 1007").first()
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert row["text"].endswith("mail <EMAIL> now") and row["n_chars"] == len(row["text"])
    assert clean.where("doc_id = 1004 and text is null").count() == 1


def test_the_whole_pipeline_and_empty_tables(spark, docs, folder):
    tokens = pipeline.run(spark, folder)
    assert ids(tokens) == [i for i in range(PLAIN) if i % 4] + [1001, 1002, 1004, 1007, None]
    for _, step in pipeline.STAGES:
        assert step(spark, docs.where("false"), folder).isEmpty()


JOBS = [personal_data.document_personal_data, decontamination.benchmark_overlap, passages.repeated_passages,
        toxicity.document_toxicity, simhash.simhash_groups, bpe_codec.bpe_round_trip, token_counts.document_token_counts,
        licenses.license_notices]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_document_jobs_give_a_row_for_each_document(spark, docs, folder, job):
    found = job(spark, folder)
    assert found.columns[0] == "doc_id" and ids(found) == ids(docs)
    digests = [c for c in found.columns if c.endswith("sha256")]
    assert all(found.where(~F.col(c).rlike("^[0-9a-f]{64}$") | F.col(c).isNull()).isEmpty() for c in digests)


def test_page_and_vector_jobs(spark, folder):
    verdicts = {(r["page_id"], r["rule"], r["verdict"]) for r in url_filter.page_verdicts(spark, folder).collect()}
    assert {(1, "org/", "allow"), (2, "com/de/", "block")} <= verdicts and len(verdicts) == 3
    found = neighbours.embedding_neighbours(spark, folder).collect()
    assert {r["query_id"] for r in found} == {0, 100} and len(found) == 20


@pytest.mark.parametrize("job", JOBS + [url_filter.page_verdicts, neighbours.embedding_neighbours],
                         ids=lambda j: j.__name__)
def test_jobs_on_empty_tables(spark, folder, job):
    out = scratch_path(spark, "empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    assert job(spark, out).isEmpty()
