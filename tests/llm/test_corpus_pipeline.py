"""The corpus pipeline and the document reports from end to end, on texts made up for the test."""

import hashlib
import random

import pytest

import corpus_pipeline
from souk.llm import license_scans, ranked_search, token_alignment
from souk.llm.bpe import load, vocabulary

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("aeioulnrst", k=RNG.randrange(3, 9))) for _ in range(3000)]


def prose(n=120):
    return " ".join(RNG.sample(WORDS, n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents by id, and the folder that holds them with two benchmark items."""
    items = [prose(30), prose(25)]
    texts = {i: prose() for i in range(20)}
    texts |= {20: None, 21: "", 22: "too short", 23: texts[3], 24: texts[3] + " more", 25: "same line of words here\n" * 60}
    texts |= {26: f"{prose(60)} {items[0]} {prose(60)}", 27: f"{prose()} write to jane.roe@example.org {prose()}"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, folder


def test_every_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    texts, folder = corpus
    codec = load(vocabulary())
    left = {r.doc_id: codec.decode(r.ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(left) == {*range(20), 27}
    assert all(left[i] == texts[i] for i in range(20))
    assert "jane.roe@example.org" not in left[27] and left[27][:200] == texts[27][:200]


def test_all_but_the_last_stage_keep_the_columns(spark, corpus):
    _, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_document_reports_have_a_row_for_every_document(spark, corpus):
    texts, folder = corpus
    aligned = {r.doc_id: r for r in token_alignment.document_alignment(spark, folder).collect()}
    scanned = {r.doc_id: r for r in license_scans.document_licenses(spark, folder).collect()}
    assert set(aligned) == set(scanned) == set(texts)
    assert (aligned[20].groups_sha256, aligned[20].n_links, scanned[20].first_word, scanned[20].labels) == ("", 0, None, "")
    assert all(len(aligned[i].groups_sha256) == len(hashlib.sha256().hexdigest()) for i in texts if texts[i])
    best = ranked_search.benchmark_neighbours(spark, folder).where("item_id = 0").orderBy("rank").collect()
    assert best[0].doc_id == 26 and [r.rank for r in best] == list(range(1, len(best) + 1))
