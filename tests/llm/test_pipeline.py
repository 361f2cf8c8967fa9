"""Every stage of the corpus pipeline on small made-up documents, and the whole of it."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

# All texts are made up for the tests, the insults, addresses and numbers in them too.
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abdeilmnorstu", k=RANDOM.randint(3, 9))) for _ in range(500)]
prose = lambda n: " ".join(RANDOM.choices(WORDS, k=n))
ITEM, COPIED = prose(30), prose(80)
CLEAN = {i: prose(60) for i in range(300)}
TOXIC = {i: prose(40) + " you idiot " + prose(5) + " you pathetic moron" for i in range(300, 400)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    odd = [(1000, COPIED), (1001, COPIED), (1002, COPIED), (1003, prose(20) + " " + ITEM), (1004, "write to a.b@mail.example"), (1005, None), (1006, "")]
    table(spark, [*CLEAN.items(), *TOXIC.items(), *odd]).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(TOXIC)) <= 2 and len(ids & set(CLEAN)) >= 295 and {1000, 1001, 1005} <= ids


def test_one_of_each_group_of_copies_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert ids == {r.doc_id for r in docs.collect()} - {1001, 1002, 1006}


def test_documents_with_benchmark_items_go(spark, docs, folder):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {1003}


def test_personal_data_is_replaced(spark, docs, folder):
    before = {r.doc_id: r.text or "" for r in docs.collect()}
    out = corpus_pipeline.redact_personal_data(spark, docs, folder)
    after = {r.doc_id: r for r in out.collect()}
    assert out.columns == docs.columns and after.keys() == before.keys()
    assert after[1004].text == "write to [EMAIL]" and after[1004].n_chars == 16
    assert {i: r.text or "" for i, r in after.items() if i != 1004} == {i: t for i, t in before.items() if i != 1004}


def test_all_stages_in_a_row(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    assert {1000, 1004, 1005} <= ids and not ids & {1001, 1002, 1003, 1006} and len(ids & set(TOXIC)) <= 2
    filled = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048


def test_empty_table_passes_every_stage(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
