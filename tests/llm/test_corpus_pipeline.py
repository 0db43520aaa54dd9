"""The stages of the corpus pipeline, on documents made up for the tests."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], COLUMNS)


def passage(start, words=80):
    return " ".join(f"word{start + i}" for i in range(words))


def test_quality_rules_keep_whole_rows(spark):
    rows = [(1, passage(0), "a"), (2, "short", "a"), (3, None, None), (None, passage(0), None), (1, passage(0), "a"), (4, "same again and " * 40, "a")]
    kept = corpus_pipeline.keep_good(spark, docs(spark, rows), "")
    assert kept.columns == docs(spark, []).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, passage(0)), (1, passage(0)), (1, passage(0))]


def test_one_of_each_class_stays_and_no_text_goes_for_sharing_an_id(spark):
    near = passage(0).replace("word40", "other")
    rows = [(5, passage(0), "a"), (2, near, "b"), (2, passage(500), "b"), (2, passage(500), "b"), (None, passage(900), None), (7, None, "a"), (8, "", "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text or "", r.source or "") for r in kept) == [
        (0, passage(900), ""), (2, near, "b"), (2, passage(500), "b"), (7, "", "a"), (8, "", "a")
    ]


def test_the_mix_repeats_no_document_more_than_twice(spark):
    rows = [(i, passage(i), "ab"[i % 2]) for i in range(40)]
    mix = corpus_pipeline.mix_sources(spark, docs(spark, rows), "").groupBy("doc_id").count().collect()
    assert max(r["count"] for r in mix) == 2 and sum(r["count"] for r in mix) in (59, 60, 61)


def test_a_run_continues_after_the_last_stage_that_ended(spark, tmp, monkeypatch):
    docs(spark, [(1, "a", "a"), (2, "b", "a"), (3, "c", "a")]).write.parquet(f"{tmp}/documents.parquet")
    ran = []

    def drop(number, fails=False):
        def stage(_, rows, folder):
            ran.append(number)
            if fails:
                raise RuntimeError("stopped")
            return rows.where(f"doc_id <> {number}")

        return stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", drop(1)), ("two", drop(2, fails=True))])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tmp, f"{tmp}/results")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", drop(1)), ("two", drop(2))])
    assert [r.doc_id for r in corpus_pipeline.run(spark, tmp, f"{tmp}/results").collect()] == [3] and ran == [1, 2, 2]


def test_toxic_documents_go_and_the_rest_is_encoded(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null")
    kept = corpus_pipeline.drop_toxic(spark, rows, sf001)
    assert kept.columns == rows.columns
    known = labels.join(kept.selectExpr("doc_id", "true as stays"), "doc_id", "left").selectExpr("toxic", "stays is null as gone").collect()
    assert sum(r.gone == (r.toxic == 1) for r in known) >= 0.9 * len(known)
    encoded = corpus_pipeline.encode_texts(spark, kept, sf001)
    assert encoded.count() == kept.count() and encoded.where("n_tokens is null").count() == 0
