"""Stages of the corpus pipeline on small tables."""

import hashlib
import os

import pyarrow as pa

import corpus_pipeline
from pledgescope.llm.bpe import WordBpe
from pledgescope.llm.queries import vocabulary_path

DOCS = "doc_id long, text string, source string"


def test_tokens_come_with_the_decoded_text(spark):
    docs = spark.createDataFrame([(1, "a small river", "s"), (2, "", "s")], DOCS)
    got = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    text = WordBpe(vocabulary_path()).decode(pa.array([got[1].ids]))[0].as_py()
    assert "river" in text and got[1].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest() and got[2].n_tokens == 0


def test_rows_without_an_id_of_their_own_reach_the_mix(spark):
    texts = ["the river runs past nine old mills", "copper lamps hang over a quiet square", "seven goats crossed our field today",
             "she sold maps of towns nobody knew"]
    rows = [(5, texts[0], "s"), (5, texts[1], "s"), (None, texts[2], "s"), (None, texts[3], "s"),
            (3, texts[1], "s"), (None, texts[0], "s"), (5, texts[0], "s")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = {(5, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[3])}
    assert kept.count() == 4 and {(r.doc_id, r.text) for r in kept.collect()} == want
    assert {(r.doc_id, r.text) for r in corpus_pipeline.mix(spark, kept, "").collect()} == want


def test_only_documents_predicted_good_stay(spark, sf001, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "learn_quality", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "quality", lambda text, model: text.cast("double"))
    docs = spark.createDataFrame([(1, "0.4", "s"), (2, "0.6", "s"), (3, "0.7", "s")], DOCS)
    assert [r.doc_id for r in corpus_pipeline.drop_poor(spark, docs, sf001).collect()] == [3]


def test_a_column_named_like_the_key_stays_as_it_is(spark):
    rows = [(1, "the river runs past nine old mills", "s", "kept"), (2, "copper lamps hang over a quiet square", "s", None)]
    docs = spark.createDataFrame(rows, DOCS + ", row_key string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        assert set(map(tuple, stage(spark, docs, "").select(docs.columns).collect())) == set(rows)


def test_the_whole_pipeline_ends_in_tokens_of_kept_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    bad = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert kept < set(docs) and len(kept) > len(docs) / 2 and len(kept & bad) <= len(bad) / 5
    assert len({docs[i] for i in kept}) == len(kept)  # no copies of a text, though the mix repeats documents
    assert all(r.n_tokens == len(r.ids) for r in rows) and len(rows) > len(kept)
