"""The whole corpus pipeline over small made-up documents, with columns of clashing and odd names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadwatch.llm import bpe, queries

WORDS = {"en": "the house of my friend stands near a small river where children play every summer with their old boat and",
         "de": "das Haus meines Freundes steht an einem kleinen Fluss wo Kinder jeden Sommer mit ihrem alten Boot spielen und"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, near copies, a shared passage, and texts without words; all are labelled good."""
    rng = random.Random(8)
    prose = lambda lang, size: " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "s", "er"]) for _ in range(size))
    texts = [(lang, prose(lang, 150)) for lang in WORDS for _ in range(40)]
    passage = prose("en", 80)
    rows = [(k, text, lang) for k, (lang, text) in enumerate(texts)]
    rows += [(100, texts[0][1], "en"), (101, texts[1][1] + " end", "en"), (102, passage + " " + prose("en", 150), "en"),
             (103, prose("en", 150) + " " + passage, "en"), (104, None, "en"), (105, "", "en"), (106, " 12 34 ", None)]
    docs = spark.createDataFrame([(k, t, lang, "web", len(t or ""), k, "x", k) for k, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, `a.b` long, `my col-1` string, row long")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder, {k: t for k, t, _ in rows}, passage


def test_stages_keep_clean_documents_and_their_columns(spark, tables):
    folder, texts, passage = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.schema == docs.schema or kept.columns == docs.columns
    left = {r.doc_id: r for r in kept.collect()}
    assert set(left) == set(range(80)) | {102, 103}
    assert all(r["a.b"] == r.row == k and r["my col-1"] == "x" for k, r in left.items())
    assert all(left[k].text == texts[k] for k in range(2, 80))
    assert not any(passage[:250] in left[k].text for k in (102, 103))


def test_tokens_decode_to_the_texts(spark, tables):
    folder, texts, _ = tables
    tokens = corpus_pipeline.run(spark, folder)
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(tokens, queries.byte_bpe_vocabulary()).collect()}
    assert set(decoded) == set(range(80)) | {102, 103} and all(decoded[k] == texts[k] for k in range(2, 80))


def test_empty_documents(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables[0]}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
