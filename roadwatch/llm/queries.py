"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, collocations, exact_search, labelled, languages, mixing, neighbours, ngram_join, quality, repeats, sharding, simhash, toxicity
from roadwatch.sources.tables import read_table

SHARD_BYTES = 64 * 1024 * 1024
# Most labelled documents that a classifier is fitted to.
TRAINING_ROWS = 12_000
LANGUAGE_ROWS = 6_000
# Wanted shares of the tokens of good, poor and toxic documents.
DOMAIN_SHARES = [0.95, 0.045, 0.005]


def byte_bpe_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.token_digests(read_table(spark, folder, "documents"), byte_bpe_vocabulary())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in a shard."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled rows, by hash, is held out of training."""
    docs, folds, fold = read_table(spark, folder, "documents"), 3, 1
    train = labelled.training_texts(docs, read_table(spark, folder, "labels"), "toxic", folds, fold, TRAINING_ROWS)
    scored = toxicity.score_column(docs, toxicity.fit_lexicon(train), "text", ["doc_id"])
    return scored.select("doc_id", labelled.held_out("doc_id", folds, fold).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled rows, by hash, is held out of training."""
    docs, folds, fold = read_table(spark, folder, "documents"), 5, 0
    train = labelled.training_texts(docs, read_table(spark, folder, "labels"), "quality", folds, fold, TRAINING_ROWS)
    scored = quality.score_column(docs, quality.fit_documents(train), "text", ["doc_id"])
    return scored.select("doc_id", labelled.held_out("doc_id", folds, fold).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def language_model(spark: SparkSession, folder: str) -> languages.TextModel:
    """Trigram model of the languages that the documents are labelled with."""
    return languages.fit_text_model(languages.training_texts(read_table(spark, folder, "documents"), LANGUAGE_ROWS))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every crawled page from its text, markup, address and host."""
    return languages.identify_pages(read_table(spark, folder, "pages"), language_model(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles have a Jaccard similarity of 90 per cent or more."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=3, distance=2)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of 2 to 4 words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return repeats.removal_digests(read_table(spark, folder, "documents"), length=200)


def domain_labels(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts with domain 0 (good), 1 (poor) or 2 (toxic)."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    return labelled.training_texts(docs, read_table(spark, folder, "labels").select("doc_id", domain.alias("domain")),
                                   "domain", folds=1, fold=1, max_rows=TRAINING_ROWS)


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document that brings good, poor and toxic tokens to their wanted shares."""
    docs = read_table(spark, folder, "documents")
    return mixing.document_rates(docs, domain_labels(spark, folder, docs), DOMAIN_SHARES)


def exact_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest whole-number inner product for every twentieth vector."""
    return exact_search.top_k(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)
