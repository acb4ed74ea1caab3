"""Prepares the documents table for training a language model, stage by stage.

Documents without a recognisable language go first, then all but one of each
group of near-duplicates.  Passages that still repeat are cut out, the rest is
brought to the wanted mix of good, poor and toxic text, and encoded with
byte-level BPE.  Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, languages, mixing, ngram_join, queries, repeats
from roadwatch.llm.common import quoted
from roadwatch.sources.tables import read_table
from roadwatch.workspace import saved


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    model = languages.fit_text_model(languages.training_texts(docs, queries.LANGUAGE_ROWS))
    return languages.keep_identified(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents that are linked by 5-word shingles with a Jaccard similarity of 80 per cent."""
    return ngram_join.one_per_group(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once; documents with nothing left go."""
    had_text = F.coalesce(F.length("text"), F.lit(0)) > 0
    cut = repeats.without_repeats(docs, length=200).where(had_text)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*map(quoted, docs.columns))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic documents to their wanted shares of the tokens."""
    return mixing.mixed_documents(docs, queries.domain_labels(spark, sf_dir, docs), queries.DOMAIN_SHARES)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, queries.byte_bpe_vocabulary())


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_domains),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
