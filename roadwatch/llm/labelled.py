"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.workspace import saved



def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the fold of rows that no model may learn from: crc32 of the key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                   max_rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``max_rows`` rows (``text``, ``label`` 0 or 1) outside the held-out fold.

    The keys are drawn in hash order, so the same tables give the same
    sample.  They are few by that bound and are broadcast: the texts of
    other documents are never shuffled.  A key with several labels counts as
    1 if any of them is; of several texts with one key one is used.
    """
    drawn = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(key, folds, fold))
             .groupBy(F.col(key).alias("k")).agg(F.max(F.col(label).cast("int")).alias("label"))
             .orderBy(F.xxhash64("k"), "k").limit(max_rows))
    found = (docs.select(F.col(key).alias("k"), F.coalesce(text, F.lit("")).alias("text"))
             .join(F.broadcast(saved(drawn, "training-keys")), "k")
             .groupBy("k").agg(F.min("text").alias("text"), F.first("label").alias("label")))
    return saved(found.select("text", "label"), "training-texts")
