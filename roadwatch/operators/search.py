"""Page-sized searches over a named alert dataset.

A page is the ``size`` matching rows with the smallest ``_id``, ranked
1..size.  ``orderBy(...).limit(size)`` plans as a per-partition top-k
followed by a merge of at most ``size`` rows per task, so a page never
sorts the dataset.

Relevance ranking scores ``type`` against the query with BM25, the
scoring of the search engine the cache fronts (k1 = 1.2, b = 0.75), over
the same word tokens as the text match.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.config import DEFAULT_QUERY_TYPE
from roadwatch.functions.text import shares_token, word_tokens


def page(matches: DataFrame, size: int, order: list | None = None) -> DataFrame:
    """The first ``size`` rows by ``order`` (default ``_id``) with their rank 1..size."""
    order = order or [F.col("_id").asc()]
    top = matches.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def match_all(dataset: DataFrame, size: int) -> DataFrame:
    return page(dataset, size)


def match_keyword(dataset: DataFrame, field: str, value: str, size: int) -> DataFrame:
    """Rows whose field equals ``value`` exactly; null never matches."""
    return page(dataset.where(F.col(field) == F.lit(value)), size)


def match_text(dataset: DataFrame, field: str, query: str, size: int) -> DataFrame:
    """Rows whose field shares a lower-cased word token with the query."""
    return page(dataset.where(shares_token(field, query)), size)


def text_coverage(requests: DataFrame, dataset: DataFrame, text: str = "tipo", field: str = "type") -> DataFrame:
    """Per searched text its ``requests`` and the rows (``alerts``) whose field shares a word token with it.

    The default text finds every row.  Both sides are counted per distinct text
    first, so a popular search or a common type meets the other side once.
    """
    asked = requests.groupBy(F.coalesce(text, F.lit(DEFAULT_QUERY_TYPE)).alias(text)).agg(F.count("*").alias("requests"))
    values = dataset.groupBy(field).agg(F.count("*").alias("n"))
    pairs = (asked.where(F.col(text) != DEFAULT_QUERY_TYPE).select(text, F.explode(word_tokens(text)).alias("token"))
             .join(values.select(field, "n", F.explode(word_tokens(field)).alias("token")), "token").select(text, field, "n").distinct())
    found = pairs.groupBy(text).agg(F.sum("n").alias("n"))
    alerts = F.when(F.col(text) == DEFAULT_QUERY_TYPE, values.select(F.sum("n")).scalar()).otherwise(F.col("n"))
    return asked.join(found, text, "left").select(text, "requests", F.coalesce(alerts, F.lit(0)).alias("alerts"))


def ranked_by_relevance(dataset: DataFrame, field: str, query: str, size: int,
                        k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Matching rows ordered by BM25 score (then ``_id``), with the score.

    One aggregate gives the number of rows, their mean length and how many
    hold each query term.
    """
    spark = dataset.sparkSession
    q_tokens = [r[0] for r in spark.range(1).select(F.explode(word_tokens(F.lit(query)))).collect()]
    if not q_tokens:
        return page(dataset.where(F.lit(False)).withColumn("score", F.lit(0.0)), size)
    toks = F.regexp_extract_all(F.lower(F.col(field)), F.lit(r"[\p{L}\p{N}_]+"), 0)
    docs = dataset.withColumn("_toks", toks)
    stats = docs.where(F.col(field).isNotNull()).agg(
        F.count(F.lit(1)), F.coalesce(F.avg(F.size("_toks")), F.lit(1.0)),
        *[F.count_if(F.array_contains("_toks", t)) for t in q_tokens]).first()
    n_docs, avgdl = stats[0], stats[1] or 1.0
    idf = {t: math.log(1 + (n_docs - df + 0.5) / (df + 0.5)) for t, df in zip(q_tokens, stats[2:])}
    dl = F.size("_toks").cast("double")
    score = F.lit(0.0)
    for t in q_tokens:
        tf = F.size(F.filter("_toks", lambda x: x == F.lit(t))).cast("double")
        part = F.lit(idf[t]) * tf * F.lit(k1 + 1) / (
            tf + F.lit(k1) * (F.lit(1 - b) + F.lit(b) * dl / avgdl))
        score = score + part
    scored = (docs.where(shares_token(field, query)).withColumn("score", score).drop("_toks"))
    return page(scored, size, [F.col("score").desc(), F.col("_id").asc()])
