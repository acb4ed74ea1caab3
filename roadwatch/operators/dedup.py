"""Duplicate handling: first row per key, duplicate reports, exact distinct.

``first_per_key`` is ``row_number() == 1`` over a key window.  Catalyst
turns it into a partial group limit before the shuffle and a final one
after it, so a key that holds a third of all rows still ships at most one
row per map task.  Keys compare exactly: null is its own group, and case
and spaces make different values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.alerts import flat_columns, has_uuid

_RN = "__first_rank"


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each key group by ``order`` (which must be unique per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_alert_per_uuid(alert_log: DataFrame, order: str = "seq") -> DataFrame:
    """The lowest-``seq`` row of every uuid (null and "" are groups too), all columns unchanged."""
    return first_per_key(alert_log, ["uuid"], [order])


def store_duplicate_cleanup(stored: DataFrame) -> DataFrame:
    """Keep one stored row per uuid: earliest ``stored_at``, then lowest ``_id``."""
    return first_per_key(stored, ["uuid"], ["stored_at", "_id"])


def duplicate_key_report(df: DataFrame, key: str = "uuid", order: str = "seq") -> DataFrame:
    """Every key value seen more than once, with the ascending list of its ids and its count."""
    return (df.groupBy(key)
            .agg(F.sort_array(F.collect_list(order)).alias(f"{order}s"),
                 F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def exact_distinct_alerts(alert_log: DataFrame, order: str = "seq") -> DataFrame:
    """One row per distinct combination of the eight flat fields (null = null, NaN = NaN).

    ``first_seq`` is the lowest ``seq`` of the combination and ``copies`` its row count.
    """
    flat = alert_log.select(F.col(order), *flat_columns())
    return (flat.groupBy("uuid", "type", "subtype", "street", "nearBy", "x", "y", "pubMillis")
            .agg(F.min(order).alias("first_seq"), F.count(F.lit(1)).alias("copies")))


def conflicting_uuid_versions(alert_log: DataFrame) -> DataFrame:
    """Uuids whose rows disagree in content: at least two distinct versions.

    Two aggregation steps keep it skew-safe: versions per uuid first (the
    partial aggregate collapses repeats map-side), then one row per uuid.
    """
    content = ["type", "subtype", "street", "nearBy", "x", "y", "pubMillis"]
    versions = (alert_log.where(has_uuid("uuid"))
                .select("seq", *flat_columns())
                .groupBy("uuid", *content)
                .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"),
                     F.max("seq").alias("hi")))
    return (versions.groupBy("uuid")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq"))
            .where(F.col("versions") >= 2)
            .select("uuid", "rows", "versions", "first_seq", "last_seq"))


def alert_sightings_per_uuid(alert_log: DataFrame) -> DataFrame:
    """Per uuid: rows, distinct crawl rounds, first/last round, first seq, first/last landing.

    Rounds are counted by grouping on (uuid, round) first, which also
    pre-aggregates a uuid that recurs in every round.
    """
    per_round = (alert_log.where(has_uuid("uuid"))
                 .groupBy("uuid", "crawl_round")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
                      F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")))
    return (per_round.groupBy("uuid")
            .agg(F.sum("n").alias("sightings"), F.count(F.lit(1)).alias("rounds"),
                 F.min("crawl_round").alias("first_round"), F.max("crawl_round").alias("last_round"),
                 F.min("first_seq").alias("first_seq"), F.min("lo").alias("first_landed_at"),
                 F.max("hi").alias("last_landed_at")))
