"""Chance that an alert on the map will still be there a day later.

Earlier rounds show what became of alerts like it.  Alerts are alike if type,
subtype and time on the map so far agree.  Small groups lean on the larger ones that
they belong to, which count like ``WEIGHT`` further cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.alerts import has_uuid

DAY = 9
WEIGHT = 20
LEVELS = [["type"], ["type", "subtype"], ["type", "subtype", "time_on_map"]]


def _doublings(first: Column, now: Column) -> Column:
    """Doubling steps of the rounds since an alert was first seen."""
    return F.floor(F.log2(now - first + 1)).cast("int")


def sightings(log: DataFrame) -> DataFrame:
    """Per alert and crawl round in which it was seen: ``uuid``, ``crawl_round``, ``type`` and ``subtype``."""
    kinds = [F.max(F.upper(F.trim(c))).alias(c) for c in ("type", "subtype")]
    return log.where(has_uuid()).groupBy("uuid", "crawl_round").agg(*kinds)


def on_map(seen: DataFrame, rounds: Column) -> DataFrame:
    """Alerts seen in the chosen ``rounds``, with what was known of them then and the ``last`` round that shows them."""
    life = seen.groupBy("uuid").agg(F.min("crawl_round").alias("first"), F.max("crawl_round").alias("last"))
    return seen.where(rounds).join(life, "uuid").withColumn("time_on_map", _doublings(F.col("first"), F.col("crawl_round"))).drop("first")


def forecast(seen: DataFrame, now: int, ahead: int = DAY) -> DataFrame:
    """``uuid`` and ``stays`` of the alerts seen in round ``now``, learned from the rounds up to it.

    ``stays`` is the chance of being seen ``ahead`` rounds later or after that; 0.5 where nothing is known yet.
    """
    known = seen.where(F.col("crawl_round") <= now)
    # Every ``ahead``-th round, so that one long stay doesn't count again and again.
    past = on_map(known, (F.col("crawl_round") < now) & (F.pmod(F.lit(now) - F.col("crawl_round"), F.lit(ahead)) == 0))
    cases = past.withColumn("stayed", (F.col("last") >= F.col("crawl_round") + ahead).cast("double"))
    found = on_map(known, F.col("crawl_round") == now).select("uuid", *LEVELS[-1])
    found = found.withColumn("stays", cases.agg(F.coalesce(F.avg("stayed"), F.lit(0.5))).scalar())
    for keys in LEVELS:
        # Null is a kind of its own.
        named = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in keys]
        group = cases.groupBy(*named).agg(F.count("*").alias("cases"), F.sum("stayed").alias("stayed"))
        found = found.select("*", *named).join(group, [f"_{k}" for k in keys], "left").withColumn(
            "stays", (F.coalesce("stayed", F.lit(0.0)) + WEIGHT * F.col("stays")) / (F.coalesce("cases", F.lit(0)) + WEIGHT))
        found = found.select("uuid", *LEVELS[-1], "stays")
    return found.select("uuid", "stays")


def forecast_error(seen: DataFrame, last: int, days: int = 7, ahead: int = DAY) -> DataFrame:
    """How well the last ``days`` days would have been forecast, each from the rounds before it.

    One row: number of ``forecasts``, their mean squared ``error``, and ``plain_error``, that of
    forecasting the overall share for every alert.
    """
    ends = seen.groupBy("uuid").agg(F.max("crawl_round").alias("last"))
    runs = [forecast(seen, last - ahead * k, ahead).withColumn("due", F.lit(last - ahead * (k - 1))) for k in range(1, days + 1)]
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    judged = every.join(ends, "uuid").withColumn("stayed", (F.col("last") >= F.col("due")).cast("double"))
    return judged.agg(F.count("*").alias("forecasts"), F.avg(F.pow(F.col("stays") - F.col("stayed"), 2)).alias("error"),
                      F.var_pop("stayed").alias("plain_error"))
