"""Distinct alerts over ranges of crawl rounds, from one summary per round."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.alerts import has_uuid

# Size of a summary as a power of two; 12 gives a standard error of about 1.6 per cent.
SKETCH_BITS = 12
DAY_ROUNDS, WEEK_ROUNDS = 9, 63


def round_summaries(alert_log: DataFrame) -> DataFrame:
    """Per ``crawl_round`` a ``sketch`` of its uuids: a few kilobytes, whatever the size of the round.

    Sketches are made before the shuffle, so a round is never gathered in one task.
    """
    uuid = F.when(has_uuid(), F.col("uuid"))
    return alert_log.groupBy("crawl_round").agg(F.hll_sketch_agg(uuid, SKETCH_BITS).alias("sketch"))


def distinct_over_rounds(summaries: DataFrame) -> DataFrame:
    """As of each round the estimated number of alerts seen in the last day, the last week and since the start."""
    order = Window.orderBy("crawl_round")  # one row per round
    count = lambda window: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
    last = lambda rounds: order.rangeBetween(1 - rounds, Window.currentRow)
    return summaries.select("crawl_round", count(last(DAY_ROUNDS)).alias("day_alerts"), count(last(WEEK_ROUNDS)).alias("week_alerts"),
                            count(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("all_alerts"))
