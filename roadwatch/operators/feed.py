"""Map-feed responses to conformed alerts, rejects and health figures.

A response body is usable when the status is 200 and the body is a JSON
object; its ``alerts`` array is exploded with element positions.  Only
built-in JSON expressions are used, so a body never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import feed as ff

CONFORMED_COLUMNS = ["response_id", "position", "uuid", "type", "subtype", "street", "nearBy",
                     "location", "pubMillis"]


def usable(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is a JSON object."""
    return responses.where((F.col("status") == 200) & ff.body_keys("body").isNotNull())


def elements(responses: DataFrame) -> DataFrame:
    """response_id, position and raw JSON text of every element of every usable alerts array."""
    return (usable(responses)
            .select("response_id", F.posexplode(ff.alert_elements("body")).alias("position", "alert")))


def conformed_alerts(responses: DataFrame) -> DataFrame:
    """One row per element holding every required key, with the seven conformed fields."""
    elems = elements(responses)
    return (elems.where(ff.is_conformed("alert"))
            .select("response_id", "position", *ff.conformed_columns("alert")))


def rejected_alerts(responses: DataFrame) -> DataFrame:
    """Elements that conforming or the uuid check rejects, with the first reason and their text."""
    elems = elements(responses)
    return (elems.select("response_id", "position", ff.reject_reason("alert").alias("reason"), "alert")
            .where(F.col("reason").isNotNull()))


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is null or not valid JSON."""
    return (responses.where((F.col("status") == 200) & ~F.coalesce(ff.is_valid_json("body"), F.lit(False)))
            .select("response_id", "crawl_round", "cell_row", "cell_col", "body"))


def response_health(responses: DataFrame) -> DataFrame:
    """Per crawl round: responses, errors, unreadable bodies, empty cells, alerts and cells."""
    ok = F.col("status") == 200
    keys = ff.body_keys("body")
    n_alerts = F.coalesce(F.size(ff.alert_elements("body")), F.lit(0))
    has_alerts = ok & keys.isNotNull() & (n_alerts > 0)
    per_round = (responses.select(
        "crawl_round", "cell_row", "cell_col",
        (~ok).alias("is_error"),
        (ok & ~F.coalesce(ff.is_valid_json("body"), F.lit(False))).alias("is_unreadable"),
        (ok & keys.isNotNull() & ~has_alerts).alias("is_empty"),
        F.when(has_alerts, n_alerts).otherwise(F.lit(0)).alias("n_alerts")))
    cells = (per_round.groupBy("crawl_round", "cell_row", "cell_col")
             .agg(F.count(F.lit(1)).alias("responses"), F.count_if("is_error").alias("errors"),
                  F.count_if("is_unreadable").alias("unreadable"), F.count_if("is_empty").alias("empty"),
                  F.sum("n_alerts").alias("alerts")))
    return (cells.groupBy("crawl_round")
            .agg(F.sum("responses").cast("bigint").alias("responses"),
                 F.sum("errors").cast("bigint").alias("errors"),
                 F.sum("unreadable").cast("bigint").alias("unreadable"),
                 F.sum("empty").cast("bigint").alias("empty"),
                 F.sum("alerts").cast("bigint").alias("alerts"),
                 F.count(F.lit(1)).alias("cells")))
