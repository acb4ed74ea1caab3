"""Data-quality views of the landed alerts: positions, publication lag, distinct estimates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch import config
from roadwatch.functions.alerts import all_alert_fields_null, has_uuid
from roadwatch.operators.dedup import first_per_key


def location_status(bottom: Decimal = config.BOX_BOTTOM, top: Decimal = config.BOX_TOP,
                    left: Decimal = config.BOX_LEFT, right: Decimal = config.BOX_RIGHT):
    """'missing', 'zero', 'outside' or 'inside' for a row's location."""
    x, y = F.col("location.x"), F.col("location.y")
    return (F.when(F.col("location").isNull() | x.isNull() | y.isNull(), F.lit("missing"))
            .when((x == 0) & (y == 0), F.lit("zero"))
            .when((x < F.lit(float(left))) | (x >= F.lit(float(right)))
                  | (y < F.lit(float(bottom))) | (y >= F.lit(float(top))), F.lit("outside"))
            .otherwise(F.lit("inside")))


def alerts_outside_box(alert_log: DataFrame) -> DataFrame:
    """Rows per (district, location status) over rows holding any alert field."""
    return (alert_log.where(~all_alert_fields_null())
            .select("nearBy", location_status().alias("status"))
            .groupBy("nearBy", "status").agg(F.count(F.lit(1)).alias("alerts")))


def publication_lag_quantiles(alert_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: lag from publication to first landing, exact count and max, approximate quantiles.

    ``percentile_approx`` keeps a bounded sketch per group, so a district
    holding a third of the rows costs no more memory than any other.
    """
    firsts = first_per_key(alert_log.where(has_uuid("uuid")), ["uuid"], ["seq"])
    lags = (firsts.where(F.col("pubMillis").isNotNull())
            .select("nearBy", ((F.unix_millis("landed_at") - F.col("pubMillis")) / F.lit(1000.0))
                    .alias("lag_s")))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("nearBy")
            .agg(F.count(F.lit(1)).alias("alerts"), F.max("lag_s").alias("max_lag_s"), q.alias("q"))
            .select("nearBy", "alerts", "max_lag_s", F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")))


def approx_distinct_uuids_per_district(alert_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and an HyperLogLog++ estimate of distinct uuids per district."""
    return (alert_log.where(has_uuid("uuid"))
            .groupBy("nearBy")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("uuid", rsd).alias("approx_uuids")))
