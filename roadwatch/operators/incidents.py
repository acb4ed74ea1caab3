"""From landed alerts to incidents.

The reduction follows the batch analysis of the alert pipeline:

1. drop rows whose uuid is null or empty (a uuid with spaces is kept);
2. keep the lowest-``seq`` row per uuid, whatever it holds, so an invalid
   first row of a uuid also blocks its later rows;
3. turn empty subtype, street and nearBy into null;
4. keep rows with both coordinates and a publication time;
5. ``timestamp`` is ``pubMillis`` in whole seconds, truncated toward zero;
6. keep the lowest-``seq`` row per exact (x, y, timestamp): one incident
   per place and second, across uuids and subtypes.  Doubles compare
   exactly, NaN equal to NaN.

``type`` is dropped and x, y are renamed ``x_norm``, ``y_norm`` unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.alerts import empty_to_null, has_uuid, seconds_from_millis
from roadwatch.operators.dedup import first_per_key

INCIDENT_COLUMNS = ["uuid", "subtype", "street", "nearBy", "x_norm", "y_norm", "timestamp"]


def valid_flat_alerts(alert_log: DataFrame, order: str = "seq") -> DataFrame:
    """Flat alerts with empty text as null, keeping rows with a uuid, coordinates and a time.

    No deduplication and no range check.
    """
    return (alert_log
            .where(has_uuid("uuid") & F.col("location.x").isNotNull()
                   & F.col("location.y").isNotNull() & F.col("pubMillis").isNotNull())
            .select(F.col(order),
                    *[empty_to_null(c).alias(c) for c in ("uuid", "type", "subtype", "street", "nearBy")],
                    F.col("location.x").alias("x"), F.col("location.y").alias("y"),
                    F.col("pubMillis")))


def place_second_incidents(flat: DataFrame, order: str = "seq") -> DataFrame:
    """Validated flat alerts (x, y, pubMillis) to one row per exact place and second."""
    timed = flat.withColumn("timestamp", seconds_from_millis("pubMillis"))
    firsts = first_per_key(timed, ["x", "y", "timestamp"], [order])
    return firsts.select(F.col(order), "uuid", "subtype", "street", "nearBy",
                         F.col("x").alias("x_norm"), F.col("y").alias("y_norm"), "timestamp")


def incidents_from_alert_log(alert_log: DataFrame, order: str = "seq") -> DataFrame:
    """Incidents of a landed alert log (see the module description): seq plus the incident columns."""
    firsts = first_per_key(alert_log.where(has_uuid("uuid")), ["uuid"], [order])
    flat = (firsts.select(F.col(order), "uuid",
                          empty_to_null("subtype").alias("subtype"),
                          empty_to_null("street").alias("street"),
                          empty_to_null("nearBy").alias("nearBy"),
                          F.col("location.x").alias("x"), F.col("location.y").alias("y"),
                          "pubMillis")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("pubMillis").isNotNull()))
    return place_second_incidents(flat, order)
