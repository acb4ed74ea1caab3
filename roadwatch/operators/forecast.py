"""Forecast of incidents by district and hour from their daily and weekly pattern.

A district's usual number per hour is scaled by how busy that hour is in the whole
area: half by hour of the day, half by hour of the week.  Districts are too small
to show a pattern of their own, and repeating their last week would repeat its
chance events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.imputation import with_labels
from roadwatch.operators.incidents import incidents_from_alert_log

WEEK = 168
DAY_S = 86_400


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("long")


def hourly_incidents(alert_log: DataFrame) -> DataFrame:
    """Incidents ``n`` per ``district`` and ``hour`` since 1970; spelling variants of a district count together."""
    found = with_labels(incidents_from_alert_log(alert_log).select("nearBy", "timestamp"))
    return (found.where(F.col("label").isNotNull())
            .groupBy(F.col("label").alias("district"), F.floor(F.col("timestamp") / 3600).cast("long").alias("hour")).agg(F.count("*").alias("n")))


def expected_incidents(hourly: DataFrame, first: int, last: int, start: int) -> DataFrame:
    """``district``, ``hour`` and ``expected`` for the week from hour ``start``, learned from the hours ``first`` to ``last``."""
    known = hourly.where(F.col("hour").between(first, last))
    hours = hourly.sparkSession.range(first, last + 1).withColumnRenamed("id", "hour")
    total = hours.join(known.groupBy("hour").agg(F.sum("n").alias("n")), "hour", "left").fillna(0, ["n"])
    mean = total.agg(F.avg("n")).scalar()

    def busy(hours_round: int) -> DataFrame:
        return total.groupBy((F.col("hour") % hours_round).alias(f"of_{hours_round}")).agg((F.avg("n") / F.nullif(mean, F.lit(0.0))).alias(f"busy_{hours_round}"))

    ahead = (hourly.sparkSession.range(start, start + WEEK).withColumnRenamed("id", "hour")
             .withColumn("of_24", F.col("hour") % 24).withColumn(f"of_{WEEK}", F.col("hour") % WEEK)
             .join(busy(24), "of_24", "left").join(busy(WEEK), f"of_{WEEK}", "left")
             .select("hour", ((F.coalesce("busy_24", F.lit(1.0)) + F.coalesce(f"busy_{WEEK}", "busy_24", F.lit(1.0))) / 2).alias("busy")))
    usual = (hourly.groupBy("district").agg((F.sum(F.when(F.col("hour").between(first, last), F.col("n")).otherwise(0)) / (last - first + 1)).alias("usual"))
             .withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + WEEK - 1)))))
    return usual.join(ahead, "hour").select("district", "hour", (F.col("usual") * F.col("busy")).alias("expected"))


def _landings(alert_log: DataFrame) -> tuple[int, int] | None:
    """The first and last hour in which alerts landed."""
    row = alert_log.agg(_hour(F.min("landed_at")), _hour(F.max("landed_at"))).first()
    return None if row[0] is None else (row[0], row[1])


def district_hour_forecast(alert_log: DataFrame) -> DataFrame:
    """``district``, ``hour_start`` and ``expected`` incidents for the week after the last landing's day.

    Every district with an incident gets all 168 hours.  An empty log has no forecast.
    """
    first, last = _landings(alert_log) or (0, 0)
    found = expected_incidents(hourly_incidents(alert_log), first, last, (last // 24 + 1) * 24)
    return found.select("district", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "expected")


def forecast_error(alert_log: DataFrame) -> DataFrame:
    """One row: squared error of a forecast for the last full week, and that of repeating the week before it.

    The forecast knows only what had landed before that week.  Both are null
    if there are no two weeks of landings before it.
    """
    first, last = _landings(alert_log) or (0, 0)
    start = (last + 1) // 24 * 24 - WEEK
    truth = hourly_incidents(alert_log)
    before = hourly_incidents(alert_log.where(F.col("landed_at") < F.timestamp_seconds(F.lit(start * 3600))))
    forecast = expected_incidents(before, first, max(start - 1, first), start)
    compared = (forecast.join(truth, ["district", "hour"], "left")
                .join(before.select("district", (F.col("hour") + WEEK).alias("hour"), F.col("n").alias("week_before")), ["district", "hour"], "left")
                .fillna(0, ["n", "week_before"]))
    enough = F.lit(start - first >= 2 * WEEK)
    return compared.agg(F.when(enough, F.avg(F.pow(F.col("expected") - F.col("n"), 2))).alias("squared_error"),
                        F.when(enough, F.avg(F.pow(F.col("week_before") - F.col("n"), 2))).alias("squared_error_of_repeating"))
