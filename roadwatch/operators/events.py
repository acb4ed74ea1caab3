"""Alerts that several drivers sent about one event, merged by nearness in place and time.

Alerts are sorted into cells so small that all of one type in a cell are within both
limits of each other, so a cell is one event from the start.  Between
neighbouring cells one close pair is enough.  Of the alerts at one exact place only
the first and last time in a cell matter for that, so a crowded place costs no more
than a quiet one.  Cells that are tied together, directly or through others, then
form one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import geo
from roadwatch.functions.alerts import has_uuid
from roadwatch.operators.components import connected_components
from roadwatch.operators.dedup import first_per_key
from roadwatch.workspace import saved

CELL = ["type", "band", "column", "slot"]


def _columns_round(band: Column, height: float) -> Column:
    """Number of cells round the globe in a band of latitude, none wider than high."""
    nearest = F.least(F.abs(band), F.abs(band + 1)) * height
    return F.greatest(F.ceil(360 * F.cos(F.radians(F.least(nearest, F.lit(90.0)))) / height), F.lit(1)).cast("long")


def _column(x: Column, band: Column, height: float) -> Column:
    """Number of the cell that holds longitude ``x`` in a band, counted on beyond 180 degrees."""
    return F.floor((x + 180) * _columns_round(band, height) / 360).cast("long")


def merge_nearby(alert_log: DataFrame, distance_m: float = 100.0, minutes: float = 10.0) -> DataFrame:
    """One row per event: ``event_seq``, ``type``, ``reports``, ``first_pub_millis``, ``last_pub_millis``.

    Each uuid counts with its first row, if it has a type, a time and a position.
    Two alerts are linked when their types are equal but for case and they are at
    most ``distance_m`` metres and ``minutes`` apart.  An alert without links is an
    event of its own.  ``event_seq`` is the lowest ``seq`` of an event.
    """
    span = max(int(minutes * 60_000), 1)
    height = 0.7 * distance_m / geo.DEGREE_M  # a little less than the side of a square whose diagonal is the distance
    alerts = (first_per_key(alert_log.where(has_uuid()), ["uuid"], ["seq"])
              .select("seq", F.upper("type").alias("type"), F.col("location.x").alias("x"), F.col("location.y").alias("y"), F.col("pubMillis").alias("t"))
              .where(F.col("type").isNotNull() & F.col("t").isNotNull() & geo.is_placed())
              # The same place on the globe, between -180 and 180 degrees.
              .withColumn("x", F.when(F.abs("x") <= 180, F.col("x")).otherwise(F.pmod(F.col("x") + 180, F.lit(360.0)) - 180)))
    places = (alerts.withColumn("slot", F.floor(F.col("t") / span).cast("long")).groupBy("type", "x", "y", "slot")
              .agg(F.min("seq").alias("seq"), F.count("*").alias("reports"), F.min("t").alias("first"), F.max("t").alias("last"))
              .withColumn("band", geo.latitude_band(F.col("y"), height))
              .withColumn("column", F.pmod(_column(F.col("x"), F.col("band"), height), _columns_round(F.col("band"), height))))
    places = saved(places, "event-places")
    cells = saved(places.groupBy(*CELL).agg(F.min("seq").alias("cell"), F.sum("reports").alias("reports"), F.min("first").alias("first"),
                                            F.max("last").alias("last")), "event-cells")
    known = places.join(cells.select(*CELL, "cell"), CELL)

    # Every place looks at the cells around it, in its own time slot and in the next one.
    reach = 1.001 * distance_m / geo.DEGREE_M
    low, high = (geo.latitude_band(F.col("y") + side * reach, height) for side in (-1, 1))
    poleward = F.least(F.abs("y") + reach, F.lit(90.0))
    wide = F.least(F.lit(180.0), 1.001 * reach / F.greatest(F.cos(F.radians(poleward)), F.lit(1e-9)))
    around = (known.select("type", "x", "y", "last", "cell", "slot", F.explode(F.sequence(low, high)).alias("band"))
              .withColumn("round", _columns_round(F.col("band"), height))
              .withColumn("column", F.explode(F.array_distinct(F.transform(
                  F.sequence(_column(F.col("x") - wide, F.col("band"), height), _column(F.col("x") + wide, F.col("band"), height)),
                  lambda c: F.pmod(c, F.col("round"))))))
              .withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("slot", F.col("slot") + F.col("later")))
    others = known.select(*CELL, F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("first").alias("ofirst"), F.col("cell").alias("other"))
    near = around.join(others, CELL).where(
        (F.col("cell") != F.col("other")) & ((F.col("later") == 1) | (F.col("cell") > F.col("other")))
        & ((F.col("later") == 0) | (F.col("ofirst") - F.col("last") <= int(minutes * 60_000)))
        & (geo.distance_m(F.col("y"), F.col("x"), F.col("oy"), F.col("ox")) <= distance_m))
    ties = connected_components(near.select(F.col("cell").alias("u"), F.col("other").alias("v")))
    return (cells.join(ties, cells["cell"] == ties["u"], "left").groupBy(F.coalesce("root", "cell").alias("event_seq"))
            .agg(F.first("type").alias("type"), F.sum("reports").alias("reports"), F.min("first").alias("first_pub_millis"),
                 F.max("last").alias("last_pub_millis")))
