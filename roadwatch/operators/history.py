"""What every alert said over time: one row per version, extended load by load.

A version starts where an alert's row differs from the one before it.  Each
alert's rows are compared within stretches of the arrival order, and stretches
with the last row of the one before, so that an alert that recurs all the time
is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.alerts import has_uuid

CONTENT = ["type", "subtype", "street", "nearBy", "location", "pubMillis"]
# Arrival numbers per stretch: the most rows of one alert that a task compares.
STRETCH = 1_000_000


def extended(latest: DataFrame | None, log: DataFrame) -> DataFrame:
    """Versions that the rows of ``log`` make of the ``latest`` versions so far (None: no history yet).

    Latest versions that go on or end are among them, with ``valid_to`` and new
    ``sightings``; ``last_seq`` is a version's last row.  ``log`` must come after
    all that the history has taken in.
    """
    rows = log.where(has_uuid()).select(
        "uuid", "seq", "seq", *CONTENT, "landed_at", F.lit(1).cast("long"), F.lit(1).cast("long")).toDF(
        "uuid", "seq", "last_seq", *CONTENT, "valid_from", "sightings", "step")
    if latest is not None:
        # The latest version stands for all rows that it has had.
        rows = latest.select("uuid", F.col("last_seq").alias("seq"), "last_seq", *CONTENT, "valid_from", "sightings",
                             F.col("version").alias("step")).unionByName(rows)
    said = F.struct("type", "subtype", "street", "nearBy", F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
    rows = rows.withColumn("said", said).withColumn("stretch", F.floor(F.col("seq") / STRETCH))
    stretches = rows.groupBy("uuid", "stretch").agg(F.max(F.struct("seq", "said")).alias("end"))
    ahead = stretches.select("uuid", "stretch", F.lag("end").over(Window.partitionBy("uuid").orderBy("stretch"))["said"].alias("ahead"))
    arrived = Window.partitionBy("uuid", "stretch").orderBy("seq", "said")
    before = F.coalesce(F.lag("said").over(arrived), "ahead")
    stepped = rows.join(ahead, ["uuid", "stretch"]).withColumn("before", before).withColumn(
        "step", F.when(F.col("before").isNotNull() & F.col("said").eqNullSafe(F.col("before")), 0).otherwise(F.col("step")))

    steps = stepped.groupBy("uuid", "stretch").agg(F.sum("step").alias("steps"))
    so_far = steps.select("uuid", "stretch", (F.sum("steps").over(Window.partitionBy("uuid").orderBy("stretch")) - F.col("steps")).alias("so_far"))
    counted = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stepped.withColumn("within", F.sum("step").over(counted)).join(so_far, ["uuid", "stretch"])
    versions = (numbered.groupBy("uuid", (F.col("so_far") + F.col("within")).alias("version"))
                .agg(F.min(F.struct("seq", "said", "valid_from", *[F.col(c) for c in CONTENT])).alias("first"),
                     F.sum("sightings").alias("sightings"), F.max("last_seq").alias("last_seq"))
                .select("uuid", "version", *[F.col("first")[c].alias(c) for c in CONTENT], "sightings", F.col("first.valid_from").alias("valid_from"), "last_seq"))
    following = versions.select("uuid", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.lit(True).alias("ended"))
    return versions.join(following, ["uuid", "version"], "left").withColumn("ended", F.coalesce("ended", F.lit(False)))
