"""Crawl-grid jobs: tag alerts with cells, find cells without alerts.

The grid has a fixed number of cells (4,130 for the city box), so any
table keyed by cell is bounded by that number and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.config import BOX_BOTTOM, BOX_LEFT, BOX_RIGHT, BOX_TOP
from roadwatch.functions.alerts import has_uuid
from roadwatch.functions.grid import cell_of, grid_cells
from roadwatch.workspace import saved


def alerts_in_box(alerts: DataFrame, top: float, bottom: float, left: float, right: float,
                  x: str = "location.x", y: str = "location.y") -> DataFrame:
    """Alerts inside one rectangle, half-open: bottom <= y < top and left <= x < right.

    A plain range filter, so Parquet statistics can skip row groups.
    """
    return alerts.where((F.col(y) >= F.lit(bottom)) & (F.col(y) < F.lit(top))
                        & (F.col(x) >= F.lit(left)) & (F.col(x) < F.lit(right)))


def alerts_by_grid_cell(alert_log: DataFrame) -> DataFrame:
    """seq, row_idx, col_idx of every row whose location lies in a cell (duplicates kept)."""
    row, col = cell_of("location.x", "location.y")
    return (alert_log.select("seq", row.alias("row_idx"), col.alias("col_idx"))
            .where(F.col("row_idx").isNotNull()))


def empty_grid_cells(spark: SparkSession, alert_log: DataFrame) -> DataFrame:
    """Cells that hold no landed location (valid or not)."""
    occupied = alerts_by_grid_cell(alert_log).select("row_idx", "col_idx").distinct()
    cells = grid_cells(spark).select("row_idx", "col_idx")
    return cells.join(F.broadcast(occupied), ["row_idx", "col_idx"], "left_anti")


def crawl_cell_plan(alert_log: DataFrame, most: int = 10, deepest: int = 6) -> DataFrame:
    """Cells that cover the crawl box once, small where alerts crowd.

    The box is the cell of level 0.  A cell is cut into quarters if it held more
    than ``most`` different alerts in any one crawl round (its ``peak``), down to
    level ``deepest``.  A part never has a higher peak than the whole, so the cells
    to cut are found on all levels at once.  Empty cells are in the plan too.
    Each alert of a round is moved once, with all the places where it was seen.
    """
    side = (BOX_TOP - BOX_BOTTOM) / 2 ** deepest, (BOX_RIGHT - BOX_LEFT) / 2 ** deepest
    # The smallest cells in whole steps: the box has 2 ** deepest of them in either direction.
    row, col = cell_of(step_lat=side[0], step_lon=side[1], x=F.col("location.x"), y=F.col("location.y"), step_type="decimal(18,12)")
    seen = (alert_log.where(has_uuid()).select("crawl_round", "uuid", F.struct(row.alias("row"), col.alias("col")).alias("place"))
            .where(F.col("place.row").isNotNull()).groupBy("crawl_round", "uuid").agg(F.collect_set("place").alias("places")))
    around = lambda place: F.array(*[F.struct(F.lit(level).alias("level"), *[F.shiftright(place[name], deepest - level).alias(f"{name}_idx")
                                                                             for name in ("row", "col")]) for level in range(deepest + 1)])
    cells = seen.select("crawl_round", F.explode(F.array_distinct(F.flatten(F.transform("places", around)))).alias("cell"))
    peaks = saved(cells.groupBy("cell.level", "cell.row_idx", "cell.col_idx", "crawl_round").agg(F.count("*").alias("n"))
                  .groupBy("level", "row_idx", "col_idx").agg(F.max("n").alias("peak")), "crawl-cell-peaks")
    cut = peaks.where((F.col("peak") > most) & (F.col("level") < deepest))
    part = lambda name: F.explode(F.array(2 * F.col(name), 2 * F.col(name) + 1))
    parts = (cut.withColumn("row_idx", part("row_idx")).withColumn("col_idx", part("col_idx"))
             .select((F.col("level") + 1).alias("level"), "row_idx", "col_idx"))
    whole = alert_log.sparkSession.range(1).select(F.lit(0).alias("level"), F.lit(0).cast("long").alias("row_idx"), F.lit(0).cast("long").alias("col_idx"))
    cells = (whole.unionByName(parts).join(cut.select("level", "row_idx", "col_idx"), ["level", "row_idx", "col_idx"], "left_anti")
             .join(peaks, ["level", "row_idx", "col_idx"], "left").fillna(0, ["peak"]))
    edge = lambda start, length, place: (F.lit(start) + F.lit(length) * place.cast("decimal(12,0)") * F.expr(f"CAST(shiftleft(1L, {deepest} - level) AS DECIMAL(12, 0))")).cast("double")
    return cells.select("level", "row_idx", "col_idx", edge(BOX_BOTTOM, side[0], F.col("row_idx")).alias("bottom"),
                        edge(BOX_BOTTOM, side[0], F.col("row_idx") + 1).alias("top"), edge(BOX_LEFT, side[1], F.col("col_idx")).alias("left"),
                        edge(BOX_LEFT, side[1], F.col("col_idx") + 1).alias("right"), "peak")
