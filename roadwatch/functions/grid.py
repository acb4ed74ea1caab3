"""Crawl-grid cells in exact decimal arithmetic.

The crawler tiles the box south to north in rows of ``step_lat`` degrees
and west to east in columns of ``step_lon``, clipping the last row and
column at the box edge.  Doubles would drift (0.35 / 0.005 gives 71 rows
in binary floating point); decimals give exactly 70 x 59 cells.  A point
is compared at the exact decimal value of its shortest text form, which
is what Spark's double-to-decimal cast yields.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch import config

# Coordinates: 12 integer and 18 fractional digits, more than any shortest
# double text of a coordinate carries.  Steps and edges: 6 fractional digits.
# With these widths a quotient keeps 20 fractional digits, so floor() of a
# cell index is exact.
COORD_DECIMAL = "decimal(30,18)"
STEP_DECIMAL = "decimal(12,6)"


def _dec(v: Decimal, kind: str = STEP_DECIMAL) -> Column:
    return F.lit(str(v)).cast(kind)


def grid_shape(bottom: Decimal = config.BOX_BOTTOM, top: Decimal = config.BOX_TOP,
               left: Decimal = config.BOX_LEFT, right: Decimal = config.BOX_RIGHT,
               step_lat: Decimal = config.STEP_LAT, step_lon: Decimal = config.STEP_LON) -> tuple[int, int]:
    """Number of rows and columns of the grid (a clipped last cell counts)."""
    rows = ((top - bottom) / step_lat).to_integral_value(rounding=ROUND_CEILING)
    cols = ((right - left) / step_lon).to_integral_value(rounding=ROUND_CEILING)
    return int(rows), int(cols)


def cell_of(x: Column | str = "x", y: Column | str = "y",
            bottom: Decimal = config.BOX_BOTTOM, top: Decimal = config.BOX_TOP,
            left: Decimal = config.BOX_LEFT, right: Decimal = config.BOX_RIGHT,
            step_lat: Decimal = config.STEP_LAT,
            step_lon: Decimal = config.STEP_LON, step_type: str = STEP_DECIMAL) -> tuple[Column, Column]:
    """(row_idx, col_idx) of the cell holding the point, both null outside the box.

    A cell holds ``bottom <= y < top`` and ``left <= x < right``; the box's
    top and right edges belong to no cell.
    """
    # NaN, infinities and values too wide for the decimal lie in no cell.
    xd = (F.col(x) if isinstance(x, str) else x).try_cast(COORD_DECIMAL)
    yd = (F.col(y) if isinstance(y, str) else y).try_cast(COORD_DECIMAL)
    inside = (yd >= _dec(bottom)) & (yd < _dec(top)) & (xd >= _dec(left)) & (xd < _dec(right))
    row = F.floor((yd - _dec(bottom)) / _dec(step_lat, step_type)).cast("bigint")
    col = F.floor((xd - _dec(left)) / _dec(step_lon, step_type)).cast("bigint")
    return F.when(inside, row), F.when(inside, col)


def grid_cells(spark: SparkSession,
               bottom: Decimal = config.BOX_BOTTOM, top: Decimal = config.BOX_TOP,
               left: Decimal = config.BOX_LEFT, right: Decimal = config.BOX_RIGHT,
               step_lat: Decimal = config.STEP_LAT,
               step_lon: Decimal = config.STEP_LON) -> DataFrame:
    """All cells of the box: row_idx, col_idx and their four edges as doubles.

    The table has rows x columns entries (4,130 for the city box), a size
    fixed by the parameters and independent of any data.
    """
    rows, cols = grid_shape(bottom, top, left, right, step_lat, step_lon)
    r = F.col("row_idx").cast("decimal(12,0)")
    c = F.col("col_idx").cast("decimal(12,0)")
    cell_bottom = _dec(bottom) + r * _dec(step_lat)
    cell_left = _dec(left) + c * _dec(step_lon)
    return (spark.range(rows * cols)
            .select(F.expr(f"id div {cols}").alias("row_idx"),
                    F.expr(f"id % {cols}").alias("col_idx"))
            .select("row_idx", "col_idx",
                    F.least(cell_bottom + _dec(step_lat), _dec(top)).cast("double").alias("cell_top"),
                    cell_bottom.cast("double").alias("cell_bottom"),
                    cell_left.cast("double").alias("cell_left"),
                    F.least(cell_left + _dec(step_lon), _dec(right)).cast("double").alias("cell_right")))
