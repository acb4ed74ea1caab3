"""Impute a missing district from position with a multi-resolution grid vote.

Each labelled alert votes for its district in the cell that holds it, at
several cell sizes (each twice the last).  A point scores every label by
its vote density around it: the votes of the label in the point's cell at
each size, divided by the cell's area, summed over sizes.  The label
with the highest score wins (ties by label text); with no votes near it
at all, the overall majority.  This is a multi-scale density estimate:
small cells decide where data is dense, large ones where it is sparse.
Training and prediction are aggregations and equi-joins on cell ids: no
pairwise distances, no broadcast of training data, and the model has one
row per occupied (cell, label) and size.

Labels are district names after Unicode NFC normalization, trimming and
lower-casing, so spelling variants of one district vote together.  A
uuid seen several times is one example (its first row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch import workspace
from roadwatch.functions.text import nfc
from roadwatch.operators.dedup import first_per_key

# Size of the finest cells in degrees, and how often it is doubled.
FINEST, LEVELS = 0.002, 9


def district_label(near_by: Column) -> Column:
    """Normalized district label: NFC, trimmed, lower-cased; null when nothing is left."""
    label = F.lower(F.trim(nfc(near_by)))
    return F.when(label != F.lit(""), label)


def with_labels(alert_log: DataFrame) -> DataFrame:
    """``alert_log`` plus ``label``; the Python normalization runs once per distinct spelling.

    District spellings are few next to the rows, so the mapping is built
    on the distinct values and joined back instead of sending every row
    through a Python worker.
    """
    spellings = alert_log.select("nearBy").where(F.col("nearBy").isNotNull()).distinct()
    mapping = spellings.select("nearBy", district_label(F.col("nearBy")).alias("label"))
    return alert_log.join(mapping, "nearBy", "left")


def _cell() -> list[Column]:
    """``cx``, ``cy``: the finest cell that holds (x, y); it determines all larger ones."""
    return [F.floor(F.col(c) / FINEST).cast("bigint").alias(f"c{c}") for c in ("x", "y")]


def _around(cells: DataFrame) -> DataFrame:
    """One row per finest cell and level with the cell of that level around it: ``level``, ``lx``, ``ly``."""
    return (cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
            .withColumn("lx", F.expr("shiftright(cx, level)")).withColumn("ly", F.expr("shiftright(cy, level)")))


def labelled_examples(alert_log: DataFrame) -> DataFrame:
    """One example per uuid (its first row with a position and a label): uuid, x, y, label."""
    rows = (with_labels(alert_log.where(F.col("location.x").isNotNull() & F.col("location.y").isNotNull()))
            .select("seq", "uuid", F.col("location.x").alias("x"), F.col("location.y").alias("y"), "label")
            .where(F.col("label").isNotNull()))
    return first_per_key(rows, ["uuid"], ["seq"]).select("uuid", "x", "y", "label")


def train(examples: DataFrame) -> DataFrame:
    """Model: level, lx, ly, label and the label's vote density in that cell.

    Examples are counted per finest cell first; only these counts are
    summed up to the larger cells.
    """
    counts = examples.select(*_cell(), "label").groupBy("cx", "cy", "label").agg(F.count(F.lit(1)).alias("votes"))
    return (_around(counts).groupBy("level", "lx", "ly", "label").agg(F.sum("votes").alias("votes"))
            .select("level", "lx", "ly", "label", (F.col("votes") / F.pow(F.lit(4.0), "level")).alias("density")))


def overall_majority(examples: DataFrame) -> Column:
    top = (examples.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("label").asc()).limit(1))
    return top.select("label").scalar()


def predict(points: DataFrame, model: DataFrame, fallback: Column) -> DataFrame:
    """seq and predicted label of every point (columns seq, x, y).

    All points of a finest cell get the same label, so each such cell is
    scored once and the points are joined to the result.
    """
    placed = points.select("seq", *_cell())
    matched = _around(placed.select("cx", "cy").distinct()).join(model, ["level", "lx", "ly"])
    scores = matched.groupBy("cx", "cy", "label").agg(F.sum("density").alias("score"))
    best = first_per_key(scores, ["cx", "cy"], [F.col("score").desc(), F.col("label").asc()]).select("cx", "cy", "label")
    return placed.join(best, ["cx", "cy"], "left").select("seq", F.coalesce(F.col("label"), fallback).alias("predicted"))


def missing_district_points(alert_log: DataFrame) -> DataFrame:
    """Rows with a position whose district is null, empty or blank."""
    return (alert_log.where(F.col("location.x").isNotNull() & F.col("location.y").isNotNull()
                            & (F.col("nearBy").isNull() | (F.trim("nearBy") == F.lit(""))))
            .select("seq", F.col("location.x").alias("x"), F.col("location.y").alias("y")))


def holdout_accuracy(alert_log: DataFrame, seed: int = 7, folds: int = 5) -> DataFrame:
    """Accuracy on the rows of a held-out fifth of labelled uuids, training on the rest."""
    # Read by the training side, the test side, the fallback and the scoring join:
    # checkpoint once instead of re-deriving labels for each.
    labelled = workspace.checkpoint(
        with_labels(alert_log.where(F.col("location.x").isNotNull() & F.col("location.y").isNotNull()))
        .select("seq", "uuid", F.col("location.x").alias("x"), F.col("location.y").alias("y"), "label")
        .where(F.col("label").isNotNull()))
    held = F.pmod(F.xxhash64(F.coalesce(F.col("uuid"), F.lit("")), F.lit(seed)), F.lit(folds)) == 0
    train_rows = labelled.where(~held)
    test_rows = labelled.where(held)
    examples = first_per_key(train_rows, ["uuid"], ["seq"]).select("uuid", "x", "y", "label")
    pred = predict(test_rows, train(examples), overall_majority(examples))
    scored = test_rows.select("seq", "label").join(pred, "seq")
    return scored.agg(F.count(F.lit(1)).alias("held_out_rows"),
                      F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
