"""Alerts that have left the map, reported as their last sightings fall behind the crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.alerts import has_uuid
from roadwatch.sources import tables
from roadwatch.streaming.jobs import run_stream

STAYS = "uuid string, first_round bigint, last_round bigint, rounds bigint"
# Crawl rounds are placed on a clock of one minute each, which begins late enough for
# the first round to lie after the watermark of a new stream.
ROUND_S = 60
FIRST_S = 1_000_000_000


def ended_stays(log: DataFrame, absence: int) -> DataFrame:
    """Stays on the map as a stream: sightings at most ``absence`` rounds apart, reported once a later row ends them.

    Session windows hold one row per alert on the map and forget it with its last
    stay.  Gaps end half a round late and the watermark stays a quarter behind, so
    that rounds split between batches are neither cut nor late.
    """
    seen = F.timestamp_seconds(F.col("crawl_round") * ROUND_S + FIRST_S)
    rows = log.select("uuid", "crawl_round", seen.alias("seen")).withWatermark("seen", f"{ROUND_S // 4} seconds")
    # Rows without a uuid move the clock too.  A filter on uuid alone would be applied before the watermark.
    shown = rows.where(has_uuid() | F.col("seen").isNull()).dropDuplicates(["uuid", "seen"])
    gap = f"{absence * ROUND_S + ROUND_S // 2} seconds"
    return (shown.groupBy("uuid", F.session_window("seen", gap))
            .agg(F.min("crawl_round").alias("first_round"), F.max("crawl_round").alias("last_round"), F.count("*").alias("rounds"))
            .drop("session_window"))


def run_alert_clearances(spark: SparkSession, folder: str, state_dir: str, absence: int = 2,
                         max_files: int | None = None, every_s: int | None = None) -> DataFrame:
    """Report each ended stay once, while ``alert_log`` lands in order of its rounds."""
    stays = ended_stays(tables.read_table_stream(spark, folder, "alert_log", max_files), absence)
    run_stream(stays.writeStream.format("parquet").option("path", f"{state_dir}/stays"), f"{state_dir}/checkpoint", every_s)
    return spark.read.schema(STAYS).parquet(f"{state_dir}/stays")
