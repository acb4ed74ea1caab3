"""Read the alert tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reads declare no schema inference: Parquet carries the
schema, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "alert_log")


def stored_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_alerts")


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_responses")


def tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tsv_lines")


def cache_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cache_writes")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def stream_glob(path: str) -> str:
    """A glob that a file stream source accepts for ``path``.

    The file source wants a folder or a glob; a single Parquet file is
    turned into a one-file glob by bracketing its last character.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream; new files landing in it become new batches."""
    # Landed files may sit in nested folders; they carry no partition columns.
    reader = spark.readStream.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(table_path(folder, name)))
