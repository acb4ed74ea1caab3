"""Tab-separated files of alerts, incidents and reports.

Alert snapshots carry the header ``uuid type subtype street nearBy
location.x location.y pubMillis``, CRLF line ends and minimal quoting: a
field is quoted, with inner quotes doubled, only when it holds a tab, a
quote or a line break.  Null is an empty field and text is never trimmed.
Incident and report folders are header-less part files with the same
quoting and LF line ends.

Raw exported lines that arrive as a table (one row per physical line)
are parsed with the expressions of ``roadwatch.functions.tsv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch import schemas
from roadwatch.config import FLAT_FIELDS, TSV_HEADER
from roadwatch.functions import tsv as tsvf
from roadwatch.functions.alerts import is_valid_flat

# Writer and reader options shared by every TSV this package writes.
TSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": "",
    # Files with quoted line breaks are read whole by one task, so they are kept small.
    "maxRecordsPerFile": 1_000_000,
}


def write_alert_snapshot(flat: DataFrame, path: str) -> None:
    """Write eight flat alert columns as one snapshot folder with a header and CRLF ends."""
    (flat.select(*FLAT_FIELDS).toDF(*TSV_HEADER)
     .write.mode("errorifexists").options(**TSV_OPTIONS)
     .option("header", True).option("lineSep", "\r\n").csv(path))


def read_alert_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot back: empty fields are null, quoted fields may span lines."""
    return (spark.read.schema(schemas.FLAT_ALERT).options(**TSV_OPTIONS)
            .option("header", True).option("multiLine", True).csv(path))


def read_alert_tsv(spark: SparkSession, path: str, mode: str = "quoted") -> DataFrame:
    """Read eight-column alert TSV files with the flat schema.

    ``quoted`` honours the header and quoted fields (this package's own
    snapshots).  ``raw`` reads like a plain tab splitter: no quote
    handling and no header, so a header line becomes a row with null
    numbers, bad numbers and missing fields are null, extra fields are
    ignored, and a quoted tab shifts the fields after it.
    """
    if mode == "quoted":
        return read_alert_snapshot(spark, path)
    if mode != "raw":
        raise ValueError(f"unknown TSV mode {mode!r}; use 'quoted' or 'raw'")
    return (spark.read.schema(schemas.FLAT_ALERT)
            .options(sep="\t", quote="", header=False, mode="PERMISSIVE", nullValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))


def write_headerless(df: DataFrame, path: str) -> None:
    """Write a header-less TSV folder (incidents, reports)."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).option("header", False).csv(path)


def read_headerless(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return (spark.read.schema(schema).options(**TSV_OPTIONS).option("header", False)
            .option("multiLine", True).csv(path))


def parse_lines(lines: DataFrame) -> DataFrame:
    """line_id plus the eight typed columns of every raw line (header and empty lines included)."""
    return (lines.select("line_id", tsvf.clean_fields("line").alias("_fields"))
            .select("line_id", *tsvf.parsed_fields("_fields")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose parsed values fail validation, with the first failing field as the reason."""
    parsed = (lines.select("line_id", "file_name", "line_no", tsvf.clean_fields("line").alias("_fields"))
              .select("line_id", "file_name", "line_no", *tsvf.parsed_fields("_fields")))
    reason = (F.when(F.col("uuid").isNull(), F.lit("uuid"))
              .when(F.col("x").isNull(), F.lit("x"))
              .when(F.col("y").isNull(), F.lit("y"))
              .when(F.col("pubMillis").isNull(), F.lit("pubMillis")))
    return (parsed.select("line_id", "file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_parsed_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with a uuid, both coordinates and a time (empty uuid is already null)."""
    return parse_lines(lines).where(is_valid_flat())
