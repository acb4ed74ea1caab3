"""Differences between the alert store and its exported lines, and the files that they change.

An export is a table of lines (``line_id``, ``file_name``, ``line_no``, ``line``) as
``roadwatch.functions.tsv`` reads them.  Only files that hold an outdated line are
written anew; new alerts go to further files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.config import FLAT_FIELDS, TSV_HEADER
from roadwatch.functions import tsv
from roadwatch.functions.alerts import empty_to_null, has_uuid
from roadwatch.operators.dedup import store_duplicate_cleanup

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]
FILE_LINES = 1_000_000
# Holds every whole number that an alert's time can be, and fractions.
EXACT = "decimal(38,18)"


def _field(fields: str, name: str) -> Column:
    return F.get(F.col(fields), FLAT_FIELDS.index(name))


def _lines_with_uuid(lines: DataFrame) -> DataFrame:
    """Lines that show an alert, with its ``uuid`` and all ``fields``; headers and lines without a uuid don't."""
    parsed = lines.withColumn("fields", tsv.clean_fields("line"))
    return parsed.withColumn("uuid", _field("fields", "uuid")).where(has_uuid() & (F.col("uuid") != TSV_HEADER[0]))


def _agrees(name: str) -> Column:
    """Whether an exported field says what the stored alert says; null equals empty, and numbers compare by value."""
    text, value = _field("fields", name), F.col(name)
    if name in ("x", "y"):
        equal = tsv.as_decimal_number(text) == value
    elif name == "pubMillis":
        equal = F.when(text.rlike(tsv.DECIMAL_PATTERN), text.try_cast(EXACT)) == value.cast(EXACT)
    else:
        return text.eqNullSafe(empty_to_null(name))
    return F.coalesce(equal, text.isNull() & value.isNull())


def export_line() -> Column:
    """The line of an alert with flat columns, quoted where needed and with the carriage return of its line end."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in FLAT_FIELDS]
    quoted = [F.when(f.rlike('[\t"\r\n]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f) for f in fields]
    return F.concat(F.concat_ws("\t", *quoted), F.lit("\r"))


def outdated_alerts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts whose export is out of date: ``uuid``, ``action`` (add, change or remove) and its number of ``lines``.

    ``first_line`` is the id of its first line, and ``text`` the line that it should
    have (null for alerts to remove).  Of several stored rows the earliest counts.
    """
    exported = _lines_with_uuid(lines).groupBy("uuid").agg(
        F.count("*").alias("lines"), F.min(F.struct("line_id", "fields")).alias("first"))
    exported = exported.select("uuid", "lines", F.col("first.line_id").alias("first_line"), F.col("first.fields").alias("fields"))
    kept = store_duplicate_cleanup(stored.where(has_uuid())).select(
        "uuid", "type", "subtype", "street", "nearBy", F.col("location.x").alias("x"), F.col("location.y").alias("y"), "pubMillis")
    same = F.lit(True)
    for name in FLAT_FIELDS[1:]:
        same = same & _agrees(name)
    action = (F.when(F.col("lines").isNull(), "add").when(F.col("text").isNull(), "remove")
              .when((F.col("lines") > 1) | ~same, "change"))
    both = exported.join(kept.withColumn("text", export_line()), "uuid", "full")
    return (both.withColumn("action", action).where(F.col("action").isNotNull())
            .select("uuid", "action", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "first_line", "text"))


def files_to_rewrite(lines: DataFrame, outdated: DataFrame) -> DataFrame:
    """Names of the files that hold a line of an alert to change or remove."""
    old = outdated.where("action <> 'add'").select("uuid")
    return _lines_with_uuid(lines).select("file_name", "uuid").join(old, "uuid", "left_semi").select("file_name").distinct()


def rewritten_lines(lines: DataFrame, outdated: DataFrame) -> DataFrame:
    """The same lines brought up to date: a changed alert's first line is replaced, its other lines go.

    Lines keep their numbers, so numbers may be missing afterwards.
    """
    shown = _lines_with_uuid(lines).select("line_id", "uuid").join(outdated.where("action <> 'add'"), "uuid")
    edits = shown.select("line_id", F.when(F.col("line_id") == F.col("first_line"), F.col("text")).alias("text"), F.lit(True).alias("edited"))
    return (lines.join(edits, "line_id", "left").where(F.col("edited").isNull() | F.col("text").isNotNull())
            .select("line_id", "file_name", "line_no", F.coalesce("text", "line").alias("line")))


def added_lines(outdated: DataFrame, prefix: str, next_id: int, file_lines: int = FILE_LINES) -> DataFrame:
    """Lines of the alerts to add, in new files of about ``file_lines`` lines, each with a header."""
    new = outdated.where("action = 'add'")
    files = -(-new.count() // file_lines)
    name = F.concat(F.lit(f"{prefix}-"), F.col("file").cast("string"), F.lit(".tsv"))
    in_file = Window.partitionBy("file").orderBy("uuid")
    rows = (new.select("uuid", "text", F.pmod(F.xxhash64("uuid"), F.lit(max(files, 1))).alias("file"))
            .select("file", (F.row_number().over(in_file) + 1).alias("line_no"), F.col("text").alias("line")))
    headers = new.sparkSession.range(files).select(F.col("id").alias("file"), F.lit(1).alias("line_no"), F.lit("\t".join(TSV_HEADER) + "\r").alias("line"))
    return headers.unionByName(rows).select((F.monotonically_increasing_id() + next_id).alias("line_id"), name.alias("file_name"), "line_no", "line")
