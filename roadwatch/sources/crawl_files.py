"""The crawler's saved file: one JSON array of alerts, indented by 4 spaces.

JSON escapes line breaks within text, so a line break, 4 spaces and a closing
brace can only end an element.  Spark's text reader takes that as its record
separator.  It splits a large file among tasks and gives every record to one of
them, so that no task holds a whole array.  Only null elements in a row stay
together, in the record of the element after them.

A large file is written in parts by many tasks: a folder whose ``part-`` files, put
together in the order of their names, are the one array.  It is read as one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch import schemas, workspace

ELEMENT_END = "\n    }"
# The line break before an element, or the start of a part: the line has exactly 4 spaces.
ELEMENT_START = r"(?:^|\n) {4}(?! )"
PART_NAME = r"/part-[^/]*$"
# Alerts that one task sorts and writes.
PART_ROWS = 1_000_000


def _value(column: str) -> Column:
    """A column's value as JSON, which is what a list of it holds between the brackets."""
    return F.regexp_replace(F.to_json(F.array(column)), r"^\[|\]$", "")


def _members(columns: dict[str, Column], indent: int) -> Column:
    """An object with one line per member."""
    space = " " * indent
    lines = [F.concat(F.lit(f'{space}    "{name}": '), value) for name, value in columns.items()]
    return F.concat(F.lit("{\n"), F.concat_ws(",\n", *lines), F.lit(f"\n{space}}}"))


def write_saved_array(log: DataFrame, path: str, order: str = "seq") -> None:
    """Write all alerts into one indented array, in the folder ``path``.

    A row whose alert fields are all null is a null element.  Up to ``PART_ROWS``
    alerts make one part.  Of more, each part has a range of ``order``; the opening
    bracket and the last alerts, which know where the array ends, have their own.
    """
    fields = {name: _value(name) for name in schemas.ALERT.fieldNames()}
    place = _members({"x": _value("location.x"), "y": _value("location.y")}, 8)
    fields["location"] = F.when(F.col("location").isNotNull(), place).otherwise("null")
    known = F.greatest(*[F.col(name).isNotNull() for name in fields])
    element = F.concat(F.lit("    "), F.when(known, _members(fields, 4)).otherwise("null"))
    rows, parts = log.select(order, element.alias("element")), -(-log.count() // PART_ROWS)
    landed = Window.orderBy(order)
    first, last = F.lag(F.lit(1)).over(landed).isNull(), F.lead(F.lit(1)).over(landed).isNull()
    opening, closing = F.when(first, "[\n").otherwise(""), F.when(last, "\n]").otherwise(",")
    if parts <= 1:
        lines = rows.select(F.concat(opening, "element", closing).alias("value"))
    else:
        at_end = F.col(order).eqNullSafe(F.lit(log.agg(F.max(order)).first()[0]))
        earlier = rows.where(~at_end).repartitionByRange(parts, order).sortWithinPartitions(order)
        lines = (log.sparkSession.range(0, 1, 1, 1).select(F.lit("[").alias("value"))
                 .unionAll(earlier.select(F.concat("element", F.lit(","))))
                 .unionAll(rows.where(at_end).select(F.concat("element", closing))))
    lines.write.mode("errorifexists").text(path)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of the files at ``path``, each with the elements that it holds and whether it can be read.

    A piece has at most one element with members, which comes last and has lost
    its closing brace, and the null elements before it.
    """
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], "file string, block struct<part: string, start: long>, line long, "
                                     "opens boolean, closes boolean, resumes boolean, pauses boolean, readable boolean, elements array<string>")
    pieces = spark.read.option("lineSep", ELEMENT_END).text(path).select(
        F.regexp_replace("_metadata.file_path", PART_NAME, "").alias("file"),
        F.struct(F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_block_start").alias("start")).alias("block"),
        F.monotonically_increasing_id().alias("line"), F.split("value", ELEMENT_START).alias("parts"),
        F.col("value").startswith("    ").alias("resumes"), F.col("value").rlike(r"[,\[]\s*$").alias("pauses"))
    head, rest = F.trim(F.regexp_replace(F.col("parts")[0], r"\s+", "")), F.slice("parts", 2, F.size("parts"))
    closes = F.element_at("parts", -1).rlike(r"(^|\n|\[)\]\s*$")
    whole = F.transform(rest, lambda part: F.when(part.startswith("{\n"), F.concat(part, F.lit("\n}")))
                        .otherwise(F.regexp_replace(part, r",\n?$|\n\]\s*$", "")))
    # Elements on one line end with a comma, but for the last one of the file.
    parted = F.forall(F.slice("parts", 2, F.greatest(F.size("parts") - 2, F.lit(0))), lambda part: part.endswith(","))
    valid = F.forall(whole, lambda element: (element == "null") | F.json_object_keys(element).isNotNull())
    return pieces.select("file", "block", "line", head.startswith("[").alias("opens"), closes.alias("closes"), "resumes", "pauses",
                         ((head.isin("[", ",", "]", "[]") | F.col("resumes")) & parted & valid).alias("readable"), whole.alias("elements"))


def _broken(records: DataFrame) -> DataFrame:
    """Files that are not one array from their first to their last record.

    Between two parts, the one ends with a comma and the other starts with an element.
    """
    def framed(start: Column, end: Column, place: Column) -> Column:
        return ((F.count_if(start) == 1) & (F.count_if(end) == 1)
                & (F.min(F.when(start, place)) == F.min(place)) & (F.max(F.when(end, place)) == F.max(place)))

    opens, closes = F.col("opens"), F.col("closes")
    parts = records.groupBy("file", "block.part").agg(
        (F.every("readable") & framed(opens | F.col("resumes"), closes | F.col("pauses"), F.struct("block", "line"))).alias("whole"),
        F.some("opens").alias("opens"), F.some("closes").alias("closes"))
    whole = F.every(F.coalesce("whole", F.lit(False))) & framed(opens, closes, F.col("part"))
    return parts.groupBy("file").agg(whole.alias("whole")).where(~F.coalesce("whole", F.lit(False))).select("file")


def unreadable_saved_files(spark: SparkSession, path: str) -> DataFrame:
    """Each ``file`` at ``path`` that is missing, empty or not a readable indented array, with its ``problem``."""
    found = [(path, "missing")] if not workspace.exists(spark, path) else [
        (file, "empty") for file, size in workspace.list_files(spark, path) if size == 0]
    return _broken(_records(spark, path)).withColumn("problem", F.lit("corrupt")).unionByName(
        spark.createDataFrame(found, "file string, problem string"))


def saved_elements(spark: SparkSession, path: str) -> DataFrame:
    """All elements of the readable files at ``path``: ``file``, ``position`` from 0, ``rejected`` (null element), alert fields.

    Positions are counted within blocks of a file first; then each block adds the
    elements of those before it.
    """
    records = _records(spark, path)
    records = records.join(_broken(records), "file", "left_anti").withColumn("count", F.size("elements").cast("long"))
    earlier = lambda keys, order: F.sum("count").over(Window.partitionBy(*keys).orderBy(order)) - F.col("count")
    blocks = (records.groupBy("file", "block").agg(F.sum("count").alias("count"))
              .select("file", "block", earlier(["file"], "block").alias("before")))
    elements = (records.withColumn("within", earlier(["file", "block"], "line")).join(blocks, ["file", "block"])
                .select("file", (F.col("before") + F.col("within")).alias("start"), F.posexplode("elements").alias("place", "element")))
    return elements.select("file", (F.col("start") + F.col("place")).alias("position"), (F.col("element") == "null").alias("rejected"),
                           F.from_json("element", schemas.ALERT).alias("alert")).select("file", "position", "rejected", "alert.*")
