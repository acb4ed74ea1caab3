"""Nested alerts as JSON.

The writer produces JSON Lines (one alert object per line, nulls written
as null, UTF-8 with accents unescaped) so that files split across tasks.
The reader takes those back and reports unreadable files: a file with an
unparsable line yields no rows, and an empty file is listed as well.

``read_json_array`` reads the crawler's own format, one indented JSON
array per file, keeping its order and skipping null elements.  A whole
array must fit in one task, which is why this package writes JSON Lines.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch import schemas, workspace

SEQ_ALERT = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.ALERT.fields))


def write_alerts_json(alerts: DataFrame, path: str, order: str = "seq") -> None:
    """Write alerts (with their order column) as JSON Lines in ``order``."""
    (alerts.orderBy(order).write.mode("errorifexists")
     .option("ignoreNullFields", False).option("encoding", "UTF-8").json(path))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-blank lines with their file; a line is readable when it is a JSON object."""
    return (spark.read.text(path)
            .select("value", F.col("_metadata.file_path").alias("_file"))
            .where(F.trim("value") != F.lit(""))
            .withColumn("_ok", F.json_object_keys("value").isNotNull()))


def unreadable_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` that are empty or hold a line that is not a JSON object."""
    corrupt = (_lines(spark, path).where(~F.col("_ok")).groupBy("_file")
               .agg(F.count(F.lit(1)).alias("bad_lines"))
               .select(F.col("_file").alias("file"), F.lit("unparsable line").alias("problem"), "bad_lines"))
    # File sources skip zero-length files, so empty ones come from the folder listing.
    empty = [(p, "empty file", 0) for p, size in workspace.list_files(spark, path, ".json") if size == 0]
    empty_df = spark.createDataFrame(empty, "file string, problem string, bad_lines bigint")
    return corrupt.unionByName(empty_df)


def read_alerts_json(spark: SparkSession, path: str, schema: T.StructType = SEQ_ALERT) -> DataFrame:
    """Rows of readable files only; a file with any unparsable line contributes nothing.

    The unreadable files are few and found first, so the rows need no join.
    """
    plain = lambda file: unquote(re.sub(r"^[a-z0-9]+:/+", "/", file))
    bad = {plain(r[0]) for r in _lines(spark, path).where(~F.col("_ok")).select("_file").distinct().collect()}
    good = [file for file, size in workspace.list_files(spark, path) if size and plain(file) not in bad]
    return spark.read.schema(schema).json(good) if good else spark.createDataFrame([], schema)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType = schemas.ALERT) -> DataFrame:
    """Elements of one top-level JSON array per file, in order, null elements skipped.

    Returns the file, the element's position and its fields; a missing,
    empty or corrupt file gives no rows (see ``unreadable_array_files``).
    """
    files = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    elems = files.select("file", F.posexplode(F.from_json("value", "array<string>")).alias("position", "elem"))
    return (elems.where(F.col("elem").isNotNull() & (F.col("elem") != F.lit("null")))
            .select("file", "position", F.from_json("elem", schema).alias("a"))
            .select("file", "position", "a.*"))


def unreadable_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Array files that are empty or not a readable JSON array."""
    files = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    ok = F.json_array_length("value").isNotNull()
    broken = files.where(~ok | F.col("value").isNull()).select("file")
    # File sources skip zero-length files, so empty ones come from the folder listing.
    empty = [(p,) for p, size in workspace.list_files(spark, path) if size == 0]
    return broken.unionByName(spark.createDataFrame(empty, "file string"))


def write_array_files(log: DataFrame, path: str) -> None:
    """One file per crawl round (``crawl_round=<n>/``): a JSON array of its alerts in landing order.

    A row whose alert fields are all null is a null element.  Every element has
    a line of its own, with the bracket or comma before it, so that no task holds
    a whole file, whatever its size.
    """
    fields = schemas.ALERT.fieldNames()
    alert = F.when(F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(1)) for c in fields]).isNotNull(), F.struct(*fields))
    landed = Window.partitionBy("crawl_round").orderBy("seq")
    lines = log.select("crawl_round", "seq", F.coalesce(F.to_json(alert, {"ignoreNullFields": "false"}), F.lit("null")).alias("element"))
    lines = lines.withColumn("first", F.lag(F.lit(1)).over(landed).isNull()).withColumn("last", F.lead(F.lit(1)).over(landed).isNull())
    (lines.select("crawl_round", F.concat(F.when(F.col("first"), "[").otherwise(","), "element", F.when(F.col("last"), "]").otherwise("")).alias("value"))
     .write.mode("errorifexists").partitionBy("crawl_round").text(path))


def _array_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files that ``write_array_files`` made, with their ``position`` (ordered, not numbered) and ``element``."""
    # A large file is read in blocks by several tasks; within a block the numbers ascend.
    lines = spark.read.text(path).select(
        F.col("crawl_round").cast("long").alias("crawl_round"), F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("position"))
    return lines.withColumn("element", F.regexp_replace(F.substring("value", 2, 2**31 - 1), r"\]$", ""))


def _broken_arrays(lines: DataFrame) -> DataFrame:
    """Files (``crawl_round``, ``file``) whose lines are not the elements of one array."""
    opens, closes = F.col("value").startswith("["), F.col("value").endswith("]")
    readable = (opens | F.col("value").startswith(",")) & ((F.col("element") == "null") | F.json_object_keys("element").isNotNull())
    whole = ((F.count_if(~readable) == 0) & (F.count_if(opens) == 1) & (F.count_if(closes) == 1)
             & (F.min(F.when(opens, F.col("position"))) == F.min("position")) & (F.max(F.when(closes, F.col("position"))) == F.max("position")))
    return lines.groupBy("crawl_round", "file").agg(whole.alias("whole")).where(~F.coalesce("whole", F.lit(False))).drop("whole")


def broken_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Files in the layout of ``write_array_files`` that are empty or not a readable array."""
    empty = [(p,) for p, size in workspace.list_files(spark, path) if size == 0]
    return _broken_arrays(_array_lines(spark, path)).select("file").unionByName(spark.createDataFrame(empty, "file string"))


def array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Elements of the files that ``write_array_files`` made: ``crawl_round``, ``position``, ``rejected``, alert fields.

    Positions order the elements of a file.  ``rejected`` marks null elements.
    A corrupt file has one row without a position.
    """
    lines = _array_lines(spark, path)
    broken = _broken_arrays(lines)
    good = lines.join(F.broadcast(broken.select("file")), "file", "left_anti").select("crawl_round", "position", "element")
    rows = good.unionByName(broken.select("crawl_round"), allowMissingColumns=True)
    return rows.select("crawl_round", "position", F.coalesce(F.col("element") == "null", F.lit(False)).alias("rejected"),
                       F.from_json("element", schemas.ALERT).alias("alert")).select("crawl_round", "position", "rejected", "alert.*")
