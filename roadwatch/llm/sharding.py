"""Extendible hashing: shards under a byte limit, found through a directory of hash prefixes.

Each row hashes to a place in a directory indexed by the first bits of the
hash.  A bucket whose texts exceed the limit is split on one more bit, and only
such buckets are, until every shard fits.  All steps are built-in DataFrame
operations; only keys, sizes and hashes are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.workspace import saved


# Most bits of the first directory, so it has at most 4 million entries.
DIRECTORY_BITS = 22
# Buckets that are still too large there get directories of their own, of so many more bits at a time.
FURTHER_BITS = 8
# Bits of a hash that a prefix can have.
MOST_BITS = 63


def _prefix(hashed: str, bits: str) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number (0 for no bits)."""
    return F.expr(f"shiftrightunsigned(shiftrightunsigned({hashed}, 1), 63 - {bits})")


def _directory(rows: DataFrame, start: int, end: int, max_bytes: int) -> tuple[DataFrame, int]:
    """Split the buckets of ``start`` bits that hold ``rows`` on up to ``end`` bits.

    Returns one entry per prefix of the greatest depth that was needed, pointing
    to its ``shard``, and that depth.  ``full`` marks shards that are still too large.
    """
    cells = rows.groupBy(_prefix("h", str(end)).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    buckets = saved(cells.select("n_bytes", "cell", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("bits"))
                    .groupBy("bits", F.expr(f"shiftright(cell, {end} - bits)").alias("prefix"))
                    .agg(F.sum("n_bytes").alias("bucket_bytes")), "shard-buckets")
    too_large = buckets.where(F.col("bucket_bytes") > max_bytes).select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
    shards = (buckets.withColumn("parent", F.shiftright("prefix", 1)).join(too_large, ["bits", "parent"], "left_semi")
              .unionByName(buckets.where(F.col("bits") == start).withColumn("parent", F.lit(0).cast("long")))
              .withColumn("full", F.col("bucket_bytes") > max_bytes).where(~F.col("full") | (F.col("bits") == end)))
    depth = shards.agg(F.max("bits")).first()[0] or 0
    return saved(shards.select(
        "bits", "full", F.expr("CASE WHEN bits = 0 THEN '' ELSE lpad(bin(prefix), bits, '0') END").alias("shard"),
        F.explode(F.expr(f"sequence(shiftleft(prefix, {depth} - bits), shiftleft(prefix + 1, {depth} - bits) - 1)")).alias("entry")),
        "shard-directory"), depth


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, ``n_bytes`` (UTF-8), ``shard`` and ``shard_bits``.

    ``shard`` is the hash prefix of the shard as binary digits ('' while one
    shard holds everything).  The place of a row follows from its key and text;
    exact copies of a row are numbered and spread like different rows, so that no
    repeated key can overfill a shard.  A null text has 0 bytes.  A text that is
    larger than the limit on its own gets a shard to itself, named by its whole
    hash with 64 bits.  An empty table gives an empty result.
    """
    sized = docs.select(F.col(key).alias("k"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        F.xxhash64(text).alias("digest"))
    copies = sized.groupBy("k", "n_bytes", "digest").count()
    placed = saved(copies.select("k", "n_bytes", "digest", F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
                   .select("k", "n_bytes", F.xxhash64("k", "digest", "copy").alias("h")), "shard-places")
    small = placed.where(F.col("n_bytes") <= max_bytes)

    shares, rows, start, end = [], small, 0, DIRECTORY_BITS
    while True:
        directory, depth = _directory(rows, start, end, max_bytes)
        found = rows.withColumn("entry", _prefix("h", str(depth))).join(directory, "entry")
        split = end < MOST_BITS and not directory.where("full").isEmpty()
        shares.append((found.where("NOT full") if split else found).select(F.col("k").alias(key), "n_bytes", "shard", F.col("bits").alias("shard_bits")))
        if not split:
            break
        rows = saved(found.where("full").select("k", "n_bytes", "h"), "shard-rest")
        start, end = end, min(end + FURTHER_BITS, MOST_BITS)
    in_directory = reduce(DataFrame.unionByName, shares)
    alone = placed.where(F.col("n_bytes") > max_bytes).select(
        F.col("k").alias(key), "n_bytes", F.lpad(F.bin("h"), 64, "0").alias("shard"), F.lit(64).alias("shard_bits"))
    return in_directory.unionByName(alone)
