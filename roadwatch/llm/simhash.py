"""Near-duplicates by SimHash: fingerprints of word shingles that differ in few bits.

Similar texts share most of their shingles, so a majority vote over the bits of
the shingles' hashes gives nearly the same 64 bits.  Fingerprints within the
distance are found by the pigeonhole principle: cut the bits into blocks, and two
that differ in d bits agree on all blocks but d.  Fingerprints therefore meet in
a join on every choice of blocks, and each pair that meets is verified.

Many near copies of one text agree on the same blocks.  Such a crowded group is
cut once more, over the bits that were left open, into groups with six open bits.
These hold at most 64 fingerprints, so the pairs that meet grow with the number
of fingerprints and not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from roadwatch.operators.components import connected_components
from roadwatch.workspace import saved

SEED = 42
BITS = 64
# Bytes of a text whose words are held as objects at a time.
TEXT_BLOCK = 1 << 20
# Fingerprints that may share a choice of blocks before it is cut again.
CROWDED = 64
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part of it at a time; a word is never cut."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + TEXT_BLOCK)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: bytes, width: int) -> int:
    """The bits that are set in over half of the hashes of the text's shingles, repeats included.

    Words are lower-cased (A-Z) and joined by a space.  With fewer than ``width``
    words the whole sequence is one shingle; without words no bit is set.
    """
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks(text.lower()):
        words = tail + words
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[max(len(words) - width + 1, 0):]
    if not total:
        return xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key ``k`` and the ``fingerprint`` of its text as a signed number; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint((value.as_py() or "").encode(), width) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["k", "fingerprint"])

    schema = T.StructType([T.StructField("k", docs.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(f"`{key}`").alias("k"), F.col(f"`{text}`").alias("text")).mapInArrow(scan, schema)


def block_masks(bits: list[int], blocks: int, distance: int) -> list[int]:
    """For every choice of all but ``distance`` blocks of the given bits: a mask of these blocks and of all other bits."""
    cut = [part.tolist() for part in np.array_split(np.array(bits), blocks)]
    masks = []
    for left_out in combinations(cut, distance):
        mask = (1 << BITS) - 1 - sum(1 << bit for part in left_out for bit in part)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _open_bits(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if not mask >> bit & 1]


def _on_blocks(rows: DataFrame, masks: Column) -> DataFrame:
    """Each fingerprint once per mask, with the bits that the mask keeps."""
    return (rows.select("fingerprint", F.explode(masks).alias("mask"))
            .withColumn("blocks", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def close_pairs(rows: DataFrame, distance: int) -> DataFrame:
    """All pairs (``u``, ``v``) of the distinct values of ``fingerprint`` that differ in 1 to ``distance`` bits."""
    masks = block_masks(list(range(BITS)), distance + 4, distance)
    keyed = _on_blocks(rows.select("fingerprint").distinct(), F.array(*map(F.lit, masks)))
    met = keyed.withColumn("met", F.count("*").over(Window.partitionBy("mask", "blocks"))).where("met > 1")
    met = saved(met, "simhash-blocks")
    finer = F.create_map(*[column for mask in masks for column in (F.lit(mask), F.array(*[
        F.lit(m) for m in block_masks(_open_bits(mask), len(_open_bits(mask)) // 3, distance)]))])
    groups = met.where(F.col("met") <= CROWDED).drop("met").unionByName(
        _on_blocks(met.where(F.col("met") > CROWDED).withColumn("finer", finer[F.col("mask")])
                   .select("fingerprint", "finer"), F.col("finer")))
    pairs = groups.withColumnRenamed("fingerprint", "u").join(groups.withColumnRenamed("fingerprint", "v"), ["mask", "blocks"])
    return pairs.where((F.col("u") > F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, width: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Rows link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that links lead to, the row's own
    included.  Null, empty and blank texts have fingerprint zero and link like any
    other.  Rows with a null key take part; a group of nothing else has a null id.
    """
    rows = saved(fingerprints(docs, width, key, text), "simhash-fingerprints")
    links = connected_components(close_pairs(rows, distance)).withColumnRenamed("u", "fingerprint")
    least = rows.groupBy("fingerprint").agg(F.min("k").alias("least"))
    named = saved(least.join(links, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "simhash-named")
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = saved(named.join(groups, "root").select("fingerprint", "component_id"), "simhash-names")
    return rows.join(names, "fingerprint").select(
        F.col("k").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
