"""Exact top-k search by inner product, pruning whole blocks of vectors.

The vectors are laid out in blocks of neighbours.  The largest and smallest value
of each component in a block bound the score that any of its vectors can reach
with a query.  Each query first scores its most promising blocks, which gives a
k-th score to beat; of the other blocks only those whose bound reaches it are
scored.  Components are whole numbers, so scores and bounds are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.vectors import best_per_query, few_copies, matrix, usable_vectors
from roadwatch.workspace import saved

BLOCK_ROWS = 512
QUERY_ROWS = 512
# Blocks whose bounds one task works out together.
SUMMARY_ROWS = 4096
PIVOTS = 128
FIRST_BLOCKS = 2


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of about BLOCK_ROWS similar vectors: ``block``, ``ids``, ``vs`` (flat), ``high`` and ``low``.

    Vectors go with the nearest of a fixed number of pivots; a pivot with many
    vectors has many blocks.
    """
    pivots = [r[0] for r in vectors.orderBy(F.xxhash64("id")).limit(PIVOTS).select("v").collect()] or [[0]]
    width = max(map(len, pivots))
    directions = np.array([[*p, *[0] * (width - len(p))] for p in pivots], np.float64)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("v"))
            shared = min(width, values.shape[1])
            nearest = (values[:, :shared] @ directions[:, :shared].T).argmax(1) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))], ["id", "v", "pivot"])

    placed = saved(vectors.select("id", "v").mapInArrow(place, "id long, v array<long>, pivot int"), "search-placed")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    block = F.col("pivot").cast("long") * F.lit(1 << 40) + F.pmod(F.xxhash64("id"), "parts")
    grouped = placed.join(F.broadcast(parts), "pivot").groupBy(block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block"), batch.column("rows")):
                values = matrix(rows.values.field("v"), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([rows.values.field("id").to_numpy()]), pa.array([values.ravel()]),
                     pa.array([values.max(0)]), pa.array([values.min(0)])], ["block", "ids", "vs", "high", "low"])

    return saved(grouped.mapInArrow(summarise, "block long, ids array<long>, vs array<long>, high array<long>, low array<long>"), "search-blocks")


def _padded(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def _pairs(queries: DataFrame, blocks: DataFrame, first: int | None) -> DataFrame:
    """Pairs (``query_id``, ``block``) worth scoring: the ``first`` best bounds, or all that reach ``least``.

    The stated queries meet the block summaries in batches of both.
    """
    groups = blocks.count() // SUMMARY_ROWS + 1
    summaries = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("block", "high", "low", F.col("ids")[0].alias("smallest"))).alias("blocks"))
    batches_of = queries.groupBy("batch").agg(F.collect_list(F.struct("query_id", "v", "least", "last_id")).alias("queries"))
    met = batches_of.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).join(summaries, "group")

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, known in zip(batch.column("queries"), batch.column("blocks")):
                q, b = asked.values, known.values
                values, high = _padded(matrix(q.field("v")), matrix(b.field("high")))
                _, low = _padded(values, matrix(b.field("low")))
                # Products of whole numbers below 2**26 add up exactly in double precision.
                bounds = np.maximum(values, 0) @ high.T + np.minimum(values, 0) @ low.T
                if first:
                    best = np.argsort(-bounds, 1, kind="stable")[:, :first]
                    rows, columns = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
                else:
                    least, last = q.field("least").to_numpy(zero_copy_only=False)[:, None], q.field("last_id").to_numpy(zero_copy_only=False)[:, None]
                    rows, columns = np.nonzero((bounds > least) | (bounds == least) & (b.field("smallest").to_numpy() < last))
                yield pa.RecordBatch.from_arrays(
                    [q.field("query_id").take(pa.array(rows)), b.field("block").take(pa.array(columns)), pa.array(bounds[rows, columns])],
                    ["query_id", "vec_id", "score"])

    pairs = met.select("queries", "blocks").mapInArrow(bound, "query_id long, vec_id long, score double")
    return (best_per_query(pairs, first) if first else pairs).select("query_id", F.col("vec_id").alias("block"))


def _scored(pairs: DataFrame, queries: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """The ``most`` best vectors of each pair of query and block, the query's own left out."""
    asked = pairs.join(queries, "query_id").groupBy("block", "batch").agg(F.collect_list(F.struct("query_id", "v")).alias("queries"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, flat in zip(*(batch.column(c) for c in ("queries", "ids", "vs"))):
                query, ids = asked.values.field("query_id").to_numpy(), ids.values.to_numpy()
                values, index = _padded(matrix(asked.values.field("v")), flat.values.to_numpy().reshape(len(ids), -1).astype(np.float64))
                scores = values @ index.T
                scores[query[:, None] == ids] = -np.inf
                # Ids are in order, so a stable sort lets ties go to the smaller one.
                best = np.argsort(-scores, 1, kind="stable")[:, :most]
                rows, columns = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
                real = np.isfinite(scores[rows, columns])
                rows, columns = rows[real], columns[real]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns].astype(np.int64))], ["query_id", "vec_id", "score"])

    return asked.join(blocks.select("block", "ids", "vs"), "block").select("queries", "ids", "vs").mapInArrow(
        score, "query_id long, vec_id long, score long")


def top_k(rows: DataFrame, is_query, k: int, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query the ``k`` vectors with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are first turned into whole numbers, floor(scale * x).
    ``is_query`` is a condition on the column ``id``.  A query's own row is not
    in its result; with fewer than ``k`` others all are returned.  Unusable
    vectors take no part, see ``usable_vectors``.
    """
    whole = saved(usable_vectors(rows, key, vector).withColumn("v", F.transform("v", lambda x: F.floor(x * scale))), "search-vectors")
    blocks = _blocks(few_copies(whole, k + 1))
    queries = saved(whole.where(is_query).select(F.col("id").alias("query_id"), "v", F.lit(-float("inf")).alias("least"),
                                                 F.lit(0).cast("long").alias("last_id")), "search-queries")
    batch = F.pmod(F.xxhash64("query_id"), F.lit(queries.count() // QUERY_ROWS + 1)).alias("batch")
    queries = queries.select("*", batch)
    tried = saved(_pairs(queries, blocks, FIRST_BLOCKS), "search-first-pairs")
    early = saved(best_per_query(_scored(tried, queries, blocks, k), k), "search-first")
    beaten = early.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"), F.col("vec_id").alias("last_id"))
    queries = queries.drop("least", "last_id").join(beaten, "query_id", "left").fillna({"least": -float("inf"), "last_id": 0})
    rest = _pairs(queries, blocks, None).join(tried, ["query_id", "block"], "left_anti")
    late = _scored(rest, queries, blocks, k)
    return best_per_query(early.select("query_id", "vec_id", "score").unionByName(late), k)
