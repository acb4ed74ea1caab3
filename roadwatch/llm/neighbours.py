"""Approximate nearest neighbours: NN-descent builds a graph, greedy search walks it.

A neighbour of a neighbour is likely to be a neighbour.  Starting from rough
lists, every round brings each vector's neighbours (and those it is a neighbour
of) together and offers them to each other; lists keep the best.  The rounds end
when hardly any list changes.  A query then starts somewhere in the graph and
moves on to the neighbours of the best vectors found so far until none is better.

The measure is the inner product.  So that it makes a proper graph for vectors of
different lengths, each gets one more component that brings it to a common
length; queries have zero there, so that their products stay as they are.  Beside
a much longer vector all others would look alike, so each range of lengths, up to
a factor of two, has a graph of its own.  A query walks those that can hold one of
its nearest vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.vectors import best_per_query, few_copies, matrix, usable_vectors
from roadwatch.workspace import saved

DEGREE = 32
# The graph is done when at most this part of its edges is new.
UNSETTLED = 0.001
# Rough lists come from bins of vectors on the same side of random planes.
BIN_ROWS = 256
DIVISIONS = 3
# Best vectors that a query keeps, and from which it moves on.
BEAM = 192
# Vectors of each graph that every query is compared with first, and how many of them it starts from.
ENTRIES = 256
STARTS = 4


def _halves(vectors: np.ndarray) -> pa.Array:
    """Rows of half-precision numbers as binary values; enough to rank neighbours by."""
    data = np.ascontiguousarray(vectors, np.float16)
    return pa.array([row.tobytes() for row in data], pa.binary())


def _rows(column: pa.Array) -> np.ndarray:
    flat = b"".join(column.to_pylist())
    return np.frombuffer(flat, np.float16).reshape(len(column), -1).astype(np.float32)


def _measured(vectors: DataFrame) -> DataFrame:
    """Adds the ``length`` of each vector and its ``range``: lengths in a range differ by less than a factor of two."""
    top = F.array_max(F.transform("v", F.abs))
    length = F.least(F.col("top") * F.sqrt(F.aggregate(F.transform("v", lambda x: x / F.col("top")), F.lit(0.0), lambda a, x: a + x * x)), F.lit(1e308))
    # Lengths of about 1 are common, so 1 lies in the middle of a range.
    return vectors.withColumn("top", top).withColumn("length", length).drop("top").withColumn("range", F.floor(F.log2("length") + 0.5).cast("int"))


def _packed(vectors: DataFrame, ranges: dict[int, tuple[float, int]], width: int) -> DataFrame:
    """Rows (``u``, ``x``, ``reach``, ``side0``, ...): unit vectors with the added component, and their bin in each division.

    ``ranges`` has the greatest length and the number of vectors of each range.
    That length is the ``reach``, which also tells the graphs apart.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(7).standard_normal((DIVISIONS, 24, width + 1))
        for batch in batches:
            own = [ranges[k] for k in batch.column("range").to_pylist()]
            reach = np.array([longest for longest, _ in own], np.float64)
            bins = np.array([(1 << (size // BIN_ROWS).bit_length()) - 1 for _, size in own], np.int64)
            values = np.zeros((batch.num_rows, width + 1))
            found = matrix(batch.column("v"))
            values[:, :found.shape[1]] = found / reach[:, None]
            values[:, -1] = np.sqrt(np.maximum(0, 1 - (values ** 2).sum(1)))
            sides = [((values @ p.T > 0) @ (1 << np.arange(24))).astype(np.int64) & bins for p in planes]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _halves(values), *map(pa.array, [reach, *sides])],
                                             ["u", "x", "reach", *(f"side{k}" for k in range(DIVISIONS))])

    return saved(vectors.select("id", "v", "range").mapInArrow(
        pack, "u long, x binary, reach double, " + ", ".join(f"side{k} long" for k in range(DIVISIONS))), "graph-vectors")


def _best(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest different neighbours ``v`` of each ``u``."""
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("s"), "v"))
    return edges.groupBy("u", "v").agg(F.max("s").alias("s")).withColumn("place", place).where(F.col("place") <= most).drop("place")


def _offered(groups: DataFrame) -> DataFrame:
    """Compare the members of each group (``members``: ``u``, ``x``, ``least``, ``fresh``) with each other.

    A pair is an edge for the members that do not have DEGREE better neighbours.
    Two members that are not fresh have met in this group before.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)]]
            for members in batch.column("members"):
                ids = members.values.field("u").to_numpy()
                x, least = _rows(members.values.field("x")), members.values.field("least").to_numpy()
                fresh = members.values.field("fresh").to_numpy(zero_copy_only=False)
                near = x @ x.T
                np.fill_diagonal(near, -np.inf)
                if len(ids) > DEGREE:
                    least = np.maximum(least, np.partition(near, -DEGREE, 1)[:, -DEGREE] - 1e-6)
                a, b = np.nonzero((near > least[:, None]) & (fresh[:, None] | fresh))
                parts.append([ids[a], ids[b], near[a, b]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["u", "v", "s"])

    return groups.select("members").mapInArrow(compare, "u long, v long, s float")


def _reversed(graph: DataFrame) -> DataFrame:
    """The vectors that each vector is a neighbour of; where these are many, the nearest DEGREE."""
    back = Window.partitionBy("v").orderBy(F.desc("s"), "u")
    return graph.withColumn("place", F.row_number().over(back)).where(F.col("place") <= DEGREE).select(
        F.col("v").alias("u"), F.col("u").alias("v"))


def neighbour_graph(packed: DataFrame) -> DataFrame:
    """Edges (``u``, ``v``) in both directions between every vector and about DEGREE near neighbours, by NN-descent."""
    rough = None
    for k in range(DIVISIONS):
        side = packed.select("u", "x", F.lit(-2.0).cast("float").alias("least"), F.lit(True).alias("fresh"), "reach", F.col(f"side{k}").alias("bin"))
        # A bin that holds too many is dealt out by hash; the rounds below join its parts up.
        parts = saved(side.groupBy("reach", "bin").agg(F.ceil(F.count("*") / (2 * BIN_ROWS)).alias("parts")), "graph-bins")
        groups = side.join(parts, ["reach", "bin"]).groupBy("reach", "bin", F.pmod(F.xxhash64("u", F.lit(k)), "parts").alias("part")).agg(
            F.collect_list(F.struct("u", "x", "least", "fresh")).alias("members"))
        edges = _offered(groups)
        rough = edges if rough is None else rough.unionByName(edges)
    graph = saved(_best(rough, DEGREE), "graph-0")
    met = None
    for number in count(1):
        around = graph.select("u", "v").unionByName(_reversed(graph)).withColumn("now", F.lit(True)).withColumn("fresh", F.lit(True))
        if met is not None:
            around = around.unionByName(met.select("u", "v", F.lit(False).alias("now"), F.lit(False).alias("fresh")))
        met = saved(around.groupBy("u", "v").agg(F.max("now").alias("now"), F.min("fresh").alias("fresh")).where("now").drop("now"), f"graph-met-{number}")
        edges, new = met.agg(F.count("*"), F.count_if("fresh")).first()
        if new <= UNSETTLED * edges:
            return met.select("u", "v")
        known = packed.select("u", "x").join(
            graph.groupBy("u").agg(F.when(F.count("*") >= DEGREE, F.min("s")).otherwise(F.lit(-2.0)).cast("float").alias("least")), "u")
        # Where nobody is new, all have met.
        hosts = met.withColumn("any", F.max("fresh").over(Window.partitionBy("u"))).where("any").select(F.col("u").alias("host"), "v", "fresh")
        groups = hosts.join(known.withColumnRenamed("u", "v"), "v").groupBy("host").agg(
            F.collect_list(F.struct(F.col("v").alias("u"), "x", "least", "fresh")).alias("members"))
        graph = saved(_best(graph.unionByName(_offered(groups)), DEGREE), f"graph-{number}")


def _starts(queries: DataFrame, packed: DataFrame, k: int) -> DataFrame:
    """Where the search of each query begins, as (``q``, ``reach``, ``v``, ``s``): the best of some vectors of each graph.

    A graph is left out if its longest vector could not be among the ``k`` best.
    """
    place = F.row_number().over(Window.partitionBy("reach").orderBy(F.xxhash64("u"), "u"))
    entries = packed.select("u", "x", "reach", place.alias("place")).where(F.col("place") <= ENTRIES).toArrow().combine_chunks()
    if not len(entries):
        return queries.select("q", F.lit(0.0).alias("reach"), F.col("q").alias("v"), F.lit(0.0).cast("float").alias("s")).limit(0)
    ids, reach = entries["u"].to_numpy(), entries["reach"].to_numpy()
    x = _rows(entries["x"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                q, near = batch.column("q").to_numpy(), _rows(batch.column("qx")) @ x.T
                # Half precision is off by less than 0.01.  One of the vectors may be the query itself.
                sure = (near - 0.01) * reach
                bound = np.partition(sure, -k - 1, 1)[:, -k - 1] if len(ids) > k else np.full(len(q), -np.inf)
                parts = []
                for far in np.unique(reach):
                    at, asks = np.flatnonzero(reach == far), np.flatnonzero(far >= bound)
                    best = at[np.argsort(-near[np.ix_(asks, at)], 1, kind="stable")[:, :STARTS]]
                    rows = np.repeat(asks, best.shape[1])
                    parts.append([q[rows], np.full(len(rows), far), ids[best.ravel()], near[rows, best.ravel()]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["q", "reach", "v", "s"])

    return queries.select("q", "qx").mapInArrow(start, "q long, reach double, v long, s float")


def _walk(queries: DataFrame, starts: DataFrame, graph: DataFrame, packed: DataFrame) -> DataFrame:
    """The BEAM nearest vectors that greedy search finds for each query, as (``q``, ``v``).

    ``queries`` are rows (``q``, ``qx``), ``starts`` rows (``q``, ``reach``, ``v``, ``s``).
    In each move the best vectors that a query has not been at yet hand it their
    neighbours; the search ends when it has been at all of the best.
    """
    around = graph.join(packed.select(F.col("u").alias("v"), "x"), "v").groupBy("u").agg(F.collect_list(F.struct("v", "x")).alias("near"))
    around = saved(around, "graph-lists")

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.float32)]]
            for q, reach, least, qx, near in zip(*(batch.column(c) for c in ("q", "reach", "least", "qx", "near"))):
                ids = near.values.field("v").to_numpy()
                s = _rows(near.values.field("x")) @ np.frombuffer(qx.as_py(), np.float16).astype(np.float32)
                better = s >= least.as_py()
                parts.append([np.full(better.sum(), q.as_py()), np.full(better.sum(), reach.as_py()), ids[better], s[better]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["q", "reach", "v", "s"])

    search = Window.partitionBy("q", "reach")
    place = F.row_number().over(search.orderBy(F.desc("s"), "v"))
    least = F.when(F.count("*").over(search) >= BEAM, F.min("s").over(search)).otherwise(F.lit(-2.0)).cast("float")
    state = saved(starts.groupBy("q", "reach", "v").agg(F.max("s").alias("s")).withColumn("been", F.lit(0)), "graph-walk-0")
    for number in count(1):
        if state.where("been = 0").isEmpty():
            break
        ahead = state.withColumn("least", least).where("been = 0").select("q", "reach", "least", F.col("v").alias("u")).join(queries.select("q", "qx"), "q")
        found = ahead.join(around, "u").select("q", "reach", "least", "qx", "near").mapInArrow(move, "q long, reach double, v long, s float")
        merged = state.withColumn("been", F.lit(1)).unionByName(found.withColumn("been", F.lit(0)))
        merged = merged.groupBy("q", "reach", "v").agg(F.max("s").alias("s"), F.max("been").alias("been"))
        state = saved(merged.withColumn("place", place).where(F.col("place") <= BEAM).drop("place"), f"graph-walk-{number}")
    overall = F.row_number().over(Window.partitionBy("q").orderBy(F.desc(F.col("s") * F.col("reach")), "v"))
    return state.withColumn("place", overall).where(F.col("place") <= BEAM).select("q", "v")


def nearest(rows: DataFrame, is_query, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query about the ``k`` nearest other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the inner product of the original vectors in double precision.
    ``is_query`` is a condition on the column ``id``.  Copies of a vector are one
    place in the graph, and each may appear in a result.  Zero vectors and those
    that ``usable_vectors`` leaves out take no part.
    """
    vectors = saved(usable_vectors(rows, key, vector, nonzero=True), "near-vectors")
    copies = saved(few_copies(vectors, k + 1), "near-copies")
    places = copies.where("copy = 1").select("id", "v")
    measured = _measured(places)
    found = measured.groupBy("range").agg(F.max("length"), F.count("*"), F.max(F.size("v"))).collect()
    ranges, width = {r[0]: (r[1], r[2]) for r in found}, max((r[3] for r in found), default=0)
    packed = _packed(measured, ranges, width)
    graph = neighbour_graph(packed)

    # A query's own place in the graph is where it starts, besides the best entries.
    asked = vectors.where(is_query).join(places.select(F.col("id").alias("start"), "v"), "v").select(F.col("id").alias("q"), "start", "v")
    asked = saved(asked, "near-queries")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, width + 1))
            found = matrix(batch.column("v"))
            found = found / np.abs(found).max(1, initial=1e-323, keepdims=True)
            values[:, :found.shape[1]] = found / np.linalg.norm(found, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("q"), batch.column("start"), _halves(values)], ["q", "start", "qx"])

    queries = saved(asked.mapInArrow(pack, "q long, start long, qx binary"), "near-packed-queries")
    own = queries.select("q", F.col("start").alias("u")).join(packed.select("u", "reach"), "u").select(
        "q", "reach", F.col("u").alias("v"), F.lit(-2.0).cast("float").alias("s"))
    starts = own.unionByName(_starts(queries, packed, k))
    reached = _walk(queries, starts, graph, packed).unionByName(queries.select("q", F.col("start").alias("v"))).distinct()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _same_width(matrix(batch.column("qv")), matrix(batch.column("v")))
            yield pa.RecordBatch.from_arrays([batch.column("q"), batch.column("u"), pa.array((values[0] * values[1]).sum(1))], ["query_id", "u", "score"])

    pairs = (reached.withColumnRenamed("v", "u").join(places.withColumnRenamed("id", "u"), "u")
             .join(asked.select("q", F.col("v").alias("qv")), "q").select("q", "u", "qv", "v"))
    scored = pairs.mapInArrow(score, "query_id long, u long, score double")
    members = copies.select(F.first("id").over(Window.partitionBy("v").orderBy("id")).alias("u"), F.col("id").alias("vec_id"))
    found = scored.join(members, "u").where("query_id <> vec_id").select("query_id", "vec_id", "score")
    return best_per_query(found, k)


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
