"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one node.  Similar but different sets are
found in three steps:

1. Blocking.  Two linked sets differ in at most D shingles, so if the hash range
   is cut into more than D segments, they agree on a whole segment.  Sets that
   share the content of a segment form a cluster of their own: texts that quote
   each other's passages are not chained up, which would tie ever more of a
   growing corpus together.  Only very large clusters are joined up with others
   like them, since copies of one text share many segments.
2. Parities.  The sets of a cluster are compared by short bit strings.  These show
   that two sets differ too much, as those do that only share a passage, and
   leave small clusters.
3. T-occurrence search within each block, by DivideSkip: a set can only link
   with sets that occur at least T times in the inverted lists of its shingles.
   The short lists are merged, the long ones only probed by binary search for
   the sets that the short ones leave over, and sets that reach the required
   overlap are linked.

Linked sets also have similar sizes, so a cluster is searched in ranges of sizes,
each together with the next one.  Blocks hold a bounded number of shingles: a
larger range is dealt out in slices, and every pair of slices is searched, so no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.common import quoted
from roadwatch.operators.components import connected_components
from roadwatch.llm.shingles import mixed, shingle_sets
from roadwatch.workspace import saved

BLOCK_SHINGLES = 2_000_000
# Sets with one signature in common that are compared as they are; larger clusters are joined up first.
MOST_ALIKE = 200
# Nodes whose signatures a task remembers to have sent; beyond it some are sent again.
MOST_REMEMBERED = 1_000_000
# Bits of the filter that picks texts before they are moved: more rows than fit well pass needlessly, but none is lost.
FILTER_BITS = 1 << 27


def node_of(hashes: np.ndarray) -> np.int64:
    """One number for a whole shingle set."""
    return mixed(mixed(hashes).sum(dtype=np.uint64)[None] + np.uint64(len(hashes))).view(np.int64)[0]


class Segments:
    """Cuts hash ranges so that linked sets share the content of at least one segment.

    Sizes are dealt into bands.  A set takes part in its own band and in those
    that larger partners may lie in; all sets of a band are cut alike.
    """

    def __init__(self, percent: int):
        self.percent, self.lows = percent, [1]
        while self.lows[-1] < 1 << 40:
            self.lows.append(max(self.lows[-1] + 1, self.lows[-1] * 10_000 // percent ** 2))

    def most_different(self, both_sizes: int) -> int:
        """Most shingles in one but not both of two linked sets with so many in total."""
        return both_sizes * (100 - self.percent) // (100 + self.percent)

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set; two linked, different sets have one in common."""
        n, out = len(hashes), []
        partner = n * 100 // self.percent
        sums = np.r_[np.uint64(0), np.cumsum(mixed(hashes + np.uint64(1)))]
        band = int(np.searchsorted(self.lows, n, "right")) - 1
        while self.lows[band] <= partner:
            largest = self.lows[band + 1] - 1
            differ = self.most_different(2 * largest)
            if differ:
                count = differ + 1 + max(2, differ // 16)
                bounds = np.searchsorted(hashes, _cuts(count))
                bounds = np.r_[0, bounds, n]
                full = np.flatnonzero(bounds[1:] > bounds[:-1])
                salt = np.uint64((band << 40) + 1) + full.astype(np.uint64)
                out.append(mixed(sums[bounds[full + 1]] - sums[bounds[full]] + mixed(salt)))
                # Segments that are empty on both sides prove nothing.  If they could be all that a pair
                # shares, each shingle is a signature of its own.
                if len(full) <= self.most_different(n + min(largest, partner)):
                    out.append(mixed(hashes + np.uint64(band << 40)))
            band += 1
        return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def _cuts(count: int) -> np.ndarray:
    """The inner borders of ``count`` equal segments of the range of 64-bit numbers."""
    return (np.arange(1, count, dtype=np.uint64) * np.uint64(2 ** 64 // count))


def parities(hashes: np.ndarray) -> bytes:
    """Whether each of at least twice as many buckets as hashes holds an odd number of them.

    Two sets differ in at least as many hashes as their parities differ in bits.
    Half as many buckets follow from joining the two halves by exclusive or.
    """
    buckets = max(64, 1 << (2 * len(hashes)).bit_length())
    counts = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _text_nodes(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Per row its key ``k``, set size ``n``, ``node``, ``parities``, ``bytes`` of text, and the hash ``g`` of key and text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), node_of(s), parities(s)) for s in shingle_sets(batch.column("text"), width)]
            sizes, nodes = (np.array([f[i] for f in found], np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.array(sizes), pa.array(nodes), batch.column("bytes"), batch.column("g"),
                                              pa.array([f[2] for f in found], pa.binary())], ["k", "n", "node", "bytes", "g", "parities"])

    rows = docs.select(quoted(key).alias("k"), quoted(text).alias("text"), F.octet_length(quoted(text)).cast("long").alias("bytes"),
                       F.xxhash64(quoted(key), quoted(text)).alias("g"))
    schema = T.StructType([T.StructField("k", docs.schema[key].dataType), *[T.StructField(c, T.LongType()) for c in ("n", "node", "bytes", "g")],
                           T.StructField("parities", T.BinaryType())])
    return rows.mapInArrow(scan, schema)


def _candidates(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """Clusters (``cluster``, ``node``) in which all links between different nodes lie; a node may be in several."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, sent = Segments(percent), set()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                signatures, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for hashes in shingle_sets(batch.column(0).slice(at, 1000), width):
                    node = node_of(hashes)
                    if node in sent or not len(hashes):
                        continue
                    if len(sent) >= MOST_REMEMBERED:
                        sent.clear()
                    sent.add(node)
                    signatures.append(segments.signatures(hashes))
                    nodes.append(np.full(len(signatures[-1]), node))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (signatures, nodes)], ["s", "node"])

    signed = docs.select(quoted(text)).mapInArrow(sign, "s long, node long")
    ordered, whole = Window.partitionBy("s").orderBy("node"), Window.partitionBy("s")
    # Most signatures have one node and go before anything else is done with them.
    shared = (signed.select("s", "node", F.lag("node").over(ordered).alias("before"), F.lead("node").over(ordered).alias("after"))
              .where("before <> node OR after <> node").select("s", "node").distinct())
    # Signatures with the same nodes make one cluster.
    found = shared.select("node", F.count("*").over(whole).alias("size"), F.min("node").over(whole).alias("least"),
                          F.bit_xor(F.xxhash64("node")).over(whole).alias("cluster"))
    small = F.col("size") <= MOST_ALIKE
    found = saved(found.select(F.when(small, F.col("cluster")).alias("cluster"), F.when(~small, F.col("least")).alias("least"), "node").distinct(),
                  "shingle-candidates")
    large = found.where("node <> least").select(F.col("node").alias("u"), F.col("least").alias("v"))
    return found.where("cluster IS NOT NULL").select("cluster", "node").unionByName(_clusters(large))


class Groups:
    """Groups of numbers from 0 on that links join up."""

    def __init__(self, total: int):
        self.of, self.members, self.links = np.arange(total), [[k] for k in range(total)], []

    def link(self, a: int, b: int) -> None:
        """Join two groups, and note the link unless they are one already."""
        if self.of[a] != self.of[b]:
            self.links.append((a, b))
            less, more = sorted((self.of[a], self.of[b]), key=lambda g: len(self.members[g]))
            self.of[self.members[less]] = more
            self.members[more] += self.members[less]


def like_pairs(bits: list[bytes], sizes: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join up all sets whose parities allow a link; ``side`` as in ``linked_pairs``."""
    shortest, across, groups = min(map(len, bits)), len(np.unique(side)) > 1, Groups(len(bits))
    rows = np.zeros((len(bits), shortest // 8), np.uint64)
    for k, own in enumerate(bits):
        rows[k] = np.bitwise_xor.reduce(np.frombuffer(own, np.uint64).reshape(-1, shortest // 8), axis=0)
    for q in range(1, len(bits)):
        differ = np.bitwise_count(rows[:q] ^ rows[q]).sum(axis=1, dtype=np.int64)
        like = (differ * (100 + percent) <= (sizes[:q] + sizes[q]) * (100 - percent)) & (groups.of[:q] != groups.of[q])
        for c in np.flatnonzero(like & (side[:q] != side[q]) if across else like):
            groups.link(q, int(c))
    return groups.links


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among sorted sets that join up all sets of each linked group.

    Pairs that earlier links already join are not tested again.  ``side`` tells
    which half of a block a set is from; if there are two, only pairs across
    them are searched.
    """
    total = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(total), sizes)
    _, lists, lengths = np.unique(np.concatenate(sets) if total else np.zeros(0), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(lists, kind="stable")]
    bounds = np.r_[0, np.cumsum(lengths)]
    start_of = np.r_[0, np.cumsum(sizes)]
    groups, across = Groups(total), len(np.unique(side)) > 1
    for q in range(total):
        own = lists[start_of[q]:start_of[q + 1]]
        own = own[lengths[own] > 1]
        least = -(-percent * sizes[q] // 100)
        if len(own) < max(least, 1):
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        n_long = min(int(least / (0.01 * np.log2(lengths[own[-1]]) + 1)), least - 1)
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        found, overlap = np.unique(np.concatenate([postings[bounds[i]:bounds[i + 1]] for i in short]), return_counts=True)
        open_ = (found < q) & (overlap >= least - n_long) & (groups.of[found] != groups.of[q]) & (side[found] != side[q] if across else True)
        found, overlap = found[open_], overlap[open_]
        needed = -(-percent * (sizes[q] + sizes[found]) // (100 + percent))
        for k, i in enumerate(long):
            possible = overlap + (len(long) - k) >= needed
            if not possible.all():
                found, needed, overlap = found[possible], needed[possible], overlap[possible]
            if not len(found):
                break
            posting = postings[bounds[i]:bounds[i + 1]]
            at = np.minimum(np.searchsorted(posting, found), len(posting) - 1)
            overlap = overlap + (posting[at] == found)
        for c in found[overlap >= needed]:
            groups.link(q, int(c))
    return groups.links


def _picked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose hash ``g`` is in ``wanted``, and perhaps a few more, found without moving any text."""
    bits = (wanted.withColumn("place", F.pmod("g", F.lit(FILTER_BITS))).groupBy(F.expr("CAST(place DIV 64 AS INT)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.mod(batch.column("g").to_numpy(), FILTER_BITS)
            yield batch.filter(pa.array((sent.value[place // 64] >> (place % 64)) & 1 == 1))

    return texts.mapInArrow(pick, texts.schema)


def size_ranges(percent: int) -> list[int]:
    """Where ranges of set sizes begin, so that linked sets are in the same range or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return lows


def _dealt(members: DataFrame, percent: int) -> DataFrame:
    """The blocks that each member of a cluster is searched in, by its ``weight``; other columns stay."""
    others = [c for c in members.columns if c not in ("n", "weight")]
    lows = F.array(*map(F.lit, size_ranges(percent)))
    members = (members.withColumn("range", F.size(F.filter(lows, lambda low: low <= F.col("n"))))
               .withColumn("larger", F.explode(F.array(F.lit(0), F.lit(1))))  # with its own range, and as the next one of the range below
               .withColumn("cluster", F.xxhash64("cluster", F.col("range") - F.col("larger"))))
    clusters = (members.groupBy("cluster").agg(F.sum("weight").alias("weight"), F.count("*").alias("members"), F.min("larger").alias("larger"))
                .where("members > 1 AND larger = 0"))
    sliced = saved(clusters.withColumn("slices", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")), "shingle-slices")
    total = sliced.where("slices = 1").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    bins = int(total // BLOCK_SHINGLES) * 2 + 1
    return (members.join(sliced.select("cluster", "slices"), "cluster")
            .withColumn("own", F.pmod(F.xxhash64("node"), "slices").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
            .withColumn("block", F.when(F.col("slices") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")))
            .select("block", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                    (F.col("slices") > 1).alias("large"), "own", *others))


def _clusters(ties: DataFrame) -> DataFrame:
    """Every ``node`` with a tie, and its ``cluster``."""
    roots = saved(connected_components(ties), "shingle-clusters")
    return roots.select(F.col("u").alias("node"), F.col("root").alias("cluster")).unionByName(
        roots.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())


def _like_ties(members: DataFrame, percent: int) -> DataFrame:
    """Ties (``u``, ``v``) within clusters between sets whose parities allow a link."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values("cluster"), []  # small clusters share a block
        cluster, nodes, sizes, side, bits = (rows[c].to_numpy() for c in ("cluster", "node", "size", "own", "parities"))
        borders = np.r_[0, np.flatnonzero(cluster[1:] != cluster[:-1]) + 1, len(rows)]
        for a, b in zip(borders[:-1], borders[1:]):
            links = np.array(like_pairs(list(bits[a:b]), sizes[a:b], side[a:b], percent), np.int64).reshape(-1, 2)
            found.append(nodes[a:b][links])
        links = np.concatenate(found)
        return pd.DataFrame({"u": links[:, 0], "v": links[:, 1]})

    # A comparison takes time even if the strings are short.
    weight = F.greatest(F.octet_length("parities") / 8, F.lit(100))
    dealt = _dealt(members.select("node", "cluster", "n", F.col("n").alias("size"), "parities", weight.alias("weight")), percent)
    return dealt.groupBy("large", "block", "a", "b").applyInPandas(compare, "u long, v long")


def _search_blocks(placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``u``, ``v``) within the blocks of ``_dealt``, given the ``text`` of each row."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), width))
        nodes = rows["node"].to_numpy()
        links = np.array(linked_pairs(sets, rows["own"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"u": nodes[links[:, 0]], "v": nodes[links[:, 1]]})

    return placed.groupBy("large", "block", "a", "b").applyInPandas(search, "u long, v long")


def _grouped(docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """The rows of ``_text_nodes`` with the ``root`` node of their group and its smallest key, ``component_id``."""
    rows = saved(_text_nodes(docs, key, text, width), "shingle-nodes")
    candidates = _candidates(docs, text, width, percent)
    # One row stands for all with its shingles.
    chosen = saved(rows.groupBy("node").agg(F.min(F.struct("g", "n", "bytes", "parities")).alias("row"))
                   .join(candidates.select("node"), "node", "left_semi").select("node", "row.*"), "shingle-chosen")
    alike = chosen.join(_clusters(_like_ties(chosen.join(candidates, "node"), percent)), "node")
    weight = F.greatest("n", F.col("bytes") / 8)  # long texts with few shingles take memory too
    blocks = saved(_dealt(alike.select("node", "cluster", "n", "g", weight.alias("weight")), percent).drop("cluster"), "shingle-blocks")
    texts = docs.select(quoted(text).alias("text"), F.xxhash64(quoted(key), quoted(text)).alias("g"))
    # The chosen texts grow with the corpus: a merge join takes the same way at every size.
    placed = _picked(texts, blocks).join(blocks.hint("merge"), "g").drop("g")
    links = connected_components(_search_blocks(placed, width, percent))

    named = rows.where("n > 0").groupBy("node").agg(F.min("k").alias("least")).join(
        links.withColumnRenamed("u", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = saved(named, "shingle-named")
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.drop("parities").join(saved(named.join(groups, "root").select("node", "root", "component_id"), "shingle-names"), "node", "left")


def similar_groups(docs: DataFrame, width: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``n_shingles`` and ``component_id``.

    Two rows link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; ``component_id`` is the
    smallest key that links lead to, the row's own included.  A text with fewer
    words is one shingle.  A null or blank text has no shingle and no link.  Rows
    with a null key take part; a group of nothing else has a null id.
    """
    return _grouped(docs, width, percent, key, text).select(
        F.col("k").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("k")).alias("component_id"))


def one_per_group(docs: DataFrame, width: int, percent: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows without those similar to another one, columns unchanged.

    Of each group of ``similar_groups`` the row with the smallest key stays
    (null keys first, ties by text hash).  Null and blank texts have no group
    and all stay.
    """
    rows = saved(_grouped(docs, width, percent, key, text).where("n > 0").select("root", "k", "g"), "shingle-groups")
    first = saved(rows.groupBy("root").agg(F.min(F.struct("k", "g")).alias("first"), F.count("*").alias("n")), "shingle-first")
    dropped = saved(rows.join(first.where("n > 1").select("root", F.col("first.g").alias("kept")), "root")
                    .where("g <> kept").select("g").distinct(), "shingle-dropped")
    whole = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.xxhash64(quoted(key), quoted(text)).alias("g"))
    kept = whole.join(dropped, "g", "left_anti")
    # Rows repeated with key and text cannot be told apart by either.
    repeated = saved(rows.groupBy("g").count().where("count > 1").join(dropped, "g", "left_anti").select("g"), "shingle-repeated")
    if not repeated.isEmpty():
        once = kept.join(repeated, "g").groupBy("g").agg(F.first("row").alias("row"))
        kept = kept.join(repeated, "g", "left_anti").select("row").unionByName(once.select("row"))
    return kept.select("row.*")
