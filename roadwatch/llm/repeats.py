"""Removal of byte strings that occur more than once in a corpus, by refining suffix buckets.

A suffix array would put equal strings next to each other.  Bucket-pointer
refinement builds one from coarse buckets: suffixes are sorted by their first
bytes, then a bucket is refined by the bucket identifiers that its suffixes have
at a later offset, and identifiers won that way serve the next step.  To judge
strings of ``length`` bytes the order need not be complete, which keeps it small:

* Identifiers are hashes.  That of 2n bytes is made of the identifiers of the n
  bytes here and of those n bytes later, up to 128 bytes.
* Only sampled suffixes take part: of all 64-byte strings in every window of
  ``length`` bytes the one with the smallest identifier.  Equal windows choose
  alike, so equal windows always meet in one bucket.
* Buckets (64 bytes) are sorted by the identifier of everything around the
  sample that such windows can cover.  A suffix alone in its bucket is done:
  nothing around it repeats.  Two with equal surroundings are done too: all of
  it repeats.  The rest, at the borders of repeated passages, compare all their
  windows within the bucket.

Texts are told apart by their hash, so null and repeated keys do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.common import flat_utf8, quoted, row_chunks
from roadwatch.llm.shingles import mixed
from roadwatch.workspace import saved

FIRST = 64
BLOCK = 128
CHUNK = 1 << 20
PIECE = 4 << 20
# Border suffixes of one bucket that a task compares by itself; larger buckets are compared by a grouped count.
BUCKET_ROWS = 50_000
SETTLED, WITNESS, OPEN = 0, 1, 2


def identifiers(data: np.ndarray) -> dict[int, np.ndarray]:
    """Identifiers of the 8, 16, ... 128 bytes from each place on."""
    size = 8
    found = {size: np.lib.stride_tricks.sliding_window_view(data, size).copy().view(np.uint64).ravel()}
    while size < BLOCK:
        here, later = found[size][:-size], found[size][size:]
        size *= 2
        found[size] = mixed(mixed(here) + later)
    return found


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """The picked value (``np.minimum`` or ``np.maximum``) of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x, size = pick(x[:-size], x[size:]), size * 2
    return pick(x[:len(x) - width + size], x[width - size:]) if width > size else x


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Places of the sampled suffixes, the bytes around them that count before and after, and two identifiers.

    The identifiers are those of the first 64 bytes and of the surroundings.
    """
    reach = length - FIRST
    if len(data) < length:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)
    known = identifiers(data)
    order = (known[FIRST] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = _slide(order, reach + 1, np.minimum)
    for end in offsets[1:-1]:
        least[max(end - length + 1, 0):end] = 0  # windows that would cross into the next text
    chosen = _slide(np.pad(least, reach), reach + 1, np.maximum)
    places = np.flatnonzero(order == chosen[:len(order)])
    text = np.searchsorted(offsets, places, "right") - 1
    before = np.minimum(places - offsets[text], reach)
    after = np.minimum(offsets[text + 1] - places, length)
    start, size = places - before, before + after
    around = mixed(size.astype(np.uint64) * np.uint64(1024) + before.astype(np.uint64))
    for k in range(-(-(length + reach) // BLOCK)):
        around = mixed(around + known[BLOCK][start + np.minimum(k * BLOCK, size - BLOCK)])
    return places, before, after, known[FIRST][places], around


def text_suffixes(texts: pa.Array, hashes: pa.Array, length: int) -> list[np.ndarray]:
    """The sampled suffixes of a column of texts: ``before``, ``after``, ``bucket``, ``around``, text hash and place."""
    data, offsets = flat_utf8(texts)
    hashes, parts = np.array(hashes), [[np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2]
    for first, last in row_chunks(offsets, CHUNK):
        bounds = offsets[first:last + 1] - offsets[first]
        chunk, size, alone = data[offsets[first]:offsets[last]], int(bounds[-1]), last == first + 1
        # A very long text goes on in pieces that overlap by more than the surroundings of a suffix.
        for at in range(0, size, PIECE) if alone else [0]:
            low, high = (max(at - 2 * length, 0), min(at + PIECE + 2 * length, size)) if alone else (0, size)
            places, *rest = sampled_suffixes(chunk[low:high], np.clip(bounds, low, high) - low, length)
            places = places + low
            mine = (places >= at) & (places < at + PIECE) if alone else slice(None)
            owner = np.searchsorted(bounds, places, "right") - 1
            parts.append([x[mine] for x in (*rest, hashes[first:last][owner], places - bounds[owner])])
    return [np.concatenate(x) for x in zip(*parts)]


def _suffixes(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Sampled suffixes of all texts: ``bucket``, ``around``, text hash ``h``, ``place``, ``before``, ``after``, ``state``.

    Equal surroundings within a batch settle all but one of their suffixes, so
    a passage that many texts share sends a few rows per task.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, after, bucket, around, h, place = text_suffixes(batch.column(0), batch.column(1), length)
            state = np.full(len(h), OPEN, np.int8)
            _, at, which, rows = np.unique(around ^ mixed(bucket), return_index=True, return_inverse=True, return_counts=True)
            state[rows[which] > 1] = SETTLED
            state[at[rows > 1]] = WITNESS
            # Settled rows need no company; any bucket will do for them.
            bucket = np.where(state == SETTLED, mixed(around + place.astype(np.uint64)), bucket)
            arrays = [bucket.view(np.int64), around.view(np.int64), h, place, before.astype(np.int16), after.astype(np.int16), state]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["bucket", "around", "h", "place", "before", "after", "state"])

    return docs.select(quoted(text).alias("text"), F.xxhash64(quoted(text)).alias("h")).mapInArrow(
        sample, "bucket long, around long, h long, place long, before short, after short, state byte")


def _judged(suffixes: DataFrame) -> DataFrame:
    """Sort the buckets and drop suffixes that share nothing; the others get their new state.

    Neighbours in the order decide: a row needs only the one before and the one
    after it, so buckets of any size stream through.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, waiting = [0, 0, SETTLED], []
        for batch in chain(batches, [None]):
            if batch is None and not waiting:
                return
            rows = pa.Table.from_batches([*waiting, *([] if batch is None else [batch])])
            done = len(rows) if batch is None else max(len(rows) - 1, 0)  # the last row waits for its neighbour
            bucket, around, state = (np.r_[old, np.array(rows.column(c))] for old, c in zip(previous, ("bucket", "around", "state")))
            same = (bucket[1:] == bucket[:-1]) & (state[1:] != SETTLED) & (state[:-1] != SETTLED)
            equal = same & (around[1:] == around[:-1])
            company, state = same | np.r_[same[1:], False], state[1:]
            repeated = equal | np.r_[equal[1:], False] | (state == WITNESS)
            # Of equal suffixes the first stays as a witness if others share the bucket.
            new = np.where(repeated, np.where(company & ~equal, WITNESS, SETTLED), np.where(state == SETTLED, SETTLED, OPEN))
            keep = np.flatnonzero((company | repeated | (state == SETTLED))[:done])
            found = rows.select(["h", "place", "before", "after", "bucket"]).take(keep)
            yield from found.append_column("state", pa.array(new[keep].astype(np.int8))).to_batches()
            if done:
                previous = [bucket[done], around[done], rows.column("state")[done - 1].as_py()]
            waiting = rows.slice(done).combine_chunks().to_batches()

    return (suffixes.repartition("bucket").sortWithinPartitions("bucket", "around")
            .mapInArrow(judge, "h long, place long, before short, after short, bucket long, state byte"))


def _surroundings(docs: DataFrame, text: str, suffixes: DataFrame) -> DataFrame:
    """Add to undecided suffixes the bytes around them (``bytes``), read from one text per hash."""
    wanted = suffixes.where(F.col("state") != SETTLED).groupBy("h").agg(
        F.collect_list(F.struct("bucket", "place", "before", "after", "state")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            for h, text, found in zip(*(batch.column(k) for k in range(3))):
                if h == seen:
                    continue
                seen, data = h, text.as_py().encode()
                rows = pa.StructArray.from_arrays(found.values.flatten(), fields=list(found.values.type))
                place, before, after = (rows.field(k).to_numpy() for k in (1, 2, 3))
                around = [data[p - b:p + a] for p, b, a in zip(place.tolist(), before.tolist(), after.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [rows.field(0), pa.array([h.as_py()] * len(rows), pa.int64()), rows.field(1), rows.field(2), rows.field(4), pa.array(around, pa.binary())],
                    ["bucket", "h", "place", "before", "state", "bytes"])

    return (docs.select(F.xxhash64(quoted(text)).alias("h"), quoted(text).alias("text")).join(wanted, "h")
            .mapInArrow(cut, "bucket long, h long, place long, before short, state byte, bytes binary"))


def _compared(rows: DataFrame, length: int) -> DataFrame:
    """Spans (``h``, ``start``, ``end``) of the windows that undecided suffixes share with others of their bucket.

    Windows are equal if they lie alike around suffixes of one bucket.  Each
    task reads whole buckets one after the other, some thousand rows at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in chain(batches, [None]):
            waiting += [] if batch is None else [batch]
            if not waiting or batch is not None and sum(map(len, waiting)) < CHUNK // length:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            bucket = np.array(table.column("bucket"))
            end = len(table) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            waiting = table.slice(end).combine_chunks().to_batches()
            if end:
                yield _shared_windows(table.slice(0, end), length)

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "h long, start long, end long")


def _shared_windows(table: pa.Table, length: int) -> pa.RecordBatch:
    data, offsets = flat_utf8(table.column("bytes"))
    bucket, h, place, before, state = (np.array(table.column(c)) for c in ("bucket", "h", "place", "before", "state"))
    block = identifiers(data)[BLOCK]
    windows = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(len(windows)), np.maximum(windows, 0))
    skipped = np.r_[0, np.cumsum(np.maximum(windows, 0))]
    start = np.arange(len(row)) - skipped[row]  # of the window within its row's bytes
    at = offsets[row] + start
    lies = (start - before[row]).astype(np.int64).view(np.uint64)
    name = mixed(mixed(mixed(block[at]) + block[at + length - BLOCK]) + bucket.view(np.uint64)[row] + lies)
    order = np.argsort(name, kind="stable")
    equal = name[order[1:]] == name[order[:-1]]
    shared = np.zeros(len(name), bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True
    shared &= state[row] == OPEN
    joined = shared[1:] & shared[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(shared & ~np.r_[False, joined])
    last = np.flatnonzero(shared & ~np.r_[joined, False])
    origin = (place - before)[row[first]]
    return pa.RecordBatch.from_arrays(
        [pa.array(h[row[first]]), pa.array(origin + start[first]), pa.array(origin + start[last] + length)], ["h", "start", "end"])


def _counted(rows: DataFrame, length: int) -> DataFrame:
    """The same spans for the largest buckets, whose windows are counted by a grouped aggregate."""
    windows = rows.where(F.length("bytes") >= length).select(
        "bucket", "h", "state", (F.col("place") - F.col("before")).alias("origin"), "before", "bytes",
        F.explode(F.expr(f"sequence(0, length(bytes) - {length})")).alias("start"))
    named = windows.select("bucket", "h", "state", (F.col("origin") + F.col("start")).alias("start"), (F.col("start") - F.col("before")).alias("lies"),
                           F.xxhash64(F.expr(f"substring(bytes, start + 1, {length})")).alias("name"))
    shared = named.groupBy("bucket", "lies", "name").count().where("count > 1").drop("count")
    return named.where(F.col("state") == OPEN).join(shared, ["bucket", "lies", "name"]).select(
        "h", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Per text hash ``h`` (xxhash64) the list ``spans`` of (``start``, ``end``) byte ranges that repeat.

    A byte repeats if a string of ``length`` bytes (128 to 384) that covers it
    starts anywhere else too, in the same text or another.  Spans may overlap.
    Null, empty and short texts have none and are missing, like texts
    without repeats.
    """
    suffixes = saved(_judged(_suffixes(docs, text, length)), "suffix-buckets")
    settled = suffixes.where((F.col("state") != OPEN) & (F.col("before") + F.col("after") >= length)).select(
        "h", (F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end"))
    large = saved(suffixes.where(F.col("state") != SETTLED).groupBy("bucket").count()
                  .where(F.col("count") > BUCKET_ROWS).select("bucket"), "suffix-large-buckets")
    around = saved(_surroundings(docs, text, suffixes), "suffix-surroundings")
    spans = (settled.unionByName(_compared(around.join(large, "bucket", "left_anti"), length))
             .unionByName(_counted(around.join(large, "bucket"), length)))
    return saved(spans.groupBy("h").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "suffix-spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined up, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def kept_bytes(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    borders = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))


def _with_spans(docs: DataFrame, text: str, columns: list, length: int) -> DataFrame:
    """``columns`` of every row, its text as ``text`` and its ``spans`` (null if none)."""
    found = repeated_spans(docs, length, text)
    return docs.select(*columns, quoted(text).alias("text"), F.xxhash64(quoted(text)).alias("h")).join(found, "h", "left").drop("h")


def removal_digests(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` once repeated bytes are gone."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data, cut = (text.as_py() or "").encode(), merged(spans.as_py())
                rows.append((len(data), sum(b - a for a, b in cut), len(cut), hashlib.sha256(kept_bytes(data, cut)).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                ["k", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return (_with_spans(docs, text, [F.col(key).alias("k")], length)
            .mapInArrow(digest, f"k {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
            .withColumnRenamed("k", key))


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """The rows with repeated bytes cut out of their texts; other columns stay as they are.

    A character that a cut splits is dropped.  A null text stays null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t.as_py() is None else kept_bytes(t.as_py().encode(), merged(s.as_py())).decode("utf-8", "ignore")
                     for t, s in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    others = [quoted(c) for c in docs.columns if c != text]
    rest = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    whole = _with_spans(docs, text, [rest.alias("row")], length)
    found = whole.mapInArrow(cut, T.StructType([whole.schema["row"], T.StructField("text", T.StringType())]))
    return found.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
