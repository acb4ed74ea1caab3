"""Collocations: phrases whose words occur together more often than apart.

A phrase can only be frequent if the phrases inside it are.  The search therefore
goes by length.  Texts become numbers of frequent words, and the frequent phrases
found so far are sent to all tasks as a double-array trie, in which every text
position moves to its next state at once, one word per step.  Where a phrase and the
one that starts a word later are both frequent, they make a candidate that is one
word longer: a new state, given by the last one and the next word.  Tasks count
the new states that they meet, and the counts are summed.

Vocabulary and tries grow with the corpus, so both are sent in parts of bounded
size, with one pass over the texts for each part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.simhash import word_blocks
from roadwatch.workspace import saved

LONGEST = 4
# Most words, and most phrases, that a task holds at a time.
MOST_WORDS = 1_000_000
MOST_PHRASES = 2_000_000
# Distinct words that a task counts before it passes them on.
MOST_COUNTED = 100_000
# Text positions that are moved through a trie at once.
STRETCH = 1 << 19
NO_WORD = -1
BREAK = b"."
_PLAIN = bytes(10 if b in b".,;:!?\x0a\x0b\x0c\x0d" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORDS = [f"w{k}" for k in range(LONGEST)]


def tokens(text: str | None) -> Iterator[bytes]:
    """The words of a text with A-Z in lower case, and BREAK wherever a punctuation mark or line end cuts it."""
    plain = (text or "").encode().translate(_PLAIN).replace(b"\n", b" . ")
    return chain.from_iterable(word_blocks(plain))


class PhraseTrie:
    """A double-array trie of phrases, given as rows of word numbers filled up with NO_WORD.

    The child of state ``s`` for word ``w`` is slot ``base[s] + w`` if its
    ``check`` is ``s``.  All words below ``words`` are children of the root, state 0.
    Every phrase must come with the phrases that it starts with.
    """

    def __init__(self, phrases: np.ndarray, words: int):
        self.words = words
        self.base, self.check = np.zeros(words + 1, np.int64), np.zeros(words + 1, np.int64)
        self.base[0], self.check[0] = 1, -1
        self.phrase = np.full(words + 1, -1)  # the row of each state's phrase
        lengths = (phrases != NO_WORD).sum(axis=1)
        for length in range(2, LONGEST + 1):
            rows = np.flatnonzero(lengths == length)
            parents = np.zeros(len(rows), np.int64)
            for k in range(length - 1):
                parents = self.base[parents] + phrases[rows, k]
            self._add(parents, phrases[rows, length - 1].astype(np.int64), rows)
        room = int(self.base.max()) + words + 1 - len(self.check)
        self.check = np.r_[self.check, np.full(max(room, 0), -1)].astype(np.int32)
        self.base, self.phrase = self.base.astype(np.int32), self.phrase.astype(np.int32)

    def _grow(self, size: int) -> None:
        more = size - len(self.check)
        if more > 0:
            more = max(more, len(self.check) // 2)
            self.base, self.check, self.phrase = (np.r_[x, np.full(more, fill)] for x, fill in ((self.base, 0), (self.check, -1), (self.phrase, -1)))

    def _add(self, parents: np.ndarray, children: np.ndarray, rows: np.ndarray) -> None:
        """Find a base for each parent so that all its children fall on free slots; most children first."""
        order = np.lexsort((children, parents))
        parents, children, rows = parents[order], children[order], rows[order]
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(parents)])
        first = self.words + 1
        for at in np.argsort(-sizes, kind="stable"):
            if sizes[at] == 1:
                break
            own = slice(starts[at], starts[at] + sizes[at])
            spread, start, tried = children[own] - children[starts[at]], first, 0
            while True:
                self._grow(start + 64 + int(spread[-1]) + 1)
                fits = (self.check[start + np.arange(64)[:, None] + spread] == -1).all(axis=1)
                if fits.any():
                    break
                start, tried = start + 64, tried + 1
            if tried > 8:  # the slots passed over are nearly full
                first = start
            self._fill(parents[own], children[own], rows[own], start + int(fits.argmax()) + spread)
        single = starts[sizes == 1]
        self._grow(self.words + 1 + int((self.check[self.words + 1:] != -1).sum()) + len(single))
        free = np.flatnonzero(self.check[self.words + 1:] == -1)[:len(single)] + self.words + 1
        self._fill(parents[single], children[single], rows[single], free)

    def _fill(self, parents: np.ndarray, children: np.ndarray, rows: np.ndarray, slots: np.ndarray) -> None:
        self.base[parents], self.check[slots], self.phrase[slots] = slots - children, parents, rows

    def walk(self, text: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """After each step the positions of ``text`` that are still on a phrase, and their states.

        No position starts among the last ``LONGEST`` words.
        """
        at = np.arange(len(text) - LONGEST, dtype=np.int32)
        states = np.zeros(len(at), np.int32)
        for step in range(steps):
            word = text[at + step]
            known = word != NO_WORD
            at, word, states = at[known], word[known], states[known]
            slots = self.base[states] + word
            on = self.check[slots] == states
            at, states = at[on], slots[on]
            yield at, states

    def spelled(self, states: np.ndarray, length: int) -> list[np.ndarray]:
        """The words that lead to states of phrases of ``length`` words, one array for each place."""
        words = []
        for _ in range(length):
            parents = self.check[states]
            words.append(states - self.base[parents])
            states = parents
        return words[::-1]


def _word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` (bytes) per ``lang``; the empty word stands for all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def passed_on() -> pa.RecordBatch:
            rows = []
            for lang, words in found.items():
                del words[BREAK]
                rows += [(lang, word, n) for word, n in words.items()] + [(lang, b"", words.total())]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else ((), (), ()), (pa.string(), pa.binary(), pa.int64()))], ["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                found[lang.as_py()].update(tokens(text.as_py()))
                if len(found[lang.as_py()]) > MOST_COUNTED:
                    yield passed_on()
        yield passed_on()

    return docs.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(docs: DataFrame, words: DataFrame, parts: int) -> DataFrame:
    """Each text as an array ``ids`` of word numbers that ends with NO_WORD, as other words and breaks do."""

    def number(known: dict[str, dict[bytes, int]], last: bool) -> Callable:
        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(0, batch.num_rows, 256):
                    part, found = batch.slice(row, 256), []
                    for lang, text, before in zip(*(column.to_pylist() for column in part.columns)):
                        ids = np.fromiter(chain(map(known.value.get(lang, {}).get, tokens(text), repeat(NO_WORD)), (NO_WORD,)), np.int32)
                        found.append(ids if before is None else np.maximum(ids, np.array(before, np.int32)))
                    ids = pa.array(found, pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([ids] if last else [part.column(0), part.column(1), ids], ["ids"] if last else ["lang", "text", "ids"])
        return encode

    rows = docs.withColumn("ids", F.lit(None).cast("array<int>"))
    for part in range(parts):
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        for lang, word, number_of in zip(*(column.to_pylist() for column in words.where(F.col("part") == part).select("lang", "word", "id").toArrow().columns)):
            known[lang][word] = number_of
        last = part == parts - 1
        sent = docs.sparkSession.sparkContext.broadcast(dict(known))
        rows = saved(rows.mapInArrow(number(sent, last), "ids array<int>" if last else "lang string, text string, ids array<int>"), "collocation-texts")
    return rows


def _tries(phrases: DataFrame, words: int) -> Iterator[tuple[PhraseTrie, int, int]]:
    """Tries of the phrases, dealt out by first word so that each has a bounded size, with their part and the number of parts."""
    parts = phrases.count() // MOST_PHRASES + 1
    for part in range(parts):
        own = phrases.where(F.col("w0") % parts == part).select(*_WORDS).toArrow()
        rows = np.stack([column.to_numpy() for column in own.columns], axis=1) if own.num_rows else np.zeros((0, LONGEST), np.int32)
        yield PhraseTrie(rows, words), part, parts


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The texts in pieces of bounded size, each followed by the next ``LONGEST`` words."""
    for batch in batches:
        text = np.r_[batch.column(0).flatten().to_numpy(), np.full(LONGEST, NO_WORD, np.int32)]
        for at in range(0, len(text) - LONGEST, STRETCH):
            yield text[at:at + STRETCH + LONGEST]


_PHRASES = ", ".join(f"{w} int" for w in _WORDS) + ", n long"


def _longer(texts: DataFrame, trie: PhraseTrie, part: int, parts: int, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` words that occur at least ``least`` times and start with a word of this part of the tries.

    Candidates are counted as one number each, made of their state and next word, and spelled out afterwards.
    """
    sent = texts.sparkSession.sparkContext.broadcast(trie)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = sent.value
        for text in _stretches(batches):
            *_, (at, states) = trie.walk(text, length - 1)
            word = text[at + length - 1]
            # A phrase that another trie or the next stretch knows of may be frequent.
            frequent = text % parts != part
            frequent[at], frequent[-LONGEST:] = True, True
            safe = (word != NO_WORD) & frequent[at + 1] & (text[at] % parts == part)
            codes, counts = np.unique(states[safe] * np.int64(trie.words) + word[safe], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(counts, pa.int64())], ["code", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = sent.value
        for batch in batches:
            states, last = np.divmod(batch.column(0).to_numpy(), trie.words)
            words = [*trie.spelled(states, length - 1), last, *[np.full(len(last), NO_WORD)] * (LONGEST - length)]
            yield pa.RecordBatch.from_arrays([*(pa.array(w, pa.int32()) for w in words), batch.column(1)], [*_WORDS, "n"])

    counted = texts.mapInArrow(extend, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).mapInArrow(spell, _PHRASES)


def frequent_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur at least ``least`` times: rows ``lang``, ``words`` (array) and ``n``.

    The second table has the number ``n`` of all word occurrences per ``lang``.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counted = saved(_word_counts(rows).where((F.col("n") >= least) | (F.length("word") == 0)), "collocation-words")
    known = counted.where(F.length("word") > 0)
    parts = known.count() // MOST_WORDS + 1
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).cast("int")
    place = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word")) - 1
    words = saved(known.withColumn("part", part).withColumn("id", place * parts + F.col("part")), "collocation-vocabulary")
    size = (words.agg(F.max("id")).first()[0] or 0) + 1
    texts = _numbered(rows, words, parts)

    frequent = texts.sparkSession.createDataFrame([], _PHRASES)
    for length in range(2, LONGEST + 1):
        found = [saved(_longer(texts, *trie, length, least), "collocation-phrases") for trie in _tries(frequent, size)]
        for longer in found:
            frequent = frequent.unionByName(longer)
    spelled = (frequent.select("n", F.posexplode(F.array(*_WORDS)).alias("place", "id"), F.array(*_WORDS).alias("phrase"))
               .join(words.select("id", "lang", F.col("word").cast("string").alias("word")), "id")
               .groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("n").alias("n"),
                                      F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("words")))
    single = words.select("lang", F.array(F.col("word").cast("string")).alias("words"), "n")
    return saved(single.unionByName(spelled.select("lang", "words", "n")), "collocation-spelled"), counted.where(F.length("word") == 0).select("lang", "n")


def _parts(words: Column, size: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    starts = lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.slice(words, at, length))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), starts))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words per language, with ``rank`` from 1.

    Phrases lie within pieces of text that punctuation marks and line ends cut, and
    occur at least ``least`` times (``a``).  A phrase is cut in two where that gives the
    lowest ``score``: 2,000,000 a / (l + r), rounded down, with the occurrences ``l`` and
    ``r`` of the two parts (the first such cut counts).  It is left out if a longer frequent phrase holds it and has
    at least 80% of its occurrences.  Ties go to the more frequent phrase, then to the
    one that comes first in byte order.  ``n`` counts all words of the language.
    Rows without a language belong to ``und``; null and empty texts have no words.
    """
    phrases, totals = frequent_phrases(docs, least, lang, text)
    size = F.size("words")
    longer = phrases.where(size >= 2).withColumnRenamed("n", "a")
    cuts = (longer.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("first", F.slice("words", 1, F.col("cut"))).withColumn("rest", F.slice("words", F.col("cut") + 1, size)))
    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(count))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    held = (longer.where(size >= 3).select("lang", F.col("a").alias("whole"), F.explode(_parts(F.col("words"), size)).alias("words"))
            .groupBy("lang", "words").agg(F.max("whole").alias("whole")))
    kept = (scored.join(held, ["lang", "words"], "left").where(F.col("whole").isNull() | (100 * F.col("whole") < 80 * F.col("a")))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
