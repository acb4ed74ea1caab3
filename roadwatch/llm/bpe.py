"""Byte-level BPE encoding and decoding with a trie over the distinct words of a batch.

A merge list fixes one encoding per word, and it has a useful property: the
encoding of a prefix is known from its *last token* alone, since dropping that
token leaves a shorter prefix whose encoding is known too.  A token ``t`` ends
a prefix exactly if ``t`` and the last token of the rest stay apart when they
are encoded together.  Distinct words therefore form a trie that is walked depth
first, carrying the last token of each prefix; a prefix that many words share
is worked out once.

Texts are whole; a null text counts as empty.  The vocabulary file is the JSON
format of the ``tokenizers`` library with a byte-level BPE model.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of words, and token pairs, kept between batches; a full store is emptied, which costs time but no result.
MAX_STORED = 50_000_000
# The same for encoders that outlive a task: corpora have more distinct words than the smaller store holds.
MAX_KEPT = 150_000_000
# About what a word takes besides its own letters.
WORD_COST = 300
MAX_PAIRS = 300_000
# Characters whose words are encoded together.
CHUNK = 2_000_000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in plain}
    table.update({chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))})
    return table


class TrieEncoder:
    """Encodes words by last-token states that are kept in a trie."""

    def __init__(self, spec: dict, most: int = MAX_STORED):
        self.most = most
        letters = byte_alphabet()
        raw = lambda piece: bytes(letters[c] for c in piece)
        model = spec["model"]
        self.token_of = {raw(piece): i for piece, i in model["vocab"].items()}
        self.bytes_of = {i: piece for piece, i in self.token_of.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        # Of each token: the rank of the merge that makes it (-1 for single bytes) and its two parts.
        self.made = {i: (-1, i, i) for i in self.bytes_of}
        for k, (a, b) in enumerate(pairs):
            parts = self.token_of[raw(a)], self.token_of[raw(b)]
            self.rank[parts] = k
            self.made[self.token_of[raw(a) + raw(b)]] = (k, *parts)
        self.text_of = {i: str(i) for i in self.bytes_of}
        self.longest = max(map(len, self.token_of))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_bytes = {i: text.encode() for text, i in self.special.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(WORD_PATTERN).findall
        self.apart: dict[int, bool] = {}  # left * 2**32 + right -> stay_apart
        self.reset()

    def reset(self) -> None:
        """Forget all words but the special tokens, which are encoded as such."""
        self.ids = {text: str(i) for text, i in self.special.items()}
        self.decoded = {text: text.encode() for text in self.special}
        self.stored = 0

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens across their border.

        Follows the pieces that touch the border back in time.  A piece lives
        until the merge that absorbs it; a rule for the two touching pieces
        would have been applied if it comes earlier than both ends.  Equal
        rules apply from left to right, hence the one-sided tie.
        """
        x, y, end_x, end_y = left, right, NEVER, NEVER
        while True:
            rank = self.rank.get((x, y), NEVER)
            if rank < end_x and rank <= end_y:
                return False
            (born_x, _, tail), (born_y, head, _) = self.made[x], self.made[y]
            if born_x < 0 and born_y < 0:
                return True
            if born_x > born_y:
                x, end_x = tail, born_x
            else:
                y, end_y = head, born_y

    def last_start(self, data: bytes, end: int, last: list[int], starts: list[int]) -> int:
        """Where the last token of ``data[:end]`` begins.

        ``last[k]`` and ``starts[k]`` are the last token of ``data[:k]`` and its
        start.  Only one start is valid; most often it lies after the start of
        the previous token.
        """
        token_of, apart, grown = self.token_of, self.apart, starts[end - 1]
        for start in chain(range(grown, end), range(max(0, end - self.longest), grown)):
            token = token_of.get(data[start:end])
            if token is None:
                continue
            if start == 0:
                return start
            pair = last[start] << 32 | token
            valid = apart.get(pair)
            if valid is None:
                if len(apart) > MAX_PAIRS:
                    apart.clear()
                valid = apart[pair] = self.stay_apart(last[start], token)
            if valid:
                return start
        raise ValueError("the vocabulary lacks a single byte")

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words by a depth-first walk over the trie that they make.

        Sorted words follow each other as the walk visits them, so the trie
        needs no nodes of its own: the states of the path from the root to the
        current word are kept, and the next word goes on from where it parts.
        """
        last, starts, path = [-1], [0], b""
        text_of, bytes_of, token_of, apart = self.text_of, self.bytes_of, self.token_of, self.apart
        for data, word in sorted((word.encode(), word) for word in words):
            shared, most = 0, min(len(path), len(data))
            while shared < most and path[shared] == data[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(data) + 1):
                # Most often the last token just grows by a byte.
                start = starts[-1]
                token = token_of.get(data[start:end])
                if token is None or start and not apart.get(last[start] << 32 | token):
                    start = self.last_start(data, end, last, starts)
                    token = token_of[data[start:end]]
                starts.append(start)
                last.append(token)
            path, end, ids = data, len(data), []
            while end:
                ids.append(last[end])
                end = starts[end]
            ids.reverse()
            self.ids[word] = ",".join([text_of[i] for i in ids])
            self.decoded[word] = b"".join([bytes_of[i] for i in ids])
            self.stored += WORD_COST + 2 * len(data) + len(self.ids[word])

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Per text its decimal ids joined by commas, and the bytes that they decode to."""
        split = [self.splitter.split(t) if self.splitter and any(s in t for s in self.special) else [t] for t in texts]
        words = [[self.words(piece) if piece not in self.special else [piece] for piece in pieces] for pieces in split]
        distinct = set().union(*(w for pieces in words for w in pieces))
        if self.stored > self.most:
            self.reset()
        self.learn(distinct.difference(self.ids))
        for pieces in words:
            flat = pieces[0] if len(pieces) == 1 else [w for piece in pieces for w in piece]
            yield ",".join(map(self.ids.__getitem__, flat)), b"".join(map(self.decoded.__getitem__, flat))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken UTF-8 gives replacement marks."""
        return b"".join(self.special_bytes.get(i) or self.bytes_of[i] for i in ids).decode("utf-8", "replace")


def load_encoder(path: str, most: int = MAX_STORED) -> TrieEncoder:
    with open(path, encoding="utf-8") as file:
        return TrieEncoder(json.load(file), most)


@cache
def kept_encoder(path: str) -> TrieEncoder:
    """An encoder that a worker process keeps, with the words it has learned, for its next tasks."""
    return load_encoder(path, MAX_KEPT)


def shipped_encoder(df: DataFrame, vocabulary: str, load=load_encoder):
    """Send the vocabulary file to every executor; returns what loads it there.

    By default its memory is free again after each task, for the steps around it.
    """
    df.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    return lambda: load(SparkFiles.get(name))


def encoded_texts(encoder: TrieEncoder, column: pa.Array) -> Iterator[tuple[str, bytes]]:
    """``encoder.encode`` over a column, a bounded number of characters at a time; null is empty."""
    waiting, size = [], 0
    for value in column:
        text = value.as_py() or ""
        waiting.append(text)
        size += len(text)
        if size >= CHUNK:
            yield from encoder.encode(waiting)
            waiting, size = [], 0
    yield from encoder.encode(waiting)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its key and token ids (array of int); a null or empty text has no tokens."""
    load = shipped_encoder(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [np.array(i.split(",") if i else [], np.int32) for i, _ in encoded_texts(encoder, part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row its key and the text of its token ids; a null id list gives empty text."""
    load = shipped_encoder(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        for batch in batches:
            texts = [encoder.decode(x or []) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(decode, f"`{key}` {kind}, text string")


def token_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the token count and SHA-256 digests of its ids and of the text decoded from them.

    The ids are digested as decimals joined by commas, without ever building
    lists of numbers: each distinct word keeps its ids as text and the bytes
    that its ids decode to.
    """
    load = shipped_encoder(docs, vocabulary, kept_encoder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for ids, data in encoded_texts(encoder, batch.column(1)):
                counts.append(ids.count(",") + 1 if ids else 0)
                of_ids.append(hashlib.sha256(ids.encode()).hexdigest())
                of_text.append(hashlib.sha256(data.decode("utf-8", "replace").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
