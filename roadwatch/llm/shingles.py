"""Word shingles of texts as sets of 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadwatch.llm.common import flat_utf8, row_chunks

CHUNK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(_ODD))


class Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, up to the size last asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, f % 2 ** 64, np.uint64)])
                                  for f in (_ODD, pow(_ODD, -1, 2 ** 64)))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at ASCII white space) and the text that each is in."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = POWERS(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * up)]
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, some megabytes at a time; a single longer word is taken whole."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + 4 * CHUNK, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(word_hashes(data[at:end], np.array([0, end - at]))[0])
        at = end
    return np.concatenate(parts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words, or null, has none.
    """
    data, offsets = flat_utf8(texts)
    for first, last in row_chunks(offsets, CHUNK):
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        if last == first + 1 and len(part) > 4 * CHUNK:
            words = _long_text_words(part)
            owner = np.zeros(len(words), np.int64)
        else:
            words, owner = word_hashes(part, bounds)
        ends = np.searchsorted(owner, np.arange(last - first), "right")
        if len(words) >= width:
            whole = words[:len(words) - width + 1].copy()
            for k in range(1, width):
                whole = mixed(whole) + words[k:len(words) - width + 1 + k]
            whole = mixed(whole)
        start = 0
        for end in ends:
            n = end - start
            if n >= width:
                yield np.unique(whole[start:end - width + 1])
            elif n:
                short = words[start:start + 1]
                for k in range(1, n):
                    short = mixed(short) + words[start + k]
                yield mixed(short + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
            start = end
