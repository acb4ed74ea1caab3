"""SimHash groups against a comparison of all pairs, on small made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from roadwatch.llm import simhash
from tests.llm.test_texts import edited_copies


def plain_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[k:k + width] for k in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """The smallest key that links lead to, by comparing all pairs."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TEXT_BLOCK", 50)
    rows = edited_copies(5)[:160]
    long = "long text " * 20_000 + "end"
    rows += [(1000, long), (1001, long.upper()), (1002, "É é İ"), (1003, "\x1c \x85word"), (1000, long)]
    want = {k: plain_fingerprint(t, 3) for k, t in rows}
    roots = plain_groups(want, 2)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((k, f"{want[k]:016x}", roots[k]) for k, _ in rows)


def test_crowded_blocks_lose_no_pair(spark):
    """More fingerprints than may share a block, a few bits apart."""
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = {base} | {base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in (
        (rng.randrange(22), rng.randrange(22), rng.randrange(64)) for _ in range(600))}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long"), 2)
    want = {(signed[a], signed[b]) for a in prints for b in prints if signed[a] > signed[b] and (a ^ b).bit_count() <= 2}
    assert {(r.u, r.v) for r in pairs.collect()} == want


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty, 3, 2).collect() == []
    odd = spark.createDataFrame([(1, None, 2), (None, "", 3), (None, "one", 4)], "`a.b` int, `my text` string, k int")
    found = simhash.near_duplicates(odd, 3, 2, key="a.b", text="my text").collect()
    assert sorted((r["a.b"] or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1)]
