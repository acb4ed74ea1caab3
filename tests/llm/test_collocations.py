"""Collocations against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm import collocations


def plain(rows, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(100 * b >= 80 * a and len(long) > len(phrase) and phrase in zip(*(long[k:] for k in range(len(phrase))))
                   for long, b in frequent.items()):
                continue
            score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total, -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(2)
    common = ["New York City", "of the", "in spite of", "é ü", "ha ha ha ha", "Straße über"]
    rows: list[tuple[str | None, str | None]] = [("en", None), (None, ""), ("en", " \t\n"), ("fr", "..!?"), ("de", "one")]
    for _ in range(400):
        words = [rng.choice(common) if rng.random() < 0.5 else f"w{int(rng.expovariate(0.2))}" for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b", "\xa0"]) for w in words)))
    return rows


@pytest.mark.parametrize("most_words, most_phrases", [(1_000_000, 1_000_000), (20, 15)])
def test_phrases_equal_plain_counting(spark, monkeypatch, most_words, most_phrases):
    """Also with a vocabulary and tries in several parts."""
    monkeypatch.setattr(collocations, "MOST_WORDS", most_words)
    monkeypatch.setattr(collocations, "MOST_PHRASES", most_phrases)
    monkeypatch.setattr(collocations, "STRETCH", 500)
    rows = made_up_texts()
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), least=8, most=40)
    assert sorted(map(tuple, found.collect())) == plain(rows, 8, 40)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_finds_every_phrase_and_no_other():
    rng = np.random.default_rng(4)
    words = 50
    whole = {tuple(rng.integers(0, words, 4)) for _ in range(3000)}
    phrases = sorted({p[:k] for p in whole for k in (2, 3, 4)})
    rows = np.array([[*p, *[-1] * (4 - len(p))] for p in phrases], np.int32)
    trie = collocations.PhraseTrie(rows, words)
    text = np.r_[rng.integers(-1, words, 20_000), [-1] * 4].astype(np.int32)
    found = [set() for _ in range(4)]
    for k, (at, states) in enumerate(trie.walk(text, 4)):
        found[k] = {(int(p), *phrases[trie.phrase[s]]) if k else (int(p),) for p, s in zip(at, states)}
    known = set(phrases)
    assert found[0] == {(p,) for p in np.flatnonzero(text >= 0)}
    for k in (1, 2, 3):
        assert found[k] == {(p, *map(int, text[p:p + k + 1])) for p in range(len(text) - k) if tuple(text[p:p + k + 1]) in known}
