"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, no accents, letters of other alphabets that
look Latin, and digits or signs that stand for letters (``1d10t``) all become
plain Latin letters; other letters stay.  The lexicon holds beginnings of words with log-odds
weights, learned from labelled documents; exception phrases take the weight of
a listed word back where its neighbour makes it harmless.  The weights found in
a text are summed, divided by the square root of its word count, and turned
into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that look like a Latin letter, and digits or signs written for one.
LOOKALIKES = {
    "a": "àáâãäåāăąаαɑ4@", "b": "вьЬβ8", "c": "çćčсϲ¢", "d": "ďđԁ", "e": "èéêëēėęěеєε3€", "f": "ƒ", "g": "ğģɡ",
    "h": "һн", "i": "ìíîïīįıіι1", "j": "ј", "k": "ķкκ", "l": "ĺļľłӏⅼ", "m": "м", "n": "ñńņňпη", "o": "òóôõöøōőоοσ0",
    "p": "рρ", "r": "ŕřг", "s": "śşšѕ5$", "t": "ţťтτ7", "u": "ùúûüūůűυ", "v": "ѵν", "w": "ŵԝω", "x": "хχ", "y": "ýÿуγ",
    "z": "źżžᴢ",
}
# Scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Japanese and Chinese): each sign counts as a word.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
PREFIX_LENGTHS = (4, 5, 6, 7)
# Least log-likelihood ratio at which a word counts as linked to the label (about one in 15,000 by chance).
LEAST_EVIDENCE = 16.0
# A phrase is harmless if at most this part of the documents that hold it are toxic.
HARMLESS_SHARE = 0.2
LEAST_PHRASE_ROWS = 5


class Folder(dict):
    """Table for ``str.translate``: plain Latin letters stay, lookalikes become them, other letters stay, all else is a space."""

    def __init__(self):
        super().__init__({ord(c): c for c in "abcdefghijklmnopqrstuvwxyz"})
        self.update({ord(c): plain for plain, signs in LOOKALIKES.items() for c in signs})
        self.update({ord("ß"): "ss", ord("æ"): "ae", ord("œ"): "oe", 0x200B: "", 0x200D: "", 0xAD: ""})

    def __missing__(self, code: int) -> str:
        """Full-width letters become plain ones, combining accents vanish, letters and vowel signs of other scripts stay."""
        if 0xFF41 <= code <= 0xFF5A:
            plain = chr(code - 0xFEE0)
        elif 0x300 <= code < 0x370:
            plain = ""
        elif unicodedata.category(chr(code))[0] not in "LM":
            plain = " "
        else:
            plain = f" {chr(code)} " if any(a <= code <= b for a, b in UNSPACED) else chr(code)
        if len(self) < 5000:
            self[code] = plain
        return plain


def folded(text: str, table: Folder) -> str:
    """The words of a text in plain letters, each with one space before it and one at the end."""
    return " " + " ".join(text.lower().translate(table).split()) + " "


@dataclass
class Lexicon:
    """Patterns over folded text with their weights, and the logistic curve over the normalised sum."""

    weights: dict[str, float]
    exceptions: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for pattern, weight in {**self.weights, **self.exceptions}.items():
            found.add_word(pattern, weight)
        if not len(found):
            return None
        found.make_automaton()
        return found


def density(text: str, automaton, table: Folder) -> float:
    """Sum of matched weights over the square root of the word count; 0 for a text without words."""
    words = folded(text, table)
    total = sum(weight for _, weight in automaton.iter(words)) if automaton else 0.0
    return total / math.sqrt(max(words.count(" ") - 1, 1))


def _count_rows(train: DataFrame, features) -> pd.DataFrame:
    """Documents and toxic documents per feature, counted within tasks before the shuffle."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = Folder()
        for frame in frames:
            rows, toxic = Counter(), Counter()
            for text, label in zip(frame["text"], frame["label"]):
                found = features(folded(text, table).split())
                rows.update(found)
                if label:
                    toxic.update(found)
            yield pd.DataFrame([(g, toxic[g], n) for g, n in rows.items()], columns=["gram", "toxic", "rows"])

    return train.mapInPandas(count, "gram string, toxic long, rows long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows"))


def _word_beginnings(words: list[str]) -> set[str]:
    """Whole words (with the space that ends them) and beginnings of longer ones."""
    distinct = set(words)
    return {f" {w} " for w in distinct} | {f" {w[:n]}" for w in distinct for n in PREFIX_LENGTHS if len(w) >= n}


def fit_lexicon(train: DataFrame) -> Lexicon:
    """Learn weights, exceptions and the score curve from rows (``text``, ``label``).

    ``train`` is a bounded sample.  Without rows of both labels the lexicon is
    empty and every score is the share of label 1, or 0.5 without any row.
    """
    n, n_toxic = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        share = (n_toxic + 0.5) / (n + 1)
        return Lexicon({}, {}, offset=math.log(share / (1 - share)))
    rest, base = n - n_toxic, n_toxic / n
    other = F.col("rows") - F.col("toxic")
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    listed = (_count_rows(train, _word_beginnings)
              .withColumn("weight", F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (rest + 1)))
              .withColumn("evidence", 2 * (term(F.col("toxic"), F.col("rows") * base) + term(other, F.col("rows") * (1 - base))))
              .where((F.col("weight") > 1) & (F.col("evidence") > LEAST_EVIDENCE)).toPandas())
    weights: dict[str, float] = {}
    for row in listed.sort_values(["evidence", "gram"], ascending=[False, True], kind="stable").itertuples():
        begins = [row.gram[:k] for k in range(2, len(row.gram))]
        if not any(b in weights for b in begins) and not any(w.startswith(row.gram) for w in weights):
            weights[row.gram] = float(row.weight)

    stems = tuple(weights)

    def phrases(words: list[str]) -> set[str]:
        marked = [f" {w} ".startswith(stems) for w in words]
        return {f" {words[k]} {words[k + 1]} " for k in range(len(words) - 1) if marked[k] != marked[k + 1]}

    harmless = (_count_rows(train, phrases)
                .where((F.col("rows") >= LEAST_PHRASE_ROWS) & (F.col("toxic") <= HARMLESS_SHARE * F.col("rows")))
                .toPandas() if weights else pd.DataFrame({"gram": []}))
    exceptions = {}
    for gram in harmless["gram"]:
        listed_word = next(f" {w} " for w in gram.split() if f" {w} ".startswith(stems))
        exceptions[gram] = -sum(weight for stem, weight in weights.items() if listed_word.startswith(stem))

    lexicon = Lexicon(weights, exceptions)
    found = score_column(train, lexicon, "text", ["label"], raw=True).toPandas()
    lexicon.slope, lexicon.offset = logistic_curve(found["score"].to_numpy(), found["label"].to_numpy())
    return lexicon


def logistic_curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, with softened labels so that both stay finite."""
    positive = label.sum()
    goal = np.where(label == 1, (positive + 1) / (positive + 2), 1 / (len(label) - positive + 2))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (goal - p))
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_column(docs: DataFrame, lexicon: Lexicon, text: str, keep: list[str], raw: bool = False) -> DataFrame:
    """The columns ``keep`` and ``score``: the probability of toxicity, or the weight density if ``raw``.

    Null and empty texts hold no words and get the score of a text without matches.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, table = lexicon.automaton(), Folder()
        for batch in batches:
            x = np.array([density(t.as_py() or "", automaton, table) for t in batch.column(len(keep))], np.float64)
            if not raw:
                x = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -40, 40)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(x)], [*keep, "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(score, f"{kinds}, score double")
