"""Document quality by a generalised additive model with pairwise interactions.

Each text gives a few surface measures.  Boosting goes round the measures in
turn and fits a shallow tree to one at a time; the trees of a measure add up to
a lookup table over its bins.  The pairs that explain most of what is left get
tables over two measures.  A score is then a sum of table entries, looked up
for whole batches at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MEASURES = ("log_words", "word_length", "upper_share", "digit_share", "sign_share", "bar_share", "mark_share",
            "distinct_share", "top_word_share", "repeat_share", "line_words", "repeated_lines", "sentence_words",
            "wide_share")
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAST_ROWS, RIDGE = 200, 60, 0.1, 10, 1.0


def measures(text: str) -> list[float]:
    """The values of MEASURES for one text; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), max(len(text), 1)
    letters = "".join(words)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    upper = sum(map(str.isupper, words))
    digits = len(re.findall(r"\d", letters))
    signs = len(re.findall(r"[#$%&*@^~<>{}\[\]\\=+_/]", letters))
    return [np.log1p(n), len(letters) / n, upper / n, digits / size, signs / size, letters.count("|") / n,
            letters.count("!") / n, len(counts) / n, counts.most_common(1)[0][1] / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
            np.log1p(n / (1 + letters.count(".") + letters.count("?"))), len(letters.encode()) / len(letters) - 1]


@dataclass
class AdditiveModel:
    """Bin edges per measure, one table per measure and one per chosen pair."""

    offset: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of measures."""
        total = np.full(len(values), self.offset)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], values[:, k], "right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.pair_edges[i], values[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], values[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins into two."""
    left, mass, count = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1], np.cumsum(rows)[:-1]
    g, h, n = gradient.sum(), weight.sum(), rows.sum()
    gain = left ** 2 / (mass + RIDGE) + (g - left) ** 2 / (h - mass + RIDGE) - g ** 2 / (h + RIDGE)
    gain = np.where((count >= LEAST_ROWS) & (n - count >= LEAST_ROWS), gain, 0)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree of the given depth over ordered bins."""
    gain, at = _best_cut(gradient, weight, rows) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + RIDGE))
    return np.concatenate([_tree(gradient[part], weight[part], rows[part], depth - 1)
                           for part in (slice(None, at), slice(at, None))])


def fit(values: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Boost the tables on the measures and 0/1 labels of a bounded training sample.

    Without rows of both labels the model gives their smoothed share everywhere.
    """
    share = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(offset=float(np.log(share / (1 - share))))
    if not 0 < label.sum() < len(label):
        return model
    width = values.shape[1]
    model.edges = [_edges(values[:, k], BINS) for k in range(width)]
    model.pair_edges = [_edges(values[:, k], PAIR_BINS) for k in range(width)]
    bins = [np.searchsorted(model.edges[k], values[:, k], "right") for k in range(width)]
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(s) for s in sizes]
    total = np.full(len(label), model.offset)
    for _ in range(ROUNDS):
        for k in range(width):
            p = 1 / (1 + np.exp(-total))
            step = RATE * _tree(np.bincount(bins[k], label - p, sizes[k]), np.bincount(bins[k], p * (1 - p), sizes[k]),
                                np.bincount(bins[k], minlength=sizes[k]), 2)
            model.tables[k] += step
            total += step[bins[k]]

    coarse = [np.searchsorted(model.pair_edges[k], values[:, k], "right") for k in range(width)]
    wide = [len(e) + 1 for e in model.pair_edges]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell, p = coarse[i] * wide[j] + coarse[j], 1 / (1 + np.exp(-total))
        return cell, np.bincount(cell, label - p, wide[i] * wide[j]), np.bincount(cell, p * (1 - p), wide[i] * wide[j])

    gains = []
    for i in range(width):
        for j in range(i + 1, width):
            _, g, h = grid(i, j)
            gains.append((-float((g ** 2 / (h + RIDGE)).sum()), i, j))
    chosen = {(i, j): np.zeros(wide[i] * wide[j]) for _, i, j in sorted(gains)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in chosen.items():
            cell, g, h = grid(i, j)
            step = RATE * _quadrants(g.reshape(wide[i], wide[j]), h.reshape(wide[i], wide[j])).ravel()
            table += step
            total += step[cell]
    model.pairs = [(i, j, table.reshape(wide[i], wide[j])) for (i, j), table in chosen.items()]
    return model


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The best tree over two measures with one cut in each, as a table of leaf values."""
    best, out = -1.0, np.zeros_like(gradient)
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    for a in range(1, gradient.shape[0] + 1):
        for b in range(1, gradient.shape[1] + 1):
            sums = [np.array([x[a, b], x[a, -1] - x[a, b], x[-1, b] - x[a, b], x[-1, -1] - x[a, -1] - x[-1, b] + x[a, b]])
                    for x in (g, h)]
            gain = float((sums[0] ** 2 / (sums[1] + RIDGE)).sum())
            if gain > best:
                leaf = sums[0] / (sums[1] + RIDGE)
                best, out = gain, np.empty_like(gradient)
                out[:a, :b], out[:a, b:], out[a:, :b], out[a:, b:] = leaf
    return out


def fit_documents(train: DataFrame) -> AdditiveModel:
    """Fit the model to a bounded sample of rows (``text``, ``label``); only measures reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(t.as_py() or "") for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    found = train.select("text", "label").mapInArrow(measure, "x array<double>, label int").toPandas()
    found = found.sort_values(["label", "x"], key=lambda c: c.map(tuple) if c.name == "x" else c)
    values = np.array(found["x"].tolist(), np.float64).reshape(-1, len(MEASURES))
    return fit(values, found["label"].to_numpy(np.float64))


def score_column(docs: DataFrame, model: AdditiveModel, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability of good quality.  A null text scores as an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([measures(t.as_py() or "") for t in batch.column(len(keep))], np.float64)
            scores = model.score(values.reshape(-1, len(MEASURES)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(scores)], [*keep, "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(score, f"{kinds}, score double")
