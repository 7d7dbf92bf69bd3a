"""Text quality scores from a generalised additive model with pairwise interactions.

Each feature of a text (shares of symbols, capitals, repeated words and so on) is cut
into bins, and the model is one lookup table per feature plus one per interacting
pair of features.  Fitting cycles over the features; every step fits a shallow tree to
the current residuals and adds it to that feature's table.  A score is the
sum of one table entry per feature and pair, passed through the logistic function.

Null and empty texts have all features at zero and are scored like any other text.
Rows are never dropped, and repeated rows get equal scores.  With fewer than two
classes among the labels every text gets the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.llm.folds import sample_labels
from impactlog.llm.texts import Slice, slices, sum_by_row, words

FEATURES = (
    "log_bytes",
    "word_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "line_breaks",
    "symbol_endings",
    "lone_symbols",
    "distinct_words",
    "repeats_previous",
    "mean_line",
)

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".,;:?'"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_STOP


def features(part: Slice) -> np.ndarray:
    """One row of ``FEATURES`` per text of the slice."""
    size = part.lengths.astype(float)
    found = words(part)
    n_words = np.diff(found.first).astype(float)
    per_byte = lambda mask: sum_by_row(mask[part.data], part.offsets) / np.maximum(size, 1)
    per_word = lambda mask: sum_by_row(mask, found.first) / np.maximum(n_words, 1)
    lengths = found.end - found.start
    same = np.zeros(len(lengths), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.row[1:] == found.row[:-1])
    last = _SYMBOL[part.data[found.end - 1]] if len(lengths) else same
    order = np.lexsort((found.hashes, found.row))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(found.hashes[order]) != 0) | (np.diff(found.row[order]) != 0)
    breaks = sum_by_row(part.data == 10, part.offsets)
    return np.column_stack(
        [
            np.log1p(size),
            per_word(lengths),
            per_byte(_CAPITAL),
            per_byte(_DIGIT),
            per_byte(_STOP),
            per_byte(_SYMBOL),
            breaks / np.maximum(size, 1),
            per_word(last),
            per_word(last & (lengths == 1)),
            per_word(new),
            per_word(same),
            np.log1p(n_words / (breaks + 1)),
        ]
    )


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature, one two-way table per chosen pair."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        if self.edges:
            b = self.bins(x)
            for j, table in enumerate(self.tables):
                total += table[b[:, j]]
            for (i, j), table in self.pairs.items():
                total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best two-way cut of a histogram of gradients and weights."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gr, hr = g.sum() - gl, h.sum() - hl
    gain = gl**2 / (hl + ridge) + gr**2 / (hr + ridge) - g.sum() ** 2 / (h.sum() + ridge)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _shallow_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """Leaf values per bin of a tree with two levels of cuts."""
    out = np.empty(len(g))
    _, cut = _best_cut(g, h, ridge)
    for side in (slice(0, cut), slice(cut, len(g))):
        gs, hs = g[side], h[side]
        if not len(gs):
            continue
        gain, inner = _best_cut(gs, hs, ridge)
        leaf = np.full(len(gs), gs.sum() / (hs.sum() + ridge))
        if gain > 0:
            leaf[:inner] = gs[:inner].sum() / (hs[:inner].sum() + ridge)
            leaf[inner:] = gs[inner:].sum() / (hs[inner:].sum() + ridge)
        out[side] = leaf
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The tree that cuts both features of a pair once: its gain and its values per cell."""
    gs, hs = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (g, h))
    gain, parts = 0.0, []
    for s in (gs, hs):
        a = s[1:-1, 1:-1]
        b, c = s[1:-1, -1:] - a, s[-1:, 1:-1] - a
        parts.append((a, b, c, s[-1, -1] - a - b - c))
    if not parts[0][0].size:
        return gain, np.zeros(g.shape)
    gains = sum(x**2 / (w + ridge) for x, w in zip(*parts))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    a, b, c, d = (x[i, j] / (w[i, j] + ridge) for x, w in zip(*parts))
    out = np.empty(g.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :] = a, b
    out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = c, d
    return float(gains[i, j]), out


def fit_additive(
    x: np.ndarray,
    y: np.ndarray,
    bins: int = 32,
    rounds: int = 150,
    pair_rounds: int = 40,
    max_pairs: int = 8,
    rate: float = 0.1,
    ridge: float = 5.0,
) -> AdditiveModel:
    """Cyclic boosting of per-feature tables, then of the pairs that explain most of the rest."""
    share = y.mean() if len(y) else 0.5
    if len(np.unique(y)) < 2:
        return AdditiveModel(float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges])
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = gradients()
            step = rate * _shallow_tree(
                np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)), ridge
            )
            table += step
            total += step[b[:, j]]

    def pair_tree(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (len(edges[i]) + 1, len(edges[j]) + 1)
        cell = b[:, i] * shape[1] + b[:, j]
        g, h = (np.bincount(cell, w, shape[0] * shape[1]).reshape(shape) for w in gradients())
        return _quadrants(g, h, ridge)

    gains = {p: pair_tree(*p)[0] for p in combinations(range(len(edges)), 2)}
    for i, j in sorted(gains, key=gains.get, reverse=True)[:max_pairs]:
        model.pairs[i, j] = np.zeros((len(edges[i]) + 1, len(edges[j]) + 1))
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step = rate * pair_tree(i, j)[1]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` of ``labels`` (doc_id, quality) and their texts in ``docs``.

    The sample is bounded, so its ids may be broadcast and its features held on the
    driver; the texts themselves stay on the executors.
    """
    chosen = F.broadcast(sample_labels(labels, "quality", max_rows))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("y", "text")
    kinds = "y double, " + ", ".join(f"{name} double" for name in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            y = np.asarray(part.column("y"), float)
            columns = np.column_stack([y, features(part)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.T], ["y", *FEATURES])

    table = rows.mapInArrow(measure, kinds).toPandas().sort_values(["y", *FEATURES]).to_numpy(float)
    table = table.reshape(-1, len(FEATURES) + 1)
    return fit_additive(table[:, 1:], table[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, quality_score); the score is between 0 and 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = pa.array(model.score(features(part)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], ["doc_id", "quality_score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, quality_score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.rows.filter(pa.array(model.score(features(part)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
