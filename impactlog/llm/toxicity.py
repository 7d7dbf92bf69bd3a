"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only positives are trusted: texts not marked toxic may simply not have been reviewed.
A linear model over the presence of hashed words and word stems is trained with the non-negative
positive-unlabelled risk: ``prior * loss(toxic as toxic) + max(0, loss(unlabelled as
clean) - prior * loss(toxic as clean))``.  When the second term falls below zero the
model has begun to fit the positives hidden in the unlabelled text, and the step goes
the other way.

Null and empty texts are scored by the intercept alone.  Rows are never dropped and
repeated rows get equal scores.  Without any confirmed toxic text every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.llm.folds import sample_labels
from impactlog.llm.texts import LETTERS, Slice, lower_hash, slices, words

HASH_BITS = 21
#: The opening of a longer word counts as a word too, so that inflected and joined forms share evidence.
STEM_BYTES = 5


@dataclass
class ToxicityModel:
    """Weights per hashed word (zero for words without evidence) and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, part: Slice) -> np.ndarray:
        row, word = present_words(part, self.weights != 0)
        total = np.bincount(row, self.weights[word], len(part)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def present_words(part: Slice, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) once for every different word and word stem of each text, limited to ``wanted`` hashes."""
    found = words(part, LETTERS)
    stems = found.end - found.start > STEM_BYTES
    opening = lower_hash(part).of(found.start[stems], found.start[stems] + STEM_BYTES)
    hashes, row = np.concatenate((found.hashes, ~opening)), np.concatenate((found.row, found.row[stems]))
    word = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    if wanted is not None:
        keep = wanted[word]
        word, row = word[keep], row[keep]
    both = np.unique((row << HASH_BITS) | word)
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


def _descend(
    row: np.ndarray,
    column: np.ndarray,
    size: int,
    positive: np.ndarray,
    prior: float,
    epochs: int,
    rate: float,
    decay: float,
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative risk, by adaptive gradient steps."""
    n_pos, n_un = int(positive.sum()), int((~positive).sum())
    w, b = np.zeros(size), 0.0
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, epochs + 1):
        z = np.bincount(row, w[column], len(positive)) + b
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        as_clean = np.logaddexp(0, z)
        rest = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        as_toxic = np.where(positive, prior * (p - 1) / n_pos, 0)
        other = np.where(positive, -prior * p / n_pos, p / n_un)
        slope = as_toxic + other if rest >= 0 else -other
        grad = np.append(np.bincount(column, slope[row], size) + decay * w, slope.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def fit_positive_unlabelled(
    row: np.ndarray,
    word: np.ndarray,
    positive: np.ndarray,
    prior: float,
    min_texts: int = 5,
    min_lift: float = 3.0,
    min_errors: float = 5.0,
    min_weight: float = 0.3,
    epochs: int = 600,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> ToxicityModel:
    """Train on (row, word) presence pairs; ``positive`` marks the confirmed rows, the others are unlabelled.

    Words whose share differs by more than ``min_errors`` standard errors between positive and
    other rows get a weight.  Each must occur in ``min_texts`` rows and be ``min_lift`` times as
    common in one kind as in the other, so that the many faint differences between ordinary
    words cannot add up in a long text.
    """
    size = 1 << HASH_BITS
    n_pos, n_un = int(positive.sum()), int((~positive).sum())
    weights = np.zeros(size, np.float32)
    if not n_pos:
        return ToxicityModel(weights, -50.0)
    if not n_un:
        return ToxicityModel(weights, 50.0)
    in_pos = np.bincount(word[positive[row]], minlength=size)
    in_un = np.bincount(word[~positive[row]], minlength=size)
    share = (in_pos + in_un) / (n_pos + n_un)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_pos + 1 / n_un))
    strength = np.where(in_pos + in_un >= min_texts, np.abs(in_pos / n_pos - in_un / n_un) / error, 0)
    pos_share, un_share = (in_pos + 0.1) / n_pos, (in_un + 0.1) / n_un
    strength[np.maximum(pos_share / un_share, un_share / pos_share) < min_lift] = 0
    chosen = np.flatnonzero(strength > min_errors)
    # Words left with faint weights are dropped before the second fit: many of them in a long text would add up.
    for faint in (min_weight, 0.0):
        slot = np.full(size, -1)
        slot[chosen] = np.arange(len(chosen))
        keep = slot[word] >= 0
        w, b = _descend(row[keep], slot[word[keep]], len(chosen), positive, prior, epochs, rate, decay)
        chosen, w = chosen[np.abs(w) >= faint], w[np.abs(w) >= faint]
    weights[chosen] = w
    return ToxicityModel(weights, b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = 10_000) -> ToxicityModel:
    """Learn from confirmed toxic texts and from unlabelled texts, at most ``max_rows`` of each.

    ``labels`` (doc_id, toxic) confirms the texts with ``toxic = 1``; the unlabelled texts
    are rows of ``docs`` chosen by a hash of their id, whatever their label.  ``prior`` is
    the share of toxic text among them and defaults to its share of ``labels``.  Both
    samples are bounded, so their ids may be broadcast.
    """
    known = sample_labels(labels.where("toxic = 1"), "toxic", max_rows)
    open_ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = F.broadcast(known.unionByName(open_ids.distinct().withColumn("y", F.lit(0))))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("y", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, word = present_words(part)
            parts = np.split(word.astype(np.int32), np.searchsorted(row, np.arange(1, len(part))))
            packed = pa.array([p.tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("y"), packed], ["y", "words"])

    table = rows.mapInArrow(gather, "y int, words binary").toPandas().sort_values(["y", "words"])
    held = [np.frombuffer(x, np.int32) for x in table["words"]]
    row = np.repeat(np.arange(len(held)), [len(x) for x in held]).astype(np.int64)
    word = np.concatenate([*held, np.zeros(0, np.int32)]).astype(np.int64)
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return fit_positive_unlabelled(row, word, table["y"].to_numpy() == 1, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, toxicity); the score is between 0 and 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part))], ["doc_id", "toxicity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, toxicity double")
