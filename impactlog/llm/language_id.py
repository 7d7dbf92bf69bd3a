"""Language identification with interpolated Kneser-Ney character models.

Every language gets a model of three-character sequences over lower-case letters, with
any run of other characters read as one gap.  A sequence is packed into 63 bits, so that
letters of all scripts stay apart.  A model holds what was seen in training as sorted arrays,
which grow with the variety of the text; scoring looks the different sequences of some
texts up by binary search and picks the language with the lowest cost per character.

A prediction is *accepted* when that cost lies within ``tolerance`` standard errors of
what the language's own training text costs, which flags text in languages never seen.

A text that is null or has no letter is ``und`` with score 0.  With no training text
every text is ``und``.  Rows are never dropped; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.llm.texts import Slice, slices, sum_by_row

BITS = 21
ONE, TWO = (1 << BITS) - 1, (1 << (2 * BITS)) - 1
UNKNOWN = "und"
#: No letters are assigned from here on.
END_OF_LETTERS = 0x34000
#: Sequences counted in a task before their sums are handed on.
HELD_SEQUENCES = 1_000_000


@cache
def _lower_letters() -> np.ndarray:
    """The lower-case form of every letter by code point; 0 for anything else."""
    table = np.zeros(END_OF_LETTERS + 1, np.int64)
    for point in range(END_OF_LETTERS):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def _code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The characters that begin at ``starts`` in UTF-8 bytes."""
    at = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.int64)
    points = at[starts]
    long = np.flatnonzero(points >= 0x80)
    first = starts[long]
    lead, second, third, fourth = at[first], *(at[first + i] & 63 for i in (1, 2, 3))
    points[long] = np.select(
        [lead < 0xE0, lead < 0xF0],
        [(lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third],
        (lead & 7) << 18 | second << 12 | third << 6 | fourth,
    )
    return points


def sequence_keys(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The packed three-character keys of all texts, the first key of each, and its letters."""
    starts_at = np.flatnonzero((part.data & 0xC0) != 0x80)
    offsets = np.searchsorted(starts_at, part.offsets)
    symbols = _lower_letters()[np.minimum(_code_points(part.data, starts_at), END_OF_LETTERS)]
    letters = sum_by_row(symbols > 0, offsets)
    before = np.concatenate(([0], symbols))
    before[offsets] = 0
    keep = (symbols > 0) | (before[:-1] > 0)
    # One gap is put before and after each text, so that its first and last letters have context.
    first = np.concatenate(([0], np.cumsum(keep)))[offsets]
    padded = np.zeros(int(keep.sum()) + 2 * len(part), np.int64)
    place = np.arange(int(keep.sum())) + 2 * np.repeat(np.arange(len(part)), np.diff(first))
    padded[place + 1] = symbols[keep]
    keys = (padded[:-2] << (2 * BITS)) | (padded[1:-1] << BITS) | padded[2:] if len(padded) > 2 else padded[:0]
    bounds = first + 2 * np.arange(len(part) + 1)
    inner = np.ones(len(padded), bool)
    inner[bounds[1:] - 1] = False
    inner[bounds[1:] - 2] = False
    keys = keys[inner[: len(keys)]]
    return keys, first, letters


def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """``values`` of the ``wanted`` ones among the sorted ``keys``."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], default)


class Level:
    """Discounted shares of sequences after their context, and what each context leaves to shorter ones."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        once, twice = np.sum(counts == 1), np.sum(counts == 2)
        discount = float(once / (once + 2 * twice)) if once and twice else 0.5
        self.keys = keys
        self.contexts, group = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(group, counts)
        self.shares = np.maximum(counts - discount, 0) / total[group]
        self.left = discount * np.bincount(group) / total

    def interpolate(self, keys: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        return _at(self.keys, self.shares, keys, 0.0) + _at(self.contexts, self.left, keys >> BITS, 1.0) * shorter


class LanguageModel:
    """Interpolated Kneser-Ney model of one language, from its counts of three-character keys.

    Shorter sequences count by how many different characters come before them.  ``alphabet``
    is the number of characters that any language may use.
    """

    def __init__(self, language: str, keys: np.ndarray, counts: np.ndarray, alphabet: int):
        self.language = language
        self.three = Level(keys, counts)
        self.two = Level(*np.unique(keys & TWO, return_counts=True))
        self.letters, before = np.unique(self.two.keys & ONE, return_counts=True)
        self.shares, self.unseen = 0.99 * before / before.sum(), 0.01 / alphabet
        cost, share = self.costs(keys), counts / counts.sum()
        self.mean = float(share @ cost)
        self.variance = float(share @ (cost - self.mean) ** 2)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Cost in nats of the last character of each key after the two before it."""
        one = _at(self.letters, self.shares, keys & ONE, 0.0) + self.unseen
        return -np.log(self.three.interpolate(keys, self.two.interpolate(keys & TWO, one)))


def cross_entropy(models: list[LanguageModel], keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Cost per character of each text (row) in each language (column)."""
    different, place = np.unique(keys, return_inverse=True)
    sums = [sum_by_row(model.costs(different)[place], first) for model in models]
    return np.column_stack(sums) / np.maximum(np.diff(first), 1)[:, None]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, place = np.unique(keys, return_inverse=True)
    return different, np.bincount(place, counts, len(different)).astype(np.int64)


def fit_languages(docs: DataFrame) -> list[LanguageModel]:
    """Count the character sequences of all rows of ``docs`` (text, lang) that have a language.

    Executors add up counts per language before the shuffle; the driver receives one sum for
    every different sequence of a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for lang, (keys, n) in held.items():
                columns = [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "key", "n"])
            held.clear()

        for part in slices(batches):
            keys, first, _ = sequence_keys(part)
            langs = part.column("lang").dictionary_encode()
            code = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(first))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                found, n = np.unique(keys[code == i], return_counts=True)
                if lang in held:
                    found, n = _add_up(*(np.concatenate(x) for x in zip(held[lang], (found, n))))
                held[lang] = found, n
            if sum(len(found) for found, _ in held.values()) > HELD_SEQUENCES:
                yield from hand_on()
        yield from hand_on()

    counts = (
        docs.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(count, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values(["lang", "key"])
    )
    alphabet = len(np.unique(counts["key"].to_numpy() & ONE)) + 1
    return [
        LanguageModel(lang, own["key"].to_numpy(), own["n"].to_numpy(float), alphabet)
        for lang, own in counts.groupby("lang", sort=True)
    ]


def identify_languages(docs: DataFrame, models: list[LanguageModel], tolerance: float = 6.0) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, language, score, cost, accepted).

    ``score`` is the language's share of the likelihood, ``cost`` its cross-entropy in
    nats per character.
    """
    languages = np.array([m.language for m in models], object)
    mean, variance = np.array([m.mean for m in models]), np.array([m.variance for m in models])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1_000_000):
            n = len(part)
            language, score = np.full(n, UNKNOWN, object), np.zeros(n)
            cost, accepted = np.full(n, np.nan), np.zeros(n, bool)
            if models:
                keys, first, letters = sequence_keys(part)
                every = cross_entropy(models, keys, first)
                size = np.maximum(np.diff(first), 1)
                best = every.argmin(1)
                low = every[np.arange(n), best]
                share = 1 / np.exp(-np.minimum((every - low[:, None]) * size[:, None], 700)).sum(1)
                error = np.sqrt(variance[best] / size + 0.01)
                some = letters > 0
                language[some] = languages[best[some]]
                score[some], cost[some] = share[some], low[some]
                accepted[some] = (low < mean[best] + tolerance * error)[some]
            columns = [part.column("doc_id"), pa.array(language, pa.string()), pa.array(score)]
            columns += [pa.array(cost, from_pandas=True), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "language", "score", "cost", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, language string, score double, cost double, accepted boolean"
    )
