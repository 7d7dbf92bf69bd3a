"""Remove every passage of a fixed length that also occurs elsewhere.

A byte goes when some ``length``-byte string covers it that starts at another place too,
in the same document or another.  All starts of such strings are found without sorting
all suffixes: starts are grouped into intervals whose strings share a common core, and
intervals are refined until each is decided.

* The first cut puts starts together whose strings have the same smallest 32-byte hash at
  the same place, an anchor that depends on the text alone.
* An interval whose whole extent occurs again is repeated.  One whose core occurs nowhere
  else is unique.  Only the others are cut into shorter intervals and looked at again,
  one of each kind, down to single starts.

Texts are read as UTF-8 bytes, null as empty; strings never cross documents and are judged
on the input, not on what is left.  Shorter texts lose nothing.  Repeated rows are copies
of each other and lose what they share; ids must be unique.  Strings are compared by
64-bit hashes.

Passages can be measured in words as well, between white space: the same steps then run
over hashes of words in place of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.llm.texts import RollingHash, Slice, mix, slices, words
from impactlog.sources.written import BROADCAST_ROWS, materialise

ANCHOR = 32
ANCHOR_WORDS = 8
#: Starts per interval after the first cut; the second leaves single starts.
BAND = 12

_INTERVAL = "doc_id long, first int, last int, anchor int, core long, extent long"
_NAMES = ["doc_id", "first", "last", "anchor", "core", "extent"]


@dataclass(frozen=True)
class Window:
    """How long a passage is: ``length`` bytes, or as many words."""

    length: int
    by_words: bool = False

    def units(self, part: Slice) -> tuple[Slice, RollingHash]:
        """The slice as a sequence of bytes or word hashes, and hashes of its stretches."""
        if not self.by_words:
            return part, RollingHash(part.data)
        found = words(part, lower=False)
        return Slice(part.rows, found.hashes, found.first), RollingHash(found.hashes, None)

    def bytes_covered(self, part: Slice, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte in the slice of what passages starting at ``first`` to ``last`` cover."""
        if not self.by_words:
            return first + part.offsets[row], last + self.length + part.offsets[row]
        found = words(part, lower=False)
        return found.start[first + found.first[row]], found.end[last + self.length - 1 + found.first[row]]


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_intervals(part: Slice, rolling: RollingHash, length: int, width: int) -> tuple[np.ndarray, ...]:
    """(row, first start, last start, anchor, core hash, extent hash), places counted in the slice.

    Anchors are ``width`` bytes or words long.
    """
    none = np.zeros(0, np.int64)
    n = len(part.data)
    if n < length:
        return none, none, none, none, none, none
    at = np.arange(n - width + 1)
    hashes = rolling.of(at, at + width)
    # The place in the low half makes the leftmost of equal hashes the least.
    half = np.uint64(0xFFFFFFFF)
    anchor = (_sliding_least(hashes & ~half | at.astype(np.uint64), length - width + 1) & half).astype(np.int64)
    starts = np.arange(len(anchor))
    row = np.repeat(np.arange(len(part)), part.lengths)
    inside = np.flatnonzero(row[starts] == row[starts + length - 1])
    if not len(inside):
        return none, none, none, none, none, none
    anchor = anchor[inside]
    opens = np.ones(len(inside), bool)
    opens[1:] = (np.diff(anchor) != 0) | (np.diff(inside) != 1)
    first = inside[opens]
    last = inside[np.append(np.flatnonzero(opens)[1:], len(inside)) - 1]
    anchor = anchor[opens]
    return row[first], first, last, anchor, hashes[anchor], _extent(rolling, first, last, anchor, length)


def _extent(rolling: RollingHash, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, length: int) -> np.ndarray:
    """Hash of all bytes that an interval's strings cover, and of where they lie about the anchor."""
    shape = (anchor - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
    return mix(rolling.of(first, last + length) + mix(shape))


def _rows(part: Slice, row: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Intervals as Arrow rows, with places counted from the start of their text."""
    begin = part.offsets[row]
    places = [pa.array((c - begin).astype(np.int32)) for c in columns[:3]]
    hashes = [pa.array(c.astype(np.uint64).view(np.int64)) for c in columns[3:]]
    return pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *places, *hashes], _NAMES)


def _cut(open_rows: DataFrame, docs: DataFrame, size: int, window: Window) -> DataFrame:
    """Cut open intervals at multiples of ``size`` bytes or words before their anchor and hash the pieces."""
    length = window.length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rolling in map(window.units, slices(batches)):
            lists = part.column("open")
            row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            first, last, anchor = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
            near, far = (anchor - last) // size, (anchor - first) // size
            pieces = far - near + 1
            source = np.repeat(np.arange(len(row)), pieces)
            band = near[source] + np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            row, anchor = row[source], anchor[source]
            begin = part.offsets[row]
            last = np.minimum(last[source], anchor - band * size) + begin
            first = np.maximum(first[source], anchor - (band + 1) * size + 1) + begin
            anchor = anchor + begin
            # Bytes that every string of the band covers, whether or not this text has all its starts.
            inner = anchor - band * size
            core = mix(rolling.of(inner, inner - size + 1 + length) + mix(band.astype(np.uint64)))
            yield _rows(part, row, first, last, anchor, core, _extent(rolling, first, last, anchor, length))

    open_rows = _per_document(open_rows, "open", "first", "last", "anchor")
    return docs.join(open_rows, "doc_id").select("doc_id", "text", "open").mapInArrow(run, _INTERVAL)


def _per_document(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """One list of places per document, marked for broadcast if all lists together are small."""
    rows = materialise(rows.select("doc_id", *columns), "passage-places")
    small = rows.count() <= BROADCAST_ROWS
    lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias(name))
    return F.broadcast(lists) if small else lists


def _of_kinds(rows: DataFrame, kinds: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` are in ``kinds``, which also says how many ``times`` each occurs.

    Kinds are looked up where the rows are, in a sorted array of their hashes.  If there are too
    many for that, the most frequent ones still are, and only rows of the others are shuffled, so
    that no group of copies meets in one task.
    """
    rows = rows.withColumn("kind", F.xxhash64(*keys))
    kinds = kinds.select(F.xxhash64(*keys).alias("kind"), "times")
    if kinds.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return _looked_up(rows, kinds).drop("kind")
    # Fewer than BROADCAST_ROWS kinds can have more than this share of all rows.
    often = F.col("times") > kinds.agg(F.sum("times")).first()[0] / BROADCAST_ROWS
    others = _looked_up(rows, kinds.where(often), inside=False).join(kinds.where(~often), "kind", "left_semi")
    return _looked_up(rows, kinds.where(often)).unionByName(others).drop("kind")


def _looked_up(rows: DataFrame, kinds: DataFrame, inside: bool = True) -> DataFrame:
    known = np.sort(kinds.select("kind").toPandas()["kind"].to_numpy(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column("kind").to_numpy()
            found = np.searchsorted(known, kind, "right") > np.searchsorted(known, kind, "left")
            yield batch.filter(pa.array(found == inside))

    return rows.mapInArrow(run, rows.schema)


def _kinds(intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kinds of intervals that occur more than once, and one interval of each kind whose core others share."""
    kinds = intervals.groupBy("core", "extent").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last", "anchor")).alias("one")
    )
    kinds = materialise(kinds, "passage-kinds")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return kinds.where("times > 1").select("core", "extent", "times"), kinds.join(mixed, "core").select("one.*")


@dataclass(frozen=True)
class Repeats:
    """Passages of one window that occur elsewhere too.

    ``known`` holds the extents of repeated intervals in order, to be met again in any text; ``starts``
    has (doc_id, first, last) of the passages that they leave out, counted in bytes or words.
    """

    window: Window
    known: np.ndarray
    starts: DataFrame


def _anchored(part: Slice, window: Window) -> tuple[Slice, tuple[np.ndarray, ...]]:
    units, rolling = window.units(part)
    return units, anchored_intervals(units, rolling, window.length, ANCHOR_WORDS if window.by_words else ANCHOR)


def find_repeats(docs: DataFrame, window: Window) -> Repeats:
    """All passages in ``docs`` that start at more than one place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            units, found = _anchored(part, window)
            yield _rows(units, *found)

    intervals = materialise(docs.mapInArrow(run, _INTERVAL), "passage-intervals")
    repeated, open_rows = _kinds(intervals)
    pieces = materialise(_cut(open_rows, docs, BAND, window), "passage-intervals")
    again, open_rows = _kinds(pieces)
    # A single start has its whole string as core, so counting the cores decides it.
    single = materialise(_cut(open_rows, docs, 1, window).select("doc_id", "first", "last", "core"), "passage-starts")
    twice = materialise(single.groupBy("core").agg(F.count("*").alias("times")).where("times > 1"), "passage-kinds")
    places = ["doc_id", "first", "last"]
    starts = _of_kinds(pieces, again, "core", "extent").select(places).unionByName(_of_kinds(single, twice, "core").select(places))
    known = np.zeros(0, np.int64)
    if repeated.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        # One row per kind instead of one per copy: the last pass over the texts finds the copies again.
        known = np.sort(repeated.select("extent").toPandas()["extent"].to_numpy(np.int64))
    else:
        starts = starts.unionByName(_of_kinds(intervals, repeated, "core", "extent").select(places))
    return Repeats(window, known, starts)


def _with_spans(docs: DataFrame, windows: list[Window], name: str) -> tuple[DataFrame, list[tuple[Window, np.ndarray]]]:
    """``docs`` with the places of repeated passages as list column ``name``, and what to look up besides."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [find_repeats(ids, w) for w in windows]
    starts = [r.starts.withColumn("window", F.lit(i)) for i, r in enumerate(found)]
    spans = _per_document(reduce(DataFrame.unionByName, starts), name, "first", "last", "window")
    return docs.join(spans, "doc_id", "left"), [(r.window, r.known) for r in found]


def _removed(part: Slice, repeats: list[tuple[Window, np.ndarray]], name: str) -> np.ndarray:
    """Which bytes of the slice some repeated passage covers: those listed in column ``name`` and known intervals."""
    lists = part.column(name)
    row = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
    first, last, kind = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
    depth = np.zeros(len(part.data) + 1, np.int32)

    def cover(window: Window, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        if len(row):
            begin, end = window.bytes_covered(part, row, first, last)
            np.add.at(depth, begin, 1)
            np.add.at(depth, end, -1)

    for i, (window, known) in enumerate(repeats):
        cover(window, row[kind == i], first[kind == i], last[kind == i])
        if len(known):
            units, (at, begin, end, _, _, extent) = _anchored(part, window)
            extent = extent.astype(np.uint64).view(np.int64)
            met = known[np.minimum(np.searchsorted(known, extent), len(known) - 1)] == extent
            text = units.offsets[at[met]]
            cover(window, at[met], begin[met] - text, end[met] - text)
    return np.cumsum(depth[:-1]) > 0


def _remaining(part: Slice, gone: np.ndarray) -> list[bytes]:
    bounds = np.concatenate(([0], np.cumsum(~gone)))[part.offsets]
    left = part.data[~gone]
    return [left[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, n_bytes, n_removed, n_spans, kept).

    ``kept`` holds the remaining bytes; ``n_spans`` counts the maximal removed runs.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed, repeats = _with_spans(narrow, [Window(length)], "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            gone = _removed(part, repeats, "spans")
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = part.offsets[:-1][part.lengths > 0]
            opens[heads] = gone[heads]
            count = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[part.offsets])
            numbers = [pa.array(part.lengths), pa.array(count(gone)), pa.array(count(opens))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *numbers, pa.array(_remaining(part, gone), pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return placed.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def strip_repeats(docs: DataFrame, length: int = 400, n_words: int | None = None) -> DataFrame:
    """``docs`` with all its columns and rows, repeated passages cut out of ``text``.

    Passages of ``length`` bytes go and, if ``n_words`` is given, those of so many words too.
    A character cut in half by a passage's end goes with it.  Null texts stay null.
    """
    names = docs.columns
    spans = max(names, key=len) + "_spans"  # No column of the documents has so long a name.
    windows = [Window(length)] + ([Window(n_words, by_words=True)] if n_words else [])
    placed, repeats = _with_spans(docs, windows, spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t.decode("utf-8", "ignore") for t in _remaining(part, _removed(part, repeats, spans))]
            known = part.column("text").is_valid()
            left = pc.if_else(known, pa.array(texts, pa.string()), pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([left if c == "text" else part.column(c) for c in names], names)

    return placed.mapInArrow(run, docs.schema)
