"""Find benchmark items in documents, verbatim or with other numbers, names and units.

Texts are reduced to templates: numbers, names (capitalised words inside a sentence) and
units after a number become typed placeholders.  Windows of eight template words of every
document are looked up among those of the items.  An item counts as leaked when the
matching windows of one of its occurrences cover enough of its words and the slots agree:
every value in the item must stand for one and the same value in that occurrence.  Several
variants of an item in one document are therefore judged apart.  An item whose parts are
scattered over a document counts too if all its matches together agree.

Template windows need five ordinary words, so that tables of numbers do not all look alike.
Windows of the words themselves, in lower case, are looked up as well: they find verbatim
text made of numbers and names, and items shorter than a window, which only match whole.
Null and empty texts match nothing.  Repeated documents and repeated items each give their own rows.  Items are
compared in blocks of a fixed size, so that a large benchmark takes more passes, not more
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.llm.texts import LETTERS, RollingHash, Slice, Words, mix, powers, slices, words_of

WINDOW = 8
ORDINARY = 5
BLOCK_BYTES = 32_000_000

#: Words that name a unit when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg lb lbs oz ton tons gram grams pound pounds ounce ounces ml l liter liters litre litres "
    "s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars cent cents euro euros mph kmh"
).split()

_digit = np.zeros(256, bool)
_digit[48:58] = True
_capital = np.zeros(256, bool)
_capital[65:91] = True
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(12), np.uint64(13)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    part = Slice(None, data, np.array([0, len(data)]))
    return np.unique(words_of(part, LETTERS[data]).hashes)


def templates(part: Slice) -> tuple[Words, np.ndarray]:
    """The words of a slice, and their hashes with placeholders in place of slots."""
    data = part.data
    inside = LETTERS[data] | _digit[data]
    if len(data) > 2:
        point = ((data[1:-1] == 46) | (data[1:-1] == 44)) & _digit[data[:-2]] & _digit[data[2:]]
        inside[1:-1] |= point
    found = words_of(part, inside)
    if not len(found.start):
        return found, found.hashes
    stops = np.concatenate(([0], np.cumsum(np.isin(data, list(b".!?\n")))))
    opens = np.ones(len(found.start), bool)
    opens[1:] = stops[found.start[1:]] > stops[found.end[:-1]]
    opens[found.first[:-1][np.diff(found.first) > 0]] = True
    head = data[found.start]
    accented = (head == 0xC3) & (data[np.minimum(found.start + 1, len(data) - 1)] < 0x9F)
    number = _digit[head]
    unit = np.zeros(len(head), bool)
    unit[1:] = number[:-1] & np.isin(found.hashes[1:], _unit_hashes())
    name = (_capital[head] | accented) & ~opens
    kinds = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    return found, np.where(kinds > 0, kinds, found.hashes | np.uint64(64))


def window_hashes(found: Words, template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window that stays in one text and has enough ordinary words."""
    n = len(template) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(WINDOW)):
        total += template[i : i + n] * factor
    ordinary = np.concatenate(([0], np.cumsum(template >= 64)))
    fine = (found.row[:n] == found.row[WINDOW - 1 :]) & (ordinary[WINDOW:] - ordinary[:-WINDOW] >= ORDINARY)
    first = np.flatnonzero(fine)
    return first, mix(total[first])


def exact_hashes(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` words in one text, slots as they are."""
    n = len(found.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i, factor in enumerate(powers(width + 1)[1:]):
        total += found.hashes[i : i + n] * factor
    first = np.flatnonzero(found.row[:n] == found.row[width - 1 :])
    return first, mix(total[first])


class ItemIndex:
    """The windows of a block of benchmark items in one sorted array."""

    def __init__(self, ids: list, texts: list[str]):
        batch = pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), pa.array(texts, pa.string())], ["n", "text"])
        hashes, item, at, self.sizes, self.raw, self.template = [], [], [], [], [], []
        for part in slices(iter([batch])):
            found, template = templates(part)
            widths = np.minimum(np.diff(found.first), WINDOW)
            windows = [window_hashes(found, template)]
            for width in np.unique(widths[widths > 0]).tolist():
                first, own = exact_hashes(found, width)
                fits = widths[found.row[first]] == width
                windows.append((first[fits], own[fits]))
            for first, own in windows:
                hashes.append(own)
                item.append(found.row[first] + len(self.sizes))
                at.append(first - found.first[found.row[first]])
            self.sizes += np.diff(found.first).tolist()
            self.raw += np.split(found.hashes, found.first[1:-1])
            self.template += np.split(template, found.first[1:-1])
        join = lambda x, kind: np.concatenate([*x, np.zeros(0, kind)]).astype(kind)
        hashes = join(hashes, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.at = hashes[order], join(item, np.int64)[order], join(at, np.int64)[order]
        self.ids, self.sizes = ids, np.array(self.sizes, np.int64)
        self.widths = np.unique(np.minimum(self.sizes[self.sizes > 0], WINDOW)).tolist()

    def leaks(self, part: Slice, coverage: float) -> Iterator[tuple]:
        """(row, item id, kind, share of the item found, first byte, last byte) for a slice of documents."""
        found, template = templates(part)
        windows = [window_hashes(found, template), *(exact_hashes(found, width) for width in self.widths)]
        first, hashes = (np.concatenate(x) for x in zip(*windows))
        low = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes) if len(self.hashes) else low[:0]
        if not len(hit):
            return
        high = np.searchsorted(self.hashes, hashes[hit], side="right")
        times = high - low[hit]
        entry = np.repeat(low[hit] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        word = np.repeat(first[hit], times)
        item, at, row = self.item[entry], self.at[entry], found.row[word]
        order = np.lexsort((word, at, item, row))
        item, at, row, word = item[order], at[order], row[order], word[order]
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1])
        # A window can match both ways, and one match of a short item says all.
        other = new.copy()
        other[1:] |= ((at[1:] != at[:-1]) | (word[1:] != word[:-1])) & (self.sizes[item[1:]] >= WINDOW)
        item, at, row, word, new = item[other], at[other], row[other], word[other], new[other]
        groups = np.flatnonzero(new)
        gained = np.minimum(self.sizes[item], WINDOW)
        gained[1:] = np.where(new[1:], gained[1:], np.minimum(at[1:] - at[:-1], WINDOW))
        share = np.add.reduceat(gained, groups) / self.sizes[item[groups]]
        bounds = np.append(groups, len(item))
        for g in np.flatnonzero(share >= coverage):
            own = slice(bounds[g], bounds[g + 1])
            best = self._occurrence(int(item[groups[g]]), at[own], word[own], found, coverage)
            if best:
                kind, part_found, chosen = best
                begin, end = found.start[word[own][chosen].min()], found.end[word[own][chosen].max() + min(self.sizes[item[groups[g]]], WINDOW) - 1]
                i = row[groups[g]]
                yield i, self.ids[item[groups[g]]], kind, part_found, begin - part.offsets[i], end - part.offsets[i]

    def _occurrence(
        self, item: int, at: np.ndarray, word: np.ndarray, found: Words, coverage: float
    ) -> tuple[str, float, np.ndarray] | None:
        """Kind, share and windows of the item's best occurrence in a text, verbatim ones first.

        Windows at one distance from the item's start belong together.  Words put in or left
        out shift the rest of an occurrence, so windows shifted by less than the item's length
        join it where they cover more of the item and the slots still agree.
        """
        size = self.sizes[item]
        order = np.argsort(word - at, kind="stable")
        shifts, begins = np.unique((word - at)[order], return_index=True)
        places = np.split(order, begins[1:])
        kinds = [self._slots(item, at[p], word[p], found) for p in places]
        agreeing = [i for i, kind in enumerate(kinds) if kind]
        for i in sorted(agreeing, key=lambda i: (kinds[i] != "verbatim", -len(places[i]))):
            chosen, kind = places[i], kinds[i]
            covered = self._covered(size, at[chosen])
            near = np.arange(*np.searchsorted(shifts, [shifts[i] - size + 1, shifts[i] + size]))
            for j in near[np.argsort(np.abs(shifts[near] - shifts[i]), kind="stable")]:
                if covered.all():
                    break
                more = places[j][~covered[at[places[j]][:, None] + np.arange(min(size, WINDOW))].all(axis=1)]
                joined = np.concatenate([chosen, more])
                agreed = self._slots(item, at[joined], word[joined], found) if len(more) else None
                if agreed:
                    chosen, kind, covered = joined, agreed, covered | self._covered(size, at[more])
            if covered.mean() >= coverage:
                return kind, float(covered.mean()), chosen
        kind = self._slots(item, at, word, found)
        return (kind, float(self._covered(size, at).mean()), order) if kind else None

    def _covered(self, size: int, at: np.ndarray) -> np.ndarray:
        """Which of an item's words the windows at ``at`` cover."""
        covered = np.zeros(size, bool)
        covered[at[:, None] + np.arange(min(size, WINDOW))] = True
        return covered

    def _slots(self, item: int, at: np.ndarray, word: np.ndarray, found: Words) -> str | None:
        """``verbatim``, ``changed slots``, or None when one value stands for several."""
        steps = np.arange(min(self.sizes[item], WINDOW))
        theirs = (at[:, None] + steps).ravel()
        slots = self.template[item][theirs] < 64
        pairs = np.unique(
            np.column_stack([self.raw[item][theirs[slots]], found.hashes[(word[:, None] + steps).ravel()[slots]]]), axis=0
        )
        if (pairs[:, 0] == pairs[:, 1]).all():
            return "verbatim"
        return "changed slots" if len(np.unique(pairs[:, 0])) == len(pairs) else None


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Leaked items per document: (doc_id, item_id, kind, share, first_byte, end_byte).

    ``docs`` holds (doc_id, text), ``items`` (item_id, text).
    """
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kinds = [f"{c} {t.schema[c].dataType.simpleString()}" for t, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = ", ".join([*kinds, "kind string, share double, first_byte long, end_byte long"])
    item_type = pa.from_numpy_dtype(np.int64)

    def search(block: int) -> DataFrame:
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        index = ItemIndex(table["item_id"].tolist(), table["text"].tolist())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                rows = list(index.leaks(part, coverage))
                if rows:
                    row, item, kind, share, begin, end = zip(*rows)
                    columns = [part.column("doc_id").take(pa.array(row)), pa.array(item), pa.array(kind)]
                    columns += [pa.array(share), pa.array(begin, item_type), pa.array(end, item_type)]
                    names = ["doc_id", "item_id", "kind", "share", "first_byte", "end_byte"]
                    yield pa.RecordBatch.from_arrays(columns, names)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
