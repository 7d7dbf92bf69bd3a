"""Aligning the tokens of two tokenizers over the same texts.

The first tokenizer reports which characters of the text a token comes from.  These spans are
its coarse cuts.  They do not tell where a token ends inside a character, so there the decoded
bytes since the last sure cut are counted instead.  The second tokenizer's cuts are counted in
decoded bytes throughout, byte fallbacks included, which costs less than asking for its spans.
Places where tokens of both sides end cut a text into the smallest groups of tokens that
cover the same bytes; the two tokens that end there are linked.

Texts are read with a space in front, which the second tokenizer adds by itself.  Null and
empty texts have no tokens, nor have texts that a tokenizer does not give back byte for byte,
because it rewrites some of their characters.  Strings of special tokens are plain text.

Tokens do not reach over a space between two words, so each word is aligned once and
remembered, up to a fixed amount of text.  Vocabularies with such tokens get whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlog.llm.bpe import _byte_characters
from impactlog.llm.texts import slices
from impactlog.sources.written import materialise, small_side

#: A single space with no other white space beside it.
_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
#: Words are forgotten once they have more characters than this together.
REMEMBERED_CHARACTERS = 2_500_000

_ALIGNED = "row long, n_a long, n_b long, n_groups long, groups string, links array<long>"


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level ``tokenizers`` definition (JSON) and a ``sentencepiece`` model, as file contents."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> TokenizerPair:
    """Read both files, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    folder = Path(os.environ.get("TOKENIZER_DIR", "."))
    byte_level, pieces = byte_level or folder / "byte_bpe_50k.json", pieces or folder / "piece_bpe_32k.model"
    return TokenizerPair(Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes())


class TokenBytes:
    """The decoded bytes of every token of a vocabulary, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.tokens = tokens
        #: Tokens that begin inside a character.
        self.inside = np.array([t[:1] >= b"\x80" and t[:1] < b"\xc0" for t in tokens])

    def joined(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])

    def reach_over_spaces(self) -> bool:
        return any(re.search(r"\S ", t.decode(errors="replace")) for t in self.tokens)

    def ends(self, ids: np.ndarray, coarse: np.ndarray) -> np.ndarray:
        """Where tokens end, in bytes: their ``coarse`` end, or counted from the last sure one inside characters."""
        total = np.cumsum(self.sizes[ids])
        sure = np.append(~self.inside[ids[1:]], True)
        last = np.maximum.accumulate(np.where(sure, np.arange(len(ids)), -1))
        return total + np.where(last >= 0, coarse[last] - total[last], 0)


def _decimal_rows(highest: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``highest``, left-aligned with room for one more character, and their number."""
    texts = np.arange(highest + 1).astype("S")
    width = texts.dtype.itemsize
    rows = np.zeros((highest + 1, width + 1), np.uint8)
    rows[:, :width] = texts.view(np.uint8).reshape(-1, width)
    return rows, np.char.str_len(texts)


class Aligner:
    """Both tokenizers and the words aligned so far."""

    def __init__(self, pair: TokenizerPair):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already.
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.a.no_padding()
        self.a.no_truncation()
        self.b = SentencePieceProcessor(model_proto=pair.pieces)
        byte_of = {c: i for i, c in enumerate(_byte_characters())}
        names = {i: t for t, i in self.a.get_vocab(with_added_tokens=True).items()}
        plain = lambda t: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode()
        self.bytes_a = TokenBytes([plain(names.get(i, "")) for i in range(max(names) + 1)])
        piece = lambda i: self.b.id_to_piece(i)
        self.bytes_b = TokenBytes(
            [bytes([int(piece(i)[1:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
             for i in range(self.b.get_piece_size())]
        )
        self.by_words = not (self.bytes_a.reach_over_spaces() or self.bytes_b.reach_over_spaces())
        #: (n_a, n_b, groups, packed links) of words met so far.
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.n_remembered = 0
        self.digits, self.n_digits = _decimal_rows(max(len(self.bytes_a.sizes), len(self.bytes_b.sizes)))

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """(n_a, n_b, n_groups, groups, links) for every text."""
        words = [_BETWEEN_WORDS.split(t) if self.by_words else [t] for t in texts]
        if self.n_remembered > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.n_remembered = 0
        new = [w for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.known]
        self.n_remembered += sum(map(len, new))
        self._learn(new)
        for own in words:
            found = [self.known[w] for w in own]
            if None in found:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
                continue
            n_a, n_b, groups, links = zip(*found)
            links = np.frombuffer(b"".join(links), np.int64)
            yield sum(n_a), sum(n_b), len(links), ";".join(groups), links

    def _learn(self, words: list[str]) -> None:
        """Align new words, each with a space in front, as if they stood in one text.

        Words that are empty or not given back byte for byte are known as None.
        """
        self.known.update(dict.fromkeys(words))
        spaced = [" " + w for w in words]
        coded = zip(words, spaced, self.a.encode_batch(spaced, add_special_tokens=False), self.b.encode(words, num_threads=1))
        good, ids_a, ids_b, spans, data = [], [], [], [], []
        for word, text, one, b in coded:
            a, own = one.ids, text.encode()
            if word and self.bytes_a.joined(a) == own and self.bytes_b.joined(b) == own:
                good.append(word)
                ids_a.append(a)
                ids_b.append(b)
                spans.append(one.offsets)
                data.append(own)
        if not good:
            return
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (ids_a, ids_b))
        # Byte at which each character starts.
        data = np.frombuffer(b"".join(data), np.uint8)
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        before = np.cumsum([0] + [len(w) + 1 for w in good[:-1]])
        last = np.fromiter((end for own in spans for _, end in own), np.int64, len(a)) + np.repeat(before, n_a)
        ends_a, ends_b = self.bytes_a.ends(a, places[last]), np.cumsum(self.bytes_b.sizes[b])
        _, cut_a, cut_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        # Both sides end with every word, so that its last token closes a group.
        closing = np.searchsorted(cut_a, np.cumsum(n_a) - 1)
        links = (a[cut_a] << 32 | b[cut_b]).tobytes()
        groups = self._groups(a, b, cut_a, cut_b, closing)
        bounds = [0, *(8 * (closing + 1)).tolist()]
        own_links = [links[i:j] for i, j in zip(bounds, bounds[1:])]
        self.known.update(zip(good, zip(n_a.tolist(), n_b.tolist(), groups, own_links)))

    def _groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, closing: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for every word, from the ids, the places of the last ones of each group and the words' last groups."""
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        # An id comes after those of its own side before it and all groups' or its group's ids of the other side.
        row_a = at_a + np.append(0, cut_b + 1)[np.searchsorted(cut_a, at_a)]
        row_b = at_b + (cut_a + 1)[np.searchsorted(cut_b, at_b)]
        ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[row_a], ids[row_b] = a, b
        after[row_a[cut_a]], after[row_b[cut_b]] = ord("|"), ord(";")
        after[row_b[cut_b[closing]]] = ord("\n")
        rows = self.digits[ids]
        rows[np.arange(len(ids)), self.n_digits[ids]] = after
        return rows[rows > 0].tobytes().decode().split("\n")[:-1]


@lru_cache(maxsize=1)
def _aligner(pair: TokenizerPair) -> Aligner:
    """The aligner of two tokenizers, built once per worker process, so that later tasks know its words."""
    return Aligner(pair)


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): (row, doc_id, n_a, n_b, n_groups, groups, links).

    ``groups`` lists the ids of both sides group by group, as in ``a1,a2|b1;a3|b2,b3``.  ``links`` holds
    the pairs of tokens that end together, as 2**32 * first id + second id.  ``row`` numbers the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(pair)
        for part in slices(batches):
            texts = part.column("text").fill_null("").to_pylist()
            n_a, n_b, n_groups, groups, links = zip(*aligner.align(texts))
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in links]))).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links)))
            numbers = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)]
            columns = [part.column("row"), part.column("doc_id"), *numbers, pa.array(groups, pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(run, _ALIGNED.replace("row long,", f"row long, doc_id {kind},"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, is_best) over the whole corpus: how often two ids are linked, and whether any other
    first id is linked with the same second one more often."""
    # The outer form keeps Spark from filtering the lists a second time.
    counts = aligned.select(F.explode_outer("links").alias("link")).where("link IS NOT NULL").groupBy("link").count()
    highest = F.max("count").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("is_best", F.col("count") == highest)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, a written table, with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` links are the most frequent ones of their second id, ties included; ``count_sum`` adds
    up the corpus-wide counts of a text's links.
    """
    counts = small_side(materialise(link_counts(aligned), "link-counts"))
    sums = (
        aligned.select("row", F.explode_outer("links").alias("link"))
        .join(counts, "link")
        .groupBy("row")
        .agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    scored = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return scored.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
