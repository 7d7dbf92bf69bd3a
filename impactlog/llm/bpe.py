"""Byte-pair encoding of texts with a published vocabulary, and decoding.

A word is encoded without replaying merges.  An Aho-Corasick automaton finds the tokens
that start at each place; the longest is taken if it may follow the token before it, else
a shorter one, and a place from which no token fits is never tried again.  Two tokens may
stand side by side if no merge joins them at any stage of their own making, which is
worked out once per pair.  That gives exactly the tokens of the merge procedure in
linear time.  Encoded words are remembered up to a fixed number.

Decoding copies token strings out of one byte array by an offset table.

Supported are ``tokenizers`` files of the kind: NFC, white space to one space and lower
case; a split pattern whose matches are kept; byte-level characters; word-end suffix; no
decoder (tokens joined by spaces).  Null and empty texts have no tokens and decode to an
empty text.  Special token strings inside a text become their ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from impactlog.llm.texts import slices

WORD_END = "\ue000"
REMEMBERED_WORDS = 400_000


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where visible, else one from 256 up."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class WordCodec(dict):
    """Encoder and decoder; as a mapping it holds the packed ids of words met so far."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        splitter = parts["pre_tokenizer"]["pretokenizers"][0]
        if parts["decoder"] is not None or not suffix or not splitter["invert"]:
            raise ValueError("this kind of tokenizer file is not supported")
        own = lambda t: t[: -len(suffix)] + WORD_END if t.endswith(suffix) and t != suffix else t
        vocabulary = {own(t): i for t, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.pattern = regex.compile(splitter["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.characters = _byte_characters()

        self.joined: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(own, pair if isinstance(pair, list) else pair.split(" "))
            ids = vocabulary[left], vocabulary[right]
            self.joined[ids] = rank
            self.made_from.setdefault(vocabulary[left + right], (rank, *ids))
        self.side_by_side: dict[tuple[int, int], bool] = {}

        self.finder = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in special:
                self.finder.add_word(token, (i, len(token)))
        self.finder.make_automaton()

        strings = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in special.items()}
        table = [(" " + strings.get(i, "")).encode() for i in range(max(strings) + 1)]
        self.token_sizes = np.array([len(t) for t in table])
        self.token_starts = np.concatenate(([0], np.cumsum(self.token_sizes)[:-1]))
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the merge procedure leaves these two tokens side by side."""
        known = self.side_by_side.get((left, right))
        if known is not None:
            return known
        a, b, a_used, b_used = left, right, np.inf, np.inf
        fits = True
        while fits:
            rank = self.joined.get((a, b))
            if rank is not None and rank < a_used and rank <= b_used:
                fits = False
                break
            made_a, made_b = self.made_from.get(a), self.made_from.get(b)
            if made_a and (not made_b or made_a[0] > made_b[0]):
                a_used, a = made_a[0], made_a[2]
            elif made_b:
                b_used, b = made_b[0], made_b[1]
            else:
                break
        self.side_by_side[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        text = "".join([self.characters[b] for b in word.encode()]) + WORD_END
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, token in self.finder.iter(text):
            starts[end - token[1] + 1].append(token)
        place, path, left = 0, [], [starts[0].copy()]
        closed = set()
        while place < len(text):
            if left[-1]:
                token = left[-1].pop()
                after = place + token[1]
                if after in closed or (path and not self.may_follow(path[-1][0], token[0])):
                    continue
                path.append(token)
                place = after
                left.append(starts[place].copy() if place < len(text) else [])
            else:
                if not path:
                    raise ValueError("the vocabulary does not cover every byte")
                closed.add(place)
                left.pop()
                place -= path.pop()[1]
        return [token for token, _ in path]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        packed = np.array(self.encode_word(word), "<u4").tobytes()
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers."""
        if self.special_pattern is not None and "<" in text:
            parts = self.special_pattern.split(text)
            return b"".join([self.special.get(p) or self._encode_plain(p) for p in parts if p])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing goes character by character: a final sigma is not special.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        """The tokens' strings joined by spaces, in UTF-8."""
        ids = np.frombuffer(packed, "<u4")
        if not len(ids):
            return b""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.token_starts[ids] - (ends - sizes), sizes)
        return self.token_bytes[np.arange(ends[-1]) + shift][1:].tobytes()


def read_definition(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    return (Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text("utf-8")


@lru_cache(maxsize=2)
def codec(definition: str) -> WordCodec:
    """The codec of a tokenizer file's content, built once per worker process."""
    return WordCodec(definition)


def encode_texts(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, ids), with ``decoded`` on request.

    ``definition`` is the content of the tokenizer file; ``ids`` holds packed little-endian
    unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for part in slices(batches):
            ids = [own.encode(part.text(i).decode("utf-8", "replace")) for i in range(len(part))]
            columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([own.decode(x) for x in ids], pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary" + ", decoded string" * decode)
