"""Groups and links against a plain version that compares decoded bytes token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from impactlog.llm import queries, token_alignment
from impactlog.llm.bpe import _byte_characters

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTES = {c: b for b, c in enumerate(_byte_characters())}


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))


def plain_groups(text: str | None, first, second) -> list[tuple[list[int], list[int]]]:
    """Groups of ids, found by taking tokens from the side that is behind."""
    if not text:
        return []
    a = [(i, bytes(BYTES[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    piece = second.id_to_piece
    b = [
        (i, bytes([int(piece(i)[3:-1], 16)]) if second.is_byte(i) else piece(i).replace("▁", " ").encode())
        for i in second.encode(text)
    ]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, here, sizes = [], ([], []), [0, 0]
    sides = iter(a), iter(b)
    for _ in range(len(a) + len(b)):
        behind = 0 if sizes[0] <= sizes[1] else 1
        i, token = next(sides[behind])
        here[behind].append(i)
        sizes[behind] += len(token)
        if sizes[0] == sizes[1]:
            groups.append(here)
            here = ([], [])
    return groups


def expected(rows, tokenizers) -> Counter:
    found = [(i, plain_groups(text, *tokenizers)) for i, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for i, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = [sum(len(side[k]) for side in groups) for k in (0, 1)]
        n_best = sum(counts[link] == best[link[1]] for link in links)
        digest = hashlib.sha256(listed.encode()).hexdigest() if groups else ""
        out.append((i, *sizes, len(groups), len(links), n_best, sum(counts[link] for link in links), digest))
    return Counter(out)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_every_document(spark, data_root, tokenizers, dataset):
    docs = spark.read.parquet(str(data_root / dataset / "documents.parquet")).select("doc_id", "text")
    found = queries.tokens_aligned(spark, str(data_root / dataset))
    assert Counter(map(tuple, found.collect())) == expected(docs.collect(), tokenizers)


def test_odd_texts(spark, tokenizers):
    # Texts made up for the test: rare characters, special tokens as text, white space, a rewritten character.
    texts = [None, "", " ", "  two  spaces ", "龘龘 and 𝒳𝒴", "<|endoftext|><s></s>", "a▁b", "é" * 50, "\n\n\t\r\n",
             "👩‍👩‍👧 family", "same text", "same text", "word " * 60_000]
    rows = list(enumerate(texts)) + [(4, texts[4])]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_a int")
    aligned = token_alignment.align_tokens(docs, token_alignment.read_tokenizers())
    for r in aligned.collect():
        groups = plain_groups(texts[r.doc_id], *tokenizers)
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert list(r.links) == [a[-1] << 32 | b[-1] for a, b in groups]
    assert aligned.count() == len(rows)
    assert token_alignment.align_tokens(docs.limit(0), token_alignment.read_tokenizers()).count() == 0


def test_repeated_words_are_encoded_once(tokenizers, monkeypatch):
    aligner = token_alignment.Aligner(token_alignment.read_tokenizers())
    encoded = []

    class Recorder:
        def encode_batch(self, texts, **options):
            encoded.extend(texts)
            return tokenizers[0].encode_batch(texts, **options)

    monkeypatch.setattr(aligner, "a", Recorder())
    monkeypatch.setattr(token_alignment, "REMEMBERED_CHARACTERS", 30)
    # Texts made up for the test; the second batch comes after the words of the first were forgotten.
    for texts in (["the same words " * 500, "words of the same"], ["a remarkably long sentence, the last one"], ["the same"]):
        for text, found in zip(texts, aligner.align(texts)):
            groups = plain_groups(text, *tokenizers)
            assert found[3] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert sum(map(len, encoded)) < 200
