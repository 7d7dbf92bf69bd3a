"""Counts against a plain Python version, and verdicts on small corpora made for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from impactlog.llm import quality_rules, queries

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    find = lambda part: re.findall(r"[^\x20\x09-\x0D]+", part)
    words = find(text)
    threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(threes)
    covered = {i + j for i, three in enumerate(threes) if times[three] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if find(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_counts_of_whole_texts(spark, data_root, dataset):
    docs = spark.read.parquet(str(data_root / dataset / "documents.parquet"))
    judged = queries.documents_judged(spark, str(data_root / dataset)).collect()
    texts = Counter((r.doc_id, *counts_of(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, *(r[c] for c in COUNTS)) for r in judged) == texts
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_odd_texts_and_other_columns(spark):
    # Texts made up for the test: repeats that overlap, characters of four bytes, white space of every kind.
    long_text = " ".join(f"w{i % 7000}" for i in range(200_000))
    texts = [None, "", " \t\n", "a a a a a", "x y z\nx y z\n\n x y z", "𝒳 é ü <b>|</b>", "a\x0bb\x0cc\rd", "a b", long_text]
    rows = [(i, t, "taken", 7) for i, t in enumerate(texts)] + [(3, texts[3], "taken", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, ngrams int")
    judged = quality_rules.judge_texts(docs, docs.select("doc_id")).collect()
    assert sorted((r.doc_id, *(r[c] for c in COUNTS)) for r in judged) == sorted((i, *counts_of(t)) for i, t, *_ in rows)
    assert not any(r.kept for r in judged if r.doc_id < 3)
    assert quality_rules.judge_texts(docs.limit(0), docs.select("doc_id")).count() == 0


def test_junk_is_told_from_good_text(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    judged = queries.documents_judged(spark, str(data_root / "sf0.01")).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1


def test_likeness_is_the_mean_ratio_of_ngrams(spark):
    good = [(i, f"calm sea {i} under a clear sky") for i in range(20)]
    docs = spark.createDataFrame(good + [(99, "&& $$ && $$ && $$")], "doc_id long, text string")
    judged = quality_rules.judge_texts(docs, docs.where("doc_id < 20").select("doc_id"))
    likeness = {r.doc_id: r.likeness for r in judged.collect()}
    assert likeness[99] < -0.5 and all(likeness[i] > -0.1 for i in range(20))
