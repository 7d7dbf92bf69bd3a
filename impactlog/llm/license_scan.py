"""Scan texts for licence notices by the Dice coefficient over word bigrams.

Each line of a text, each block between blank lines and the whole text are passages.  A
passage is reduced to lower-case words, and its bag of word bigrams is compared with
those of every notice: ``2 * shared / (passage + notice)``.  Two bags can only reach a
coefficient when their sizes are close, so a passage whose length suits no notice is
dropped before its bigrams are made; so is a text without any of the words that a match needs.  Everything is built-in functions and joins.

Notices inside longer lines or paragraphs are found by word windows of each notice's size
that start at a shared bigram.  Of overlapping windows the best counts; its passage is given
as lower-case words, unless a line, block or text that holds it was found already.

A passage gives its best notice (ties: smallest identifier).  Null and empty texts, and
passages of fewer than two words, give no rows; repeated passages of a text count once,
repeated documents each give their own rows.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.llm.license_texts import NOTICES


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), "")


def _bigrams(words: Column) -> Column:
    """Hashes of neighbouring words; ``words`` holds two at least."""
    count = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b))


def _telling_words(notices: list[list[str]], threshold: float) -> set[str]:
    """Words of which every passage that reaches the threshold has at least one.

    Such a passage has ``threshold / (2 - threshold)`` of a notice's bigrams at least, so it
    cannot lack all of a few words that touch more than the rest.  Long words are taken first.
    """
    telling = set()
    for words in notices:
        pairs = list(zip(words, words[1:]))
        needed = math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if len(pairs) < needed or not pairs:
                break
            telling.add(word)
            pairs = [p for p in pairs if word not in p]
    return telling


def known_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license, notice)."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _embedded(texts: DataFrame, known: DataFrame, threshold: float, longest: int) -> DataFrame:
    """Notices within ``texts`` (doc_id, row, text): (doc_id, row, text_id, passage, license, score).

    Hits and windows are gathered by stretches of a text as long as a notice, each also in the
    stretches next to it where it can matter, so that no list grows with the text.  ``longest``
    is the size of the longest notice.
    """
    words = texts.select("doc_id", "row", "row.text_id", F.explode(F.array(_words(F.col("text")))).alias("words")).where(F.size("words") > 1)
    hits = (
        words.select("text_id", F.posexplode(_bigrams(F.col("words"))).alias("pos", "gram"))
        .join(F.broadcast(known), "gram")
        .withColumn("home", F.floor(F.col("pos") / F.col("notice_size")))
        .withColumn("stretch", F.explode(F.array(F.col("home"), F.col("home") - 1)))
        .groupBy("text_id", "license", "notice_id", "notice_size", "stretch")
        .agg(F.array_sort(F.collect_set(F.struct("pos", "gram", "notice_count"))).alias("hits"))
        .where(F.size("hits") >= F.col("notice_size") * threshold / (2 - threshold))
    )

    def shared(near: Column) -> Column:
        grams = F.array_distinct(F.transform(near, lambda x: F.struct(x.gram.alias("gram"), x.notice_count.alias("most"))))
        times = lambda g: F.size(F.filter(near, lambda x: x.gram == g.gram)).cast("long")
        return F.aggregate(grams, F.lit(0).cast("long"), lambda total, g: total + F.least(times(g), g.most))

    inside = lambda x: (x.pos >= F.col("hit.pos")) & (x.pos < F.col("hit.pos") + F.col("notice_size"))
    size = F.col("last") - F.col("hit.pos") + 1
    windows = (
        hits.select("*", F.explode("hits").alias("hit"))
        .where(F.floor(F.col("hit.pos") / F.col("notice_size")) == F.col("stretch"))
        .select("text_id", "license", "notice_size", "hit", F.explode(F.array(F.filter("hits", inside))).alias("near"))
        .where(F.size("near") >= F.col("notice_size") * threshold / (2 - threshold))
        .withColumn("last", F.element_at("near", -1).pos)
        .withColumn("score", 2 * shared(F.col("near")) / (size + F.col("notice_size")))
        .where(F.col("score") >= threshold)
        .withColumn("home", F.floor(F.col("hit.pos") / longest))
        .withColumn("stretch", F.explode(F.array(F.col("home") - 1, F.col("home"), F.col("home") + 1)))
        .groupBy("text_id", "stretch")
        .agg(F.collect_set(F.struct((-F.col("score")).alias("rank"), F.col("hit.pos").alias("first"), "last", "license")).alias("all"))
    )
    better = lambda a: F.exists("all", lambda b: (b < a) & (b["first"] <= a["last"]) & (a["first"] <= b["last"]))
    own = lambda a: F.floor(a["first"] / longest) == F.col("stretch")
    best = windows.select("text_id", F.explode(F.filter("all", lambda a: own(a) & ~better(a))).alias("w"))
    passage = F.array_join(F.slice("words", F.col("w.first") + 1, F.col("w.last") - F.col("w.first") + 2), " ")
    return words.join(best, "text_id").select("doc_id", "row", "text_id", passage.alias("passage"), "w.license", (-F.col("w.rank")).alias("score")).distinct()


def scan_licenses(docs: DataFrame, notices: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): (doc_id, passage, license, score).

    ``notices`` (license, notice) is a curated list of some dozens or hundreds; only
    passages that reach ``threshold`` are returned.
    """
    # A bag of n bigrams can reach the threshold only against n * t / (2 - t) to n * (2 - t) / t others.
    least, most = threshold / (2 - threshold), (2 - threshold) / threshold
    listed = [row.words for row in notices.select(_words(F.col("notice")).alias("words")).collect()]
    telling = reduce(or_, [F.contains("lower", F.lit(w)) for w in sorted(_telling_words(listed, threshold))], F.lit(False))
    known = (
        notices.select("license", F.xxhash64("notice").alias("notice_id"), _words(F.col("notice")).alias("words"))
        .where(F.size("words") > 1)
        .select("license", "notice_id", (F.size("words") - 1).alias("notice_size"), F.explode(_bigrams(F.col("words"))).alias("gram"))
        .groupBy("license", "notice_id", "notice_size", "gram")
        .agg(F.count("*").alias("notice_count"))
    )
    bounds = known.agg(F.min("notice_size") * least, F.max("notice_size") * most, F.max("notice_size")).first()
    if bounds[0] is None:
        bounds = (1.0, 0.0, 1)
    passages = F.array_distinct(F.concat(F.split("text", r"\n"), F.split("text", r"\n[ \t\r]*\n\s*"), F.array("text")))
    # Each explode of a one-element array makes its value a column, so that it is worked out once.
    row = F.struct(F.monotonically_increasing_id().alias("number"), F.xxhash64("text").alias("text_id"))
    texts = (
        docs.where("text is not null")
        .select("doc_id", row.alias("row"), "text", F.explode(F.array(F.lower("text"))).alias("lower"))
        .where(telling)
    )
    sized = (
        texts.select("doc_id", "row", F.explode(passages).alias("passage"))
        .select("*", F.explode(F.array(_words(F.col("passage")))).alias("words"))
        .withColumn("size", F.size("words") - 1)
        .where(F.col("size").between(F.greatest(F.lit(1.0), F.lit(bounds[0])), F.lit(bounds[1])))
    )
    found = (
        sized.select("doc_id", "row", "passage", "size", F.explode(_bigrams(F.col("words"))).alias("gram"))
        .join(F.broadcast(known), "gram")
        .where(F.col("size").between(F.col("notice_size") * least, F.col("notice_size") * most))
        .groupBy("doc_id", "row", "passage", "size", "license", "notice_id", "notice_size", "gram")
        .agg(F.least(F.count("*"), F.first("notice_count")).alias("shared"))
        .groupBy("doc_id", "row", "passage", "size", "license", "notice_id", "notice_size")
        .agg(F.sum("shared").alias("shared"))
        .select("doc_id", "row", "passage", "license", (2 * F.col("shared") / (F.col("size") + F.col("notice_size"))).alias("score"))
        .where(F.col("score") >= threshold)
    )
    best = F.min_by(F.struct("license", "score"), F.struct(-F.col("score"), F.col("license")))
    whole = found.groupBy("doc_id", "row", "passage").agg(best.alias("best"))
    covered = whole.select(F.col("row.text_id").alias("text_id"), F.array_join(_words(F.col("passage")), " ").alias("whole")).distinct()
    embedded = _embedded(texts, known, threshold, bounds[2])
    same = F.contains("whole", "passage") | F.contains("passage", "whole")
    embedded = embedded.join(covered, (embedded.text_id == covered.text_id) & same, "left_anti")
    return whole.select("doc_id", "passage", "best.license", "best.score").unionByName(embedded.drop("row", "text_id"))
