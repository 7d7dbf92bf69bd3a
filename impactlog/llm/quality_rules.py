"""Quality rules for texts: simple counts, and likeness to trusted texts.

The second rule compares two multinomials over hashed n-grams, one of trusted documents and
one of the whole corpus.  A text's ``likeness`` is the mean log-likelihood ratio of its
n-grams; junk is made of n-grams that trusted texts hardly have, so it falls below zero.

* n-grams are single tokens and pairs of neighbours, in lower case.  A token is a run of letters
  and digits or a run of other visible characters.
* They are counted in hash buckets, whose number grows with the square root of the corpus, as
  vocabularies do: 16 million for 100 TB.  Every executor gets one number for each.
* Ratios are whole numbers of 2**-20, so that a text's sum, and the verdict on it, are exact.

Everything is made of built-in functions.  A null text counts as empty, has no words and is
not kept.  Repeated rows are judged alike and all returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlog.sources.written import materialise, small_side

#: Fewest words of a text that is kept, and the largest share of them in repeated stretches, in percent.
MIN_WORDS = 50
MAX_REPEATED = 50
#: Least mean log-likelihood ratio of a text that is kept.
MIN_LIKENESS = -0.1

_SPACE = r"[\x20\x09-\x0D]+"
_OTHER_THAN_SYMBOLS = r"[^#*$%&|<>]+"
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
_SCALE = 1 << 20


def _with_next(array: str, function: Callable[[Column, Column], Column]) -> Column:
    """``function(x, next x)`` for every element of a column; after the last comes null."""
    return F.zip_with(array, F.slice(array, 2, F.greatest(F.size(array), F.lit(1))), function)


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, and five whole numbers) for the rows of ``docs``.

    ``n_words`` words between white space with ``word_chars`` characters, ``n_symbols`` characters
    that markup and tables are made of, ``n_dup_lines`` lines with a word that an earlier line
    equals, and ``n_repeat_words`` words inside a stretch of three that occurs again.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        "text",
        F.array_remove(F.split(text, _SPACE, -1), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, _OTHER_THAN_SYMBOLS, "")).alias("n_symbols"),
    )
    stretches = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = split.withColumn("stretches", F.slice(stretches, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Most texts repeat nothing; only the others are sorted, so that equal stretches become neighbours.
    repeats = F.size(F.array_distinct("stretches")) < F.size("stretches")
    placed = F.transform("stretches", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    ordered = hashed.withColumn("ordered", F.when(repeats, F.sort_array(placed)).otherwise(F.slice(placed, 1, 0)))
    same = ordered.withColumn("same", _with_next("ordered", lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))))
    again = lambda s, k: F.get("same", k) | F.coalesce(F.get("same", k - 1), F.lit(False))
    places = F.array_compact(F.transform("ordered", lambda s, k: F.when(again(s, k), s["place"])))
    # In order of place, each stretch adds the words up to the next one, three at most.
    covered = _with_next("places", lambda place, after: F.least(after - place, F.lit(3)))
    return same.withColumn("places", F.sort_array(places)).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def _with_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with the hash buckets of its n-grams, in place of ``text``, as list column ``ngrams``."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")
    pairs = _with_next("tokens", lambda a, b: bucket(a, F.coalesce(b, F.lit("\n"))))
    grams = F.concat(F.transform("tokens", lambda t: bucket(t)), pairs)
    return docs.withColumn("tokens", tokens).withColumn("ngrams", grams).drop("tokens", "text")


def bucket_count(docs: DataFrame) -> int:
    """Hash buckets for a corpus: the power of two above the square root of its bytes, 4096 at least."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(12, int(size**0.5).bit_length())


def fit_likeness(docs: DataFrame, trusted: DataFrame, buckets: int) -> Column:
    """The log-likelihood ratios of all buckets in order, as a constant array, counted over all of ``docs``.

    ``trusted`` holds the ids of trusted documents in ``doc_id``.  Counts start at one in both multinomials.
    """
    marks = small_side(trusted.select("doc_id").distinct().withColumn("target", F.lit(1)))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    # The outer form keeps Spark from adding a filter that finds all n-grams a second time.
    grams = _with_ngrams(marked, buckets).select(F.explode_outer("ngrams").alias("bucket"), "target")
    found = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("target").alias("target"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = materialise(every.join(found, "bucket", "left").fillna(0, ["raw", "target"]), "ngram-counts")
    share = lambda name: F.log((F.col(name) + 1) / (counts.agg(F.sum(name)).scalar() + buckets))
    ratio = F.round((share("target") - share("raw")) * _SCALE).cast("int").alias("ratio")
    in_order = F.sort_array(F.collect_list(F.struct("bucket", "ratio")))
    listed = F.array_join(F.transform(in_order, lambda x: x["ratio"].cast("string")), ",")
    return F.split(F.lit(counts.select("bucket", ratio).agg(listed).first()[0]), ",").cast("array<int>")


def judge_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its counts, ``likeness``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or more than half of them repeated; the
    others are kept if their ``likeness`` is at least ``MIN_LIKENESS``.  It is null without tokens.
    Other columns of ``docs`` do not matter and are not returned.
    """
    buckets = bucket_count(docs)
    ratios = fit_likeness(docs, trusted, buckets)
    total = F.aggregate("ngrams", F.lit(0).cast("long"), lambda total, bucket: total + F.get(ratios, bucket))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = _with_ngrams(text_counts(docs), buckets).withColumns(
        {"likeness": F.when(F.size("ngrams") > 0, total / F.size("ngrams") / _SCALE), "base_failed": failed}
    )
    alike = F.coalesce(F.col("likeness") >= MIN_LIKENESS, F.lit(False))
    # Written, since a filter on the verdict would otherwise repeat the work inside its condition.
    return materialise(judged.withColumn("kept", ~F.col("base_failed") & alike).drop("ngrams"), "judged-texts")
