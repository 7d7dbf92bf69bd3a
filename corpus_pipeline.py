"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on everything the stage before kept and
returns a DataFrame, which is written as Parquet and read again for the next.  All but the
last keep the columns of the input documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impactlog.llm import bpe, decontamination, jaccard_join, quality, repeated_passages
from impactlog.sources.tables import read_table
from impactlog.sources.written import materialise, small_side


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn quality from the labels and drop the documents that the model rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that still occur more than once out of the texts.

    Those of 400 bytes go as well, for text with long words or without spaces.
    """
    return repeated_passages.strip_repeats(docs, n_words=51)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(small_side(materialise(leaks, "leaked-ids")), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (doc_id, ids, decoded)."""
    return bpe.encode_texts(docs, bpe.read_definition(), decode=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
