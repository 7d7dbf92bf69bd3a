"""Jobs over a data folder, one per operator.

Each takes ``(spark, data_dir)``, reads its whole tables and returns one row per input
row (or per query, for searches) with compact columns; the operators themselves have the
fuller results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlog.llm import bpe, decontamination, html_extraction, jaccard_join, language_id, license_scan, quality, quality_rules, repeated_passages, token_alignment, toxicity, vector_search
from impactlog.llm.folds import fold, sample_labels
from impactlog.sources.tables import read_table
from impactlog.sources.written import materialise

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
LEARNING_FOLDS = 5
#: Documents labelled as good that stand for trusted text.
TRUSTED_DOCUMENTS = 200_000


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), LEARNING_FOLDS) == 0, F.lit(False))
    models = language_id.fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "cost", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of a fifth of the ids are held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), LEARNING_FOLDS) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every fiftieth vector its ``k`` most similar others, on components rounded down to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("vector"),
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("id").isNotNull() & usable).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    )
    found = vector_search.nearest_vectors(vectors.where("id % 50 = 0"), vectors, k)
    return found.select(F.col("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in a document, with its Dice coefficient."""
    docs = read_table(spark, data_dir, "documents")
    return license_scan.scan_licenses(docs, license_scan.known_notices(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text.

    ``tokenizer`` is the vocabulary file; by default ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    coded = bpe.encode_texts(read_table(spark, data_dir, "documents"), bpe.read_definition(tokenizer), decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, verbatim or with other slot values."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur twice are gone."""
    cut = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    # A passage may end inside a character; what is left of it shows as a replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple counts of every document and whether it is kept, against documents labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    trusted = sample_labels(good, "quality", TRUSTED_DOCUMENTS)
    return quality_rules.judge_texts(read_table(spark, data_dir, "documents"), trusted)


def tokens_aligned(
    spark: SparkSession, data_dir: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups.

    The tokenizer files default to those that ``token_alignment.read_tokenizers`` names.
    """
    pair = token_alignment.read_tokenizers(byte_level, pieces)
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    compact = aligned.withColumn("groups_sha256", digest).drop("groups")
    scored = token_alignment.score_links(materialise(compact, "aligned-tokens"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
