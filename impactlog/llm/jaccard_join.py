"""Exact near-duplicate join on word shingles, filtered under two global token orders.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least ``percent``.  Such sets share tokens near the front under *every* order of all
tokens, and the join uses two:

1. By hash.  A document whose front tokens are too rarely found in other documents has no
   partner.  This needs a third of the tokens and drops most documents.
2. By rarity among those left.  Documents become candidates when they share a front token
   at positions that still leave room for enough common tokens.

Candidates must also share a front token in the first order; then the sets are compared.

Large groups of near copies are never expanded into pairs.  Every document is first
compared with one other of its group; only documents that remain unconnected meet the
others that share a token with them.  All links between different groups are found, so
components are exact.  Documents with equal sets form one class from the start.

Words are runs of anything but ASCII white space, with A to Z in lower case.  With fewer
than five words the whole sequence is one shingle.  Null and empty texts have an empty
set, link with nothing and are components of their own.  Tokens are 52-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlog.llm.tables import keep_ids
from impactlog.llm.texts import Slice, mix, powers, slices, words
from impactlog.operators.graph import connected_components
from impactlog.sources.written import materialise, small_side

SHINGLE = 5


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct tokens of all texts, and the first token of each text."""
    found = words(part)
    hashes, n = found.hashes, max(len(found.hashes) - SHINGLE + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(SHINGLE)):
        total += hashes[i : i + n] * factor
    full = found.row[:n] == found.row[SHINGLE - 1 :] if n else np.zeros(0, bool)
    count = np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    own = np.zeros(len(short), np.uint64)
    for i, factor in enumerate(powers(SHINGLE)):
        at = found.first[short] + i
        own += np.where(i < count[short], hashes[np.minimum(at, len(hashes) - 1)] * factor, i) if len(short) else own
    tokens = np.concatenate((mix(total[full]), mix(own ^ np.uint64(0x5BD1E995))))
    row = np.concatenate((found.row[:n][full], short)).astype(np.uint64)
    keys = np.unique(row << np.uint64(52) | tokens >> np.uint64(12))
    first = np.searchsorted(keys, np.arange(len(part) + 1, dtype=np.uint64) << np.uint64(52))
    return (keys & np.uint64((1 << 52) - 1)).astype(np.int64), first


def _sizes_and_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        tokens, first = shingle_sets(part)
        sums = np.zeros((2, len(tokens) + 1), np.uint64)
        for i in range(2):
            np.cumsum(mix(tokens.astype(np.uint64) + np.uint64(i << 60)), out=sums[i, 1:])
        signature = sums[:, first[1:]] - sums[:, first[:-1]]
        columns = [part.column("doc_id"), pa.array(np.diff(first)), *(pa.array(s.view(np.int64)) for s in signature)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "sign_a", "sign_b"])


def _sets(share: float | None = None):
    """A function for ``mapInArrow`` that returns each text's sorted tokens, or the first ``share`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, first = shingle_sets(part)
            if share is not None:
                size = np.diff(first)
                front = np.arange(len(tokens)) - np.repeat(first[:-1], size)
                keep = front < np.repeat(np.ceil(size * share) + 1, size)
                first = np.concatenate(([0], np.cumsum(keep)))[first]
                tokens = tokens[keep]
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "tokens"])

    return run


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The fewest common tokens with which sets of these sizes can link."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) as (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest ``doc_id`` reachable by links.  Ids are integers and
    expected to be unique; a null id is a component of its own without id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sized = materialise(
        docs.mapInArrow(_sizes_and_signatures, "doc_id long, size long, sign_a long, sign_b long"), "shingle-sizes"
    )
    signs = ["size", "sign_a", "sign_b"]
    classes = sized.where("size > 0 and doc_id is not null").groupBy(*signs).agg(F.min("doc_id").alias("rep"))
    reps = materialise(classes.select(F.col("rep").alias("doc_id"), "size"), "shingle-classes")

    links = _links(docs, reps, percent)
    linked = connected_components(
        links, links.select(F.explode(F.array("a", "b")).alias("node"))
    ).select(F.col("node").alias("rep"), F.col("component").alias("linked_to"))
    groups = classes.join(linked, "rep", "left").select(*signs, F.coalesce("linked_to", "rep").alias("group"))
    return (
        sized.join(groups, signs, "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with all columns, reduced to the smallest ``doc_id`` of every component.

    Rows without id stay; of rows that repeat an id one stays.
    """
    found = materialise(near_duplicates(docs, percent).select("doc_id", "component_id"), "shingle-components")
    kept = docs.join(small_side(found.where("doc_id <> component_id").select("doc_id").distinct()), "doc_id", "left_anti")
    again = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = materialise(again, "repeated-ids")
    if again.isEmpty():
        return kept.select(docs.columns)
    single = kept.join(small_side(again), "doc_id", "left_anti")
    return single.unionByName(kept.join(small_side(again), "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def _links(docs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents with different sets that connect all components."""
    # A linked set of n tokens shares at least percent * n of them.  Of its first
    # (1 - percent) * n + extra * n tokens by hash, at least about extra * n are common.
    loss, extra = 1 - percent / 100, 0.1
    fronts = docs.mapInArrow(_sets(loss + extra), "doc_id long, tokens array<bigint>")
    shared = _shared_tokens(fronts.select("doc_id", F.explode("tokens").alias("token")))
    # The partner may be smaller by ``percent``, and so may its front.
    enough = F.col("shared") >= F.greatest(F.lit(1), F.floor(F.col("size") * extra * percent / 100))
    alive = shared.groupBy("doc_id").agg(F.count("*").alias("shared")).join(reps, "doc_id").where(enough)
    alive = materialise(alive.select("doc_id", "size"), "shingle-candidates")

    sets = materialise(
        keep_ids(docs, alive).mapInArrow(_sets(), "doc_id long, tokens array<bigint>"), "shingle-sets"
    )
    common = _shared_tokens(sets.select("doc_id", F.explode("tokens").alias("token")))
    by_rarity = Window.partitionBy("doc_id").orderBy("copies", "token")
    ranked = common.withColumn("at", F.row_number().over(by_rarity)).withColumn(
        "shared", F.count("*").over(Window.partitionBy("doc_id"))
    )
    # Tokens found nowhere else come first; ``left`` counts a token and those after it.
    fronts = (
        ranked.join(alive, "doc_id")
        .withColumn("left", F.col("shared") - F.col("at") + 1)
        .where(F.col("left") >= F.ceil(F.col("size") * percent / 100 - 1e-9))
        .select("token", "doc_id", "size", "left")
    )
    fronts = materialise(fronts, "shingle-fronts")

    # First one partner per document: the smallest id with which it shares most front tokens.
    leaders = fronts.groupBy("token").agg(F.min("doc_id").alias("leader"))
    nearest = (
        fronts.join(leaders, "token")
        .where("leader < doc_id")
        .groupBy("doc_id", "leader")
        .agg(F.count("*").alias("n"))
        .groupBy("doc_id")
        .agg(F.min_by("leader", F.struct(-F.col("n"), F.col("leader"))).alias("leader"))
    )
    star = materialise(_similar(nearest.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")), sets, percent), "shingle-stars")

    # A document's label is its leader's leader; equal labels are connected for certain.
    step = star.select(F.col("b").alias("doc_id"), F.col("a").alias("label"))
    jump = step.join(step.select(F.col("doc_id").alias("label"), F.col("label").alias("top")), "label", "left")
    jump = jump.select("doc_id", F.coalesce("top", "label").alias("label"))
    known = fronts.join(jump, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    per_label = known.groupBy("token", "label").agg(F.count("*").alias("n"))
    mixed = (
        per_label.groupBy("token")
        .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
        .where("labels > 1")
        .drop("labels")
    )
    known = materialise(known.join(mixed, "token"), "shingle-open")
    x, y = known.where("label <> main").alias("x"), known.alias("y")
    fits = _least_overlap(F.col("x.size"), F.col("y.size"), percent)
    across = (
        x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.col("x.label") != F.col("y.label"))
            & (F.col("x.left") >= fits)
            & (F.col("y.left") >= fits),
        )
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )
    return star.unionByName(_similar(across, sets, percent))


def _shared_tokens(tokens: DataFrame) -> DataFrame:
    """The rows (doc_id, token) whose token occurs in several documents, with the number of ``copies``."""
    tokens = tokens.repartition("token")
    copies = tokens.groupBy("token").agg(F.count("*").alias("copies")).where("copies > 1")
    return tokens.join(copies, "token")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets share a front token by hash and are similar enough."""
    size = lambda side: F.size(f"{side}_tokens")
    front = lambda side: F.slice(f"{side}_tokens", 1, (F.ceil(size(side) * (100 - percent) / 100) + 1).cast("int"))
    joined = pairs
    for side in "ab":
        joined = joined.join(sets.select(F.col("doc_id").alias(side), F.col("tokens").alias(f"{side}_tokens")), side)
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (
        joined.where(F.arrays_overlap(front("a"), front("b")))
        .where(100 * common >= percent * (size("a") + size("b") - common))
        .select("a", "b")
    )
