"""The prefix trie of a set of conversations, with totals of every subtree.

Conversations that begin with the same turns (role and text) share nodes, so the trie shows how
much of a corpus a model would read again and again, and where conversations fork.

Totals go up the trie by time-forward processing.  Nodes are sorted from the deepest level up,
which Spark does on disk where they do not fit in memory, and every node leaves its totals for
its parent, which comes later.  Only the totals of one level wait at a time.

* Nodes with few conversations form shards: each subtree below a common node is one.
* The common nodes, each with more conversations than the square root of all turns and hence
  fewer than that root themselves, are processed last, after the totals of the shards' roots.

A null role or text counts as empty.  Turns are ordered by ``turn``, null first, and those with
the same number by a hash of what they say.  Rows without a conversation id are left out.
Turns are compared by 96-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlog.operators.sequence import DEFAULT_ROWS_PER_TASK, ordered_neighbours, ordered_pieces
from impactlog.sources.written import materialise, small_side

#: Ids of conversations that end at one node are put together in runs of so many.
IDS_PER_RUN = 1 << 16

_ROOT = 0
_KEY = "decimal(38,0)"
_NODE = ["key", "parent", "depth", "conv_id", "n_convs", "n_words"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, first, second, n_words): what each turn says as two hashes, and its number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), ""))
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(text, role).alias("second"),
        words.cast("long").alias("n_words"),
    )


def place_turns(digests: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """``digests`` with each turn's place in its conversation, from 0, and the running sum of its hashes as ``key``."""
    # Hashed with its place, a turn counts differently wherever it stands, so the sum names the whole prefix.
    high, low = F.xxhash64("first", "seq_index"), F.xxhash64("second", "seq_index").bitwiseAND(0xFFFFFFFF)
    mark = high.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + low.cast("decimal(10,0)")
    # Turns that are equal in everything still need an order of their own; null numbers come first.
    numbered = digests.withColumn("copy", F.monotonically_increasing_id())
    order = ["turn", "first", "second", "copy"]
    placed = ordered_neighbours(numbered, ["conv_id"], order, running=mark, rows_per_task=rows_per_task)
    return placed.select(
        *digests.columns,
        F.col("seq_index").alias("place"),
        "is_last",
        F.col("running_sum").cast(_KEY).alias("key"),
        (F.col("running_sum") - mark).cast(_KEY).alias("parent"),
    )


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes from the deepest level up, each with totals so far; returns them with whole totals and ``parent_conv_id``.

    A node is returned when its parent comes; those whose parent is elsewhere come last, without it.
    """
    waiting: dict = {}
    names = [*_NODE, *_TOTALS, "parent_conv_id"]
    schema = None

    def rows(nodes: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*nodes), schema)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([*batch.select(names[:-1]).schema, pa.field("parent_conv_id", pa.int64())])
        done = []
        for node in zip(*(batch.column(n).to_pylist() for n in names[:-1])):
            key, parent, depth, conv_id, n_convs, n_words, n_children, n_leaves, saved = node
            children = waiting.pop(key, ())
            for child in children:
                done.append((*child, conv_id))
                n_leaves += child[7]
                saved += child[8]
            n_children += len(children)
            whole = (*node[:6], n_children, n_leaves if n_children else 1, saved + (n_convs - 1) * n_words)
            waiting.setdefault(parent, []).append(whole)
        if done:
            yield rows(done)
    left = [(*node, None) for nodes in waiting.values() for node in nodes]
    for i in range(0, len(left), 10_000):
        yield rows(left[i : i + 10_000])


_PASSED = (
    f"key {_KEY}, parent {_KEY}, depth long, conv_id long, n_convs long, n_words long, "
    "n_children long, n_leaves long, saved_tokens long, parent_conv_id long"
)


def _subtree_totals(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``nodes`` with the totals of their subtrees and the smallest conversation of their parent."""
    common = F.col("n_convs") > F.lit(float(places.count() ** 0.5))
    top = materialise(nodes.where(common | (F.col("depth") == 0)), "common-prefixes")
    top_keys = small_side(top.select("key"))
    # A shard is named after the first node of a conversation that is not common.
    shards = places.join(top_keys, "key", "left_anti").groupBy("conv_id").agg(F.min_by("key", "place").alias("shard"))
    none = [F.lit(0).cast("long").alias(name) for name in _TOTALS]
    below = (
        nodes.join(top_keys, "key", "left_anti")
        .join(shards, "conv_id")
        .repartition("shard")
        .sortWithinPartitions(F.desc("depth"))
        .select(*_NODE, *none)
        .mapInArrow(_pass_up, _PASSED)
    )
    below = materialise(below, "shard-totals")
    roots = below.where("parent_conv_id IS NULL")
    sums = roots.groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    above = top.join(sums, "key", "left").fillna(0, _TOTALS).repartition(1).sortWithinPartitions(F.desc("depth"))
    above = materialise(above.select(*_NODE, *_TOTALS).mapInArrow(_pass_up, _PASSED), "common-totals")
    owners = small_side(above.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    hung = roots.drop("parent_conv_id").join(owners, "parent")
    return above.unionByName(below.where("parent_conv_id IS NOT NULL")).unionByName(hung)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its runs of ids, which come one after the other."""
    key, digest = None, None
    for batch in batches:
        keys, hashes = [], []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                keys.append(key)
                hashes.append(digest.hexdigest())
            key, digest = k, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.decimal128(38, 0)), pa.array(hashes, pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.decimal128(38, 0)), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the sorted, comma-joined ids of the conversations that end at a node."""
    pieces = materialise(ordered_pieces(ends, ["key", "conv_id"], IDS_PER_RUN), "conversation-ends")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = pieces.groupBy("key", "_piece").agg(ids.alias("ids"))
    ordered = runs.repartition("key").sortWithinPartitions("key", "_piece").select("key", "ids")
    return ordered.mapInArrow(_digest_ids, f"key {_KEY}, ends_sha256 string")


def prefix_trie(digests: DataFrame, members: DataFrame | None = None, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) down.

    ``digests`` comes from ``turn_digests``; ``members`` may name further conversations, without
    turns, in ``conv_id``.  Columns: conv_id, the smallest conversation that begins so; depth;
    parent_conv_id, the parent's; n_convs; n_children; n_leaves, the subtree's nodes without children;
    saved_tokens, words in the subtree that need not be read again when a beginning is read once;
    ends_sha256, a digest of the conversations that end there.  No rows without conversations.
    """
    places = materialise(place_turns(digests, rows_per_task), "placed-turns")
    everyone = places.where("place = 0").select("conv_id")
    everyone = everyone if members is None else everyone.unionByName(members.select(F.col("conv_id").cast("long"))).distinct()
    everyone = materialise(everyone.where("conv_id IS NOT NULL"), "conversations")
    root = F.lit(_ROOT).cast(_KEY)
    empty = everyone.join(places.where("place = 0"), "conv_id", "left_anti").select(root.alias("key"), "conv_id")
    zero = F.lit(0).cast("long")
    start = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("key"), F.lit(None).cast(_KEY).alias("parent"), zero.alias("depth"), "conv_id", "n_convs", zero.alias("n_words")
    )
    grown = places.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min(F.col("place") + 1).alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.min("n_words").alias("n_words"),
    )
    nodes = materialise(grown.unionByName(start), "prefixes")
    ends = _end_digests(places.where("is_last").select("key", "conv_id").unionByName(empty))
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return _subtree_totals(nodes, places).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS, F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
