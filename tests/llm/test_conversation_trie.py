"""The trie against one built in plain Python, turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from impactlog.llm import conversation_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    below = defaultdict(list)
    for prefix in members:
        for depth in range(len(prefix) + 1):
            below[prefix[:depth]].append(prefix)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    words = lambda prefix: len(prefix[-1][1].split()) if prefix else 0
    return Counter(
        (
            convs[0],
            len(prefix),
            members[prefix[:-1]][0] if prefix else None,
            len(convs),
            children[prefix],
            sum(not children[p] for p in below[prefix]),
            sum((len(members[p]) - 1) * words(p) for p in below[prefix]),
            hashlib.sha256(",".join(map(str, ends[prefix])).encode()).hexdigest(),
        )
        for prefix, convs in members.items()
    )


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: many share beginnings, some are equal, one is long."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks", "", "tell me more"]))
    found = {conv: [turn() for _ in range(rng.randrange(6))] for conv in range(n)}
    found |= {conv: [("user", "hello there")] * 3 for conv in range(n, n + n // 2)}
    found[5000] = [turn() for _ in range(300)]
    return found


@pytest.mark.parametrize("rows_per_task", [40, 1 << 20])
def test_same_as_plain_trie(spark, rows_per_task):
    conversations = made_up(3, 120)
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    digests = trie.turn_digests(spark.createDataFrame(rows, COLUMNS))
    found = trie.prefix_trie(digests, everyone, rows_per_task).collect()
    assert Counter(map(tuple, found)) == plain_trie(conversations)


def test_long_lists_of_ends_are_digested_in_runs(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_RUN", 7)
    conversations = {conv: [("user", "same")] for conv in range(95, 140)}
    rows = [(c, 0, "user", "same") for c in conversations]
    found = trie.prefix_trie(trie.turn_digests(spark.createDataFrame(rows, COLUMNS))).collect()
    assert Counter(map(tuple, found)) == plain_trie(conversations)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 3, "", ""), (None, 1, "user", "x")]
    digests = trie.turn_digests(spark.createDataFrame(rows, COLUMNS))
    wanted = plain_trie({1: [("", ""), ("user", "a b"), ("user", "a b")], 2: [("", "")]})
    assert Counter(map(tuple, trie.prefix_trie(digests).collect())) == wanted
    assert trie.prefix_trie(digests.limit(0)).count() == 0
