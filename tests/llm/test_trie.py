"""The trie of conversation beginnings, against one built in memory."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from farelake.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved, rows = Counter(), Counter(), []
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = leaves[k] or 1
        if k:
            saved[k] += (len(members[k]) - 1) * len(k[-1][1].split())
            leaves[k[:-1]] += leaves[k]
            saved[k[:-1]] += saved[k]
        ends = ",".join(str(c) for c in members[k] if len(conversations[c]) == len(k))
        parent = members[k[:-1]][0] if k else None
        rows.append((members[k][0], len(k), parent, len(members[k]), children[k], leaves[k], saved[k], sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def test_totals_equal_a_trie_in_memory(spark):
    # Invented chat turns of few words, so that many conversations begin alike; one is long and one has no turn.
    rng = random.Random(3)
    say = lambda: (rng.choice(["user", "bot"]), rng.choice(["", "a", "a b", "a b c"]))
    conversations = {c: [say() for _ in range(rng.randint(1, 6))] for c in range(0, 60_000, 400)}
    conversations[7] = conversations[0] + [say() for _ in range(300)]
    turns = [(c, n, *turn, "x") for c, said in conversations.items() for n, turn in enumerate(said)]
    conversations[5] = []
    table = spark.createDataFrame(turns, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for options in ({}, {"shard_turns": 40, "queue_rows": 3}):
        assert Counter(map(tuple, trie.prefix_trie(table, ids, **options).collect())) == plain_trie(conversations)


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "hi", None), (1, 0, "user", "hi", None), (2, 5, "", "", None), (None, 0, "user", "lost", None)]
    want = plain_trie({1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]})
    assert Counter(map(tuple, trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect())) == want
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_gives_messages_by_key_after_spilling():
    queue = trie.SpillingQueue(limit=4)
    sent = [(k % 7, k) for k in range(50)]
    for message in sent:
        queue.put(*message)
    assert [m for key in range(7) for m in sorted(queue.take(key))] == sorted(sent)
