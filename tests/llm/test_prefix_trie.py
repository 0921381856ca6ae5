"""The prefix trie against one built turn by turn, and the queue that carries its totals."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tourwise.llm import prefix_trie
from tourwise.llm.prefix_trie import SpillingQueue

TURNS = "conv_id long, turn long, role string, text string, depth string, shard long, node_a string"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every prefix as a tuple of turns, with all it leads to counted anew."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix, of in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in below if p}
        ends = ",".join(str(c) for c in of if len(conversations[c]) == len(prefix))
        rows.append((of[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(of),
                     sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_equals_a_plain_one(spark, monkeypatch):
    """Made-up chats: many copies, a very common first turn, a long one, ids below zero, and one without turns."""
    monkeypatch.setattr(prefix_trie, "IDS_AT_A_TIME", 7)
    r = random.Random(5)
    chats = {c: [("system", "Be kind.")] * (c % 3 > 0) + [(r.choice(["user", ""]), r.choice(["", "hi", "é" * 9]))
                                                        for _ in range(r.randint(0, 4))] for c in range(-20, 150)}
    chats |= {c: [("user", "same"), ("assistant", "answer")] for c in range(200, 260)} | {999: [("user", str(k % 5)) for k in range(300)]}
    rows = [(c, k if k else None, role or None, text or None, "x", 1, "y") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x", 1, "y"))
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(trie_of(chats), key=str)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_rows_are_further_turns(spark):
    got = prefix_trie.prefix_trie(spark.createDataFrame([(1, 1, "user", "made up", "", 0, "")] * 2, TURNS))
    assert sorted(row["depth"] for row in got.collect()) == [0, 1, 2]


def test_queue_gives_messages_in_order_when_it_spills():
    r = random.Random(3)
    messages = [((r.randrange(50), r.randrange(5)), k) for k in range(1000)]
    queue = SpillingQueue(in_memory=64)
    for message in messages:
        queue.push(message)
    early = list(queue.pop_until((24, 4)))
    queue.push(((10, 0), -1))
    assert early == sorted(m for m in messages if m[0] <= (24, 4))
    assert list(queue.pop_until((99, 0))) == [((10, 0), -1)] + sorted(m for m in messages if m[0] > (24, 4))
