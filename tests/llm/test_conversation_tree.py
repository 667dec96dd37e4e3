"""The tree of conversation openings on small made-up chats, against a plain walk."""

import random
from collections import defaultdict

from ledger_analytics.llm.conversation_tree import SpillingQueue, conversation_tree

TURNS = "conv_id long, turn long, role string, text string, key string"


def walked(chats):
    """(conv_id, depth) -> parent's conv_id, n_convs, n_children, n_leaves, saved."""
    members = defaultdict(list)
    for c in sorted(chats):
        for depth in range(len(chats[c]) + 1):
            members[tuple(chats[c][:depth])].append(c)
    result = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        result[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(convs), len(children),
            sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n))
    return result


def test_tree_of_busy_openings(spark):
    rng = random.Random(3)
    chats = {c: [("user", "hi"), ("bot", "hello")][:rng.randint(0, 2)] + [
        (rng.choice(["user", "bot"]), rng.choice("abé")) for _ in range(rng.randint(0, 5))] for c in range(120)}
    chats |= {c: [("user", "same")] * 4 for c in range(200, 260)}
    rows = [(c, n, role, text, "x") for c, chat in chats.items() for n, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    nodes, ends = conversation_tree(spark.createDataFrame(rows, TURNS), ids, fan=3, queue_limit=2)
    found = nodes.collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in found} == walked(chats)
    depth = {r.key: r.depth for r in found}
    assert {r.conv_id: depth[r.key] for r in ends.collect()} == {c: len(chat) for c, chat in chats.items()}


def test_odd_turns(spark):
    """Null turns come first, null texts are empty, rows without a conversation stay out, repeated rows count."""
    rows = [(1, 0, "user", "b", "x"), (1, None, "user", None, "x"), (2, 5, "user", "", None), (2, 6, "user", "b", None),
            (None, 0, "user", "b", None), (3, 0, None, "b" * 100_000, None), (3, 0, None, "b" * 100_000, None)]
    nodes, ends = conversation_tree(spark.createDataFrame(rows, TURNS))
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved) for r in nodes.collect()} == {
        (1, 0, 3, 2, 1), (1, 1, 2, 1, 1), (1, 2, 2, 1, 1), (3, 1, 1, 1, 0), (3, 2, 1, 1, 0)}
    empty = spark.createDataFrame([], TURNS)
    assert [df.count() for df in conversation_tree(empty)] == [0, 0]


def test_queue_returns_everything_in_order_when_it_spills():
    rng = random.Random(1)
    items = [(rng.randint(0, 20), number) for number in range(500)]
    queue = SpillingQueue(7)
    for item in items:
        queue.push(item)
    for priority in range(21):
        assert sorted(queue.pop_equal((priority,))) == sorted(i for i in items if i[0] == priority)
