"""The conversation trie against a plain one built from dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import prefix_trie

TURN = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(prefix_trie.WORD, node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * words + sum(below[c][1] for c in children[node])
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def spark_trie(spark, convs, **options) -> list[tuple]:
    rows = [(c, n, role, text) for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    nodes, members = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURN), ids, **options)
    return sorted((tuple(r) for r in prefix_trie.with_ending_ids(nodes, members).select(COLUMNS).collect()), key=str)


@pytest.mark.parametrize("stretch_turns", [1, 7, 10_000])
def test_matches_plain_trie(spark, stretch_turns):
    """Made-up turns from few different texts, so that prefixes are shared across every border."""
    draw = random.Random(stretch_turns)
    texts = ["", "a", "b b", "c c c"]
    convs = {c: [(draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 6]))]
             for c in range(120)}
    convs |= {c: convs[7] for c in range(200, 240)}
    convs[500] = [("user", "a")] * 300
    assert spark_trie(spark, convs, stretch_turns=stretch_turns) == plain_trie(convs)


def test_nulls_repeats_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, None, None, None, 9), (1, 0, "user", "hello", 9), (2, 0, "", "", 9), (2, 1, "user", "hello", 9),
                                  (2, 1, "user", "hello", 9)], TURN + ", key int")
    nodes, members = prefix_trie.conversation_trie(rows)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children) for r in nodes.collect()}
    assert got == {(1, 0): (None, 2, 1), (1, 1): (1, 2, 1), (1, 2): (1, 2, 1), (2, 3): (1, 1, 0)}
    assert members.count() == 2


def test_no_conversations(spark):
    nodes, members = prefix_trie.conversation_trie(spark.createDataFrame([], TURN))
    assert prefix_trie.with_ending_ids(nodes, members).count() == 0 == members.count()


def test_long_groups_are_hashed_in_pieces(spark, monkeypatch):
    ids = list(range(0, 3000, 2))
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 100)
    rows = spark.createDataFrame([("g", i) for i in reversed(ids)] + [("h", 5)], "name string, id long")
    got = {r.name: r.ids_sha256 for r in prefix_trie.ordered_id_digests(rows, "name", "id").collect()}
    assert got == {"g": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), "h": hashlib.sha256(b"5").hexdigest()}
