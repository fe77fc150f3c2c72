"""The prefix trie of conversations: every distinct sequence of first turns is a node.

Conversations are sorted as sequences of turn digests. Neighbours in that order give edges, weighted by
the number of first turns that they share (LCP). Each task takes its stretch of the order and unites
neighbours, deepest edge first: every union makes a branching node or adds a child to one. Nodes that
reach over a stretch's border are only partly known there. They are contracted to one row each, and the
rows of all stretches with the same prefix are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.documents import stored
from tessera.session import shared_root

#: Hexadecimal digits of a turn's digest in a conversation's key.
DIGITS = 32
#: Turns held at once by a task that builds its part of the trie.
STRETCH_TURNS = 200_000
#: Ids joined into one piece of text before a group's pieces are hashed in order.
PIECE_IDS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
#: What a stretch knows of a node. ``prefix`` is set for nodes that reach over its border.
NODE_SCHEMA = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, sequence string, prefix string, parent_prefix string")


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``key`` (digests of its turns, joined) and ``words`` per turn.

    Turns go by ``turn``, null first; equal numbers by content. Only digests leave the reading tasks, so
    a conversation's row takes a few dozen bytes a turn. ``conversations`` may name more ids, which then
    have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"),
                                            F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)
                                                     .alias("turn")))
    in_order = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return in_order.select("conv_id", F.array_join("turns.digest", "").alias("key"), F.col("turns.words").alias("words"))


def shared_turns(one: str | None, other: str | None) -> int:
    """How many first turns two keys share; -1 if one of them is missing."""
    if one is None or other is None:
        return -1
    low, high = 0, min(len(one), len(other)) // DIGITS
    while low < high:
        middle = (low + high + 1) // 2
        if one[low * DIGITS:middle * DIGITS] == other[low * DIGITS:middle * DIGITS]:
            low = middle
        else:
            high = middle - 1
    return low


class Stretch:
    """The part of the trie over some neighbouring keys.

    ``before`` and ``after`` are the turns that the first and last key share with the keys next to the
    stretch, -1 at the ends of the order.
    """

    def __init__(self, keys: list[str], counts: list[int], ids: list[int], words: list[list[int]], before: int, after: int):
        self.keys, self.words, self.before, self.after = keys, words, before, after
        edges = [shared_turns(a, b) for a, b in zip(keys, keys[1:])]
        # One list per property of a node; a node's number is its place in them.
        self.depth, self.left, self.right, self.parent = [], [], [], []
        self.convs, self.smallest, self.children, self.leaves, self.spent, self.needed = [], [], [], [], [], []
        self.ends: list[bool] = []
        for row, (key, count, conv_id) in enumerate(zip(keys, counts, ids, strict=True)):
            node = self.add_node(len(key) // DIGITS, row)
            following = edges[row] if row < len(edges) else after
            self.convs[node], self.smallest[node], self.ends[node] = count, conv_id, True
            self.leaves[node] = int(following < self.depth[node])
            self.spent[node] = count * self.text_words(row, self.depth[node])
        self.unite(edges)

    def text_words(self, row: int, depth: int) -> int:
        return self.words[row][depth - 1] if depth else 0

    def begins_here(self, node: int) -> bool:
        """Whether no earlier stretch has the node."""
        return self.left[node] > 0 or self.depth[node] > self.before

    def add_node(self, depth: int, row: int) -> int:
        node = len(self.depth)
        self.depth.append(depth)
        self.left.append(row)
        self.right.append(row)
        for column, value in ((self.parent, -1), (self.convs, 0), (self.smallest, None), (self.children, 0),
                              (self.leaves, 0), (self.spent, 0), (self.ends, False)):
            column.append(value)
        self.needed.append(self.text_words(row, depth) if self.begins_here(node) else 0)
        return node

    def adopt(self, node: int, child: int) -> None:
        self.parent[child] = node
        self.right[node] = max(self.right[node], self.right[child])
        self.convs[node] += self.convs[child]
        known = self.smallest[node]
        self.smallest[node] = self.smallest[child] if known is None else min(known, self.smallest[child])
        self.children[node] += self.begins_here(child)
        self.leaves[node] += self.leaves[child]
        self.spent[node] += self.spent[child] + self.convs[child] * self.text_words(self.left[node], self.depth[node])
        self.needed[node] += self.needed[child]

    def lift(self, node: int, depth: int) -> int:
        """Add the nodes with a single child above ``node``, up to ``depth``; returns the last one."""
        while self.depth[node] > depth:
            above = self.add_node(self.depth[node] - 1, self.left[node])
            self.adopt(above, node)
            node = above
        return node

    def unite(self, edges: list[int]) -> None:
        """Union-find over the edges, deepest first and from left to right among equals."""
        owner, top = list(range(len(self.keys))), list(range(len(self.keys)))

        def find(row: int) -> int:
            while owner[row] != row:
                owner[row] = owner[owner[row]]
                row = owner[row]
            return row

        for row in sorted(range(len(edges)), key=lambda row: -edges[row]):
            one, other, depth = find(row), find(row + 1), edges[row]
            # The left part may already be at this depth. The right one is deeper: keys are distinct and sorted.
            node = self.lift(top[one], depth)
            self.adopt(node, self.lift(top[other], depth + 1))
            owner[other], top[one] = one, node
        self.lift(top[find(0)], 0)

    def crosses_border(self, node: int) -> bool:
        return not self.begins_here(node) or (self.right[node] == len(self.keys) - 1 and self.depth[node] <= self.after)

    def rows(self) -> pa.RecordBatch:
        """All nodes as rows of ``NODE_SCHEMA``."""
        names: dict[int, str] = {}
        for node in range(len(self.depth)):
            if self.crosses_border(node):
                start = self.keys[self.left[node]][:self.depth[node] * DIGITS]
                names[node] = hashlib.md5(start.encode()).hexdigest()
        every = range(len(self.depth))
        columns = {
            "depth": (self.depth, pa.int64()),
            "conv_id": (self.smallest, pa.int64()),
            "parent_conv_id": ([None if p < 0 or p in names else self.smallest[p] for p in self.parent], pa.int64()),
            "n_convs": (self.convs, pa.int64()),
            "n_children": (self.children, pa.int64()),
            "n_leaves": (self.leaves, pa.int64()),
            "saved_tokens": ([s - n for s, n in zip(self.spent, self.needed)], pa.int64()),
            "sequence": ([hashlib.md5(self.keys[self.left[n]].encode()).hexdigest() if self.ends[n] else None
                          for n in every], pa.string()),
            "prefix": ([names.get(node) for node in every], pa.string()),
            "parent_prefix": ([names.get(parent) for parent in self.parent], pa.string()),
        }
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Per non-empty partition, the turns that its first and last key share with the partitions beside it.

    Two numbers per partition reach the driver.
    """
    ends = (ordered.groupBy(F.spark_partition_id().alias("part"))
            .agg(F.min("key").alias("first"), F.max("key").alias("last")))
    beside = Window.orderBy("part")
    pairs = ends.select("part", "first", "last", F.lag("last").over(beside).alias("previous"),
                        F.lead("first").over(beside).alias("next"))

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame.astype(object).where(frame.notna(), None)
            yield pd.DataFrame({
                "part": frame["part"],
                "before": [shared_turns(a, b) for a, b in zip(frame["previous"], frame["first"])],
                "after": [shared_turns(a, b) for a, b in zip(frame["last"], frame["next"])],
            })

    return {r["part"]: (r["before"], r["after"]) for r in pairs.mapInPandas(shares, "part int, before int, after int").collect()}


def _stretches(ordered: DataFrame, stretch_turns: int) -> DataFrame:
    borders = _borders(ordered)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = borders.get(TaskContext.get().partitionId(), (-1, -1))
        rows: list[tuple] = []
        turns = 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("key", "convs", "conv_id", "words")], strict=True):
                if turns >= stretch_turns:
                    shared = shared_turns(rows[-1][0], row[0])
                    yield Stretch(*map(list, zip(*rows)), before, shared).rows()
                    rows, turns, before = [], 0, shared
                rows.append(row)
                turns += len(row[3]) + 1
        if rows:
            yield Stretch(*map(list, zip(*rows)), before, after).rows()

    return ordered.mapInArrow(build, NODE_SCHEMA)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      stretch_turns: int = STRETCH_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and
    texts count as empty, rows of one conversation with equal turn numbers all count, and a conversation
    that only ``conversations`` names ends at the root. Without any conversation both results are empty.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words of its subtree that need to be read only once) and ``sequence``,
    which names the conversations that end there (else null). The second frame has ``conv_id`` and
    ``sequence``.
    """
    keyed = stored(conversation_keys(turns, conversations), "conversation-keys")
    distinct = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("conv_id"),
                                        F.first("words").alias("words"))
    shared_root(turns.sparkSession)
    ordered = distinct.repartitionByRange("key").sortWithinPartitions("key").checkpoint()
    rows = stored(_stretches(ordered, stretch_turns), "trie-stretches")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (rows.filter(F.col("prefix").isNotNull()).groupBy("prefix")
              .agg(F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                   *[F.sum(c).alias(c) for c in counts], F.max("sequence").alias("sequence"),
                   F.max("parent_prefix").alias("parent_prefix")))
    merged = stored(merged, "trie-border-nodes")
    inner = rows.filter(F.col("prefix").isNull())
    parents = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter(F.col("parent_prefix").isNotNull()).drop("parent_conv_id", "prefix")
    hanging = below.unionByName(merged.drop("prefix")).join(parents, "parent_prefix", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *counts, "sequence"]
    nodes = inner.filter(F.col("parent_prefix").isNull()).select(columns).unionByName(hanging.select(columns))
    return nodes, keyed.select("conv_id", F.md5("key").alias("sequence"))


def ordered_id_digests(groups: DataFrame, group: str, id_col: str) -> DataFrame:
    """Lower-case SHA-256 per group of its ids in ascending order, written in decimal and joined by commas.

    Ids are joined in parallel over ranges of the order. Only these pieces of text pass through a single
    task per group, one after the other.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch.column(group).to_pylist(), batch.column(id_col).to_pylist()
            starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]
            cuts = [cut for a, b in zip(starts, [*starts[1:], len(names)]) for cut in range(a, b, PIECE_IDS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[a] for a in cuts], pa.string()), pa.array([ids[a] for a in cuts], pa.int64()),
                 pa.array([",".join(map(str, (i for i in ids[a:min(b, a + PIECE_IDS)]))) for a, b in
                           zip(cuts, [*cuts[1:], len(names)])], pa.string())], [group, "first_id", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch.column(group).to_pylist(), batch.column("piece").to_pylist()):
                if state is not None and name == current:
                    state.update(b"," + piece.encode())
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(piece.encode())
            yield _digest_rows(group, done)
        if state is not None:
            yield _digest_rows(group, [(current, state.hexdigest())])

    ordered = groups.select(group, id_col).repartitionByRange(group, id_col).sortWithinPartitions(group, id_col)
    pieces = ordered.mapInArrow(join_ids, f"{group} string, first_id long, piece string")
    return (pieces.repartition(group).sortWithinPartitions(group, "first_id")
            .mapInArrow(digest, f"{group} string, ids_sha256 string"))


def _digest_rows(group: str, rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)],
                                      [group, "ids_sha256"])


def with_ending_ids(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``, the digest of the ids of the conversations that end at each node."""
    digests = ordered_id_digests(members, "sequence", "conv_id").withColumnRenamed("ids_sha256", "ends_sha256")
    passed = nodes.filter(F.col("sequence").isNull()).withColumn("ends_sha256", _empty_digest())
    return passed.unionByName(nodes.filter(F.col("sequence").isNotNull()).join(digests, "sequence"))


def _empty_digest() -> Column:
    return F.lit(hashlib.sha256().hexdigest())
