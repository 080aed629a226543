"""The trie of conversation prefixes: which beginnings many conversations share.

Conversations are kept as sequences of turn ids in containers, each below one trie
node and holding what follows it. A container with too many different sequences is
burst: its node becomes a head, and the next turn id deals its sequences to new
containers one turn deeper. Containers that are small enough are sorted and swept into
nodes, each within one task. The heads add up what lies below them, deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import WORD, stored

CAPACITY = 1000
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends string, node string, head string")


def _short_hash(text: Column) -> Column:
    """128 bits of SHA-256 as hexadecimal digits."""
    return F.substring(F.sha2(text, 256), 1, 32)


def turn_sequences(convs: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """``conv_id``, turn ids, ``words`` of each turn, and ``sequence``, equal for conversations with equal turns.

    ``turns_col`` is an array of (role, text). Nulls in it count as empty, also a null
    array. Conversations without an id are left out.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce(F.col(turns_col), F.array().cast("array<struct<role:string,text:string>>"))
    return convs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.transform(turns, lambda t: _short_hash(
            F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))).alias("ids"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD))).alias("words"),
    ).withColumn("sequence", _short_hash(F.array_join("ids", "")))


def swept(depth: int, rows: list[tuple]) -> list[list]:
    """Nodes of one container below a node of ``depth``, from its different sequences in ascending order.

    A row holds sequence, ids, words, number of conversations and smallest conversation.
    Nodes are lists of depth, parent's place, words, smallest conversation, conversations,
    children, leaves, saved words and the sequence that ends there.
    """
    nodes: list[list] = []
    path: list[int] = []
    before: list[str] = []
    for sequence, ids, words, n, first in rows:
        shared = depth
        while shared < min(len(before), len(ids)) and before[shared] == ids[shared]:
            shared += 1
        del path[shared - depth + 1:]
        for d in range(depth + len(path), len(ids) + 1):
            nodes.append([d, path[-1] if path else None, words[d - 1] if d else 0, None, 0, 0, 0, 0, None])
            path.append(len(nodes) - 1)
        nodes[path[-1]][3:5] = first, n
        nodes[path[-1]][8] = sequence
        before = ids
    for node in reversed(nodes):
        node[6] = node[6] or 1
        node[7] += (node[4] - 1) * node[2]
        if node[1] is not None:
            parent = nodes[node[1]]
            parent[3] = node[3] if parent[3] is None else min(parent[3], node[3])
            parent[4] += node[4]
            parent[5] += 1
            parent[6] += node[6]
            parent[7] += node[7]
    return nodes


def sweep(containers: DataFrame) -> DataFrame:
    """Nodes of all containers; the top one of each names the ``head`` above it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for (node, head, depth), group in groupby(rows, itemgetter(0, 1, 2)):
            found = swept(depth, [row[3:] for row in group])
            for d, parent, _, first, n, children, leaves, saved, ends in found:
                top = parent is None
                out.append((first, d, None if top else found[parent][3], n, children, leaves, saved, ends,
                            node if top else None, head if top else None))
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    ordered = containers.select(
        "node", "head", "depth", "sequence", "ids", "words", "n", "first"
    ).repartition("node").sortWithinPartitions("node", "ids")
    return ordered.mapInArrow(run, NODE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [pa.field(name, types[kind]) for name, kind in (f.split() for f in NODE.split(", "))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def prefix_trie(sequences: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per different beginning of the conversations given by ``turn_sequences``.

    A node's members are the conversations that start with its turns; ``conv_id`` is the
    smallest and ``n_convs`` their number, so the node's text is found in the first
    ``depth`` turns of ``conv_id``. The root has depth 0 and no parent. ``n_leaves`` and
    ``saved_tokens`` cover the node and all below it: nodes without children, and the
    words that need not be processed again when each node's last turn is processed once.
    ``ends`` is the ``sequence`` of the members that end at the node, null if none do.
    An id on several rows counts each time; without conversations there are no nodes.
    """
    rows = stored(sequences.groupBy("sequence", "ids", "words").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")
    ).select("*", F.lit("").alias("node"), F.lit(None).cast("string").alias("head")), "trie")
    containers, heads, depth = [], [], 0
    while True:
        last = F.when(F.size("ids") > 0, F.get("words", F.lit(depth - 1))) if depth else F.lit(0)
        large = stored(rows.groupBy("node", "head").agg(
            F.count(F.lit(1)).alias("size"), F.max(last).alias("last_words")).where(F.col("size") > capacity), "trie")
        at_depth = rows.withColumn("depth", F.lit(depth))
        if large.isEmpty():
            containers.append(at_depth)
            break
        containers.append(at_depth.join(large, "node", "left_anti").select(at_depth.columns))
        burst = rows.join(large.select("node"), "node", "left_semi")
        heads.append((large, burst.where(F.size("ids") == depth)))
        following = F.get("ids", F.lit(depth))
        rows = stored(burst.where(F.size("ids") > depth).select(
            "sequence", "ids", "words", "n", "first",
            _short_hash(F.concat("node", following)).alias("node"), F.col("node").alias("head")), "trie")
        depth += 1

    below = containers[0]
    for more in containers[1:]:
        below = below.unionByName(more)
    nodes = stored(sweep(below), "trie")
    if not heads:
        return nodes.drop("node", "head")
    tops, levels = nodes.where("node is not null"), []
    for depth in reversed(range(len(heads))):
        large, ended = heads[depth]
        under = tops.where(F.col("depth") == depth + 1)
        if levels:
            under = under.unionByName(levels[-1])
        none = F.lit(None)
        parts = under.select(
            F.col("head").alias("node"), "conv_id", "n_convs", F.lit(1).alias("children"), "n_leaves", "saved_tokens",
            none.alias("ends"), none.alias("head"), none.alias("last_words"),
        ).union(ended.select("node", "first", "n", F.lit(0), F.lit(0), F.lit(0), "sequence", none, none)).union(
            large.select("node", none, F.lit(0), F.lit(0), F.lit(0), F.lit(0), none, "head", "last_words"))
        n = F.sum("n_convs")
        levels.append(stored(parts.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.lit(depth).alias("depth"), none.cast("long").alias("parent_conv_id"),
            n.alias("n_convs"), F.sum("children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
            (F.sum("saved_tokens") + (n - 1) * F.max("last_words")).alias("saved_tokens"),
            F.max("ends").alias("ends"), F.max("head").alias("head")), "trie"))
    above = levels[0]
    for more in levels[1:]:
        above = above.unionByName(more)
    parents = above.select(F.col("node").alias("head"), F.col("conv_id").alias("_parent"))
    joined = tops.unionByName(above).join(parents, "head", "left").withColumn("parent_conv_id", F.col("_parent"))
    inner = nodes.where("node is null").drop("node", "head")
    return inner.unionByName(joined.select(inner.columns))


def member_digests(sequences: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of all conversations with one ``sequence``.

    Ids are joined in ranges first, so that a sequence of very many conversations is
    read as few rows, in order, and never held in memory as a whole.
    """
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    ranges = sequences.groupBy("sequence", F.shiftright("conv_id", 14).alias("range")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple[str, str]] = []
        for sequence, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, more in group:
                digest.update(b"," + more.encode())
            out.append((sequence, digest.hexdigest()))
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*out)], names=["ends", "ends_sha256"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*out)], names=["ends", "ends_sha256"])

    ordered = ranges.repartition("sequence").sortWithinPartitions("sequence", "range").select("sequence", "ids")
    return ordered.mapInArrow(run, "ends string, ends_sha256 string")


def trie_digest(convs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All nodes of the trie of ``convs`` (``conv_id`` and ``turns``), with a digest of the conversations ending there."""
    sequences = stored(turn_sequences(convs), "trie")
    nodes = prefix_trie(sequences, capacity).join(member_digests(sequences), "ends", "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
