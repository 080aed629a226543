"""Link embeddings of the same label by cosine similarity and keep one of each group.

The distinct vectors of a label are dealt into shards, each with a hierarchical navigable
small-world graph: a level holds a sixteenth of the one below, and every vector is linked
with the nearest ones that a search of the graph built so far finds for it. Blocks of
vectors are then searched in every shard of their label. A search keeps a short list of
the best vectors reached (the beam). The beam is widened until an audit of vectors that
are known to have a link finds nearly all of them.

Searches only have to connect each vector with its group. All links are then counted
within groups, block against block, so a count is exact even where thousands of vectors
are alike, and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read, stored
from marketpulse.llm.graph import components

COSINE = 0.93
SHARD, BLOCK = 1 << 15, 1 << 12
NEAREST, RANDOM = 8, 2
FIRST = 256
BEAM, EXPANDED = 8, 4
AUDITED, RECALL = 256, 0.99

Level = tuple[np.ndarray, np.ndarray]


def _level(a: np.ndarray, b: np.ndarray, size: int) -> Level:
    """Where the neighbours of each of ``size`` vectors begin, and these; links go both ways."""
    pairs = np.unique(np.concatenate([a * size + b, b * size + a]))
    return np.searchsorted(pairs, np.arange(size + 1) * size), pairs % size


def _best(query: np.ndarray, node: np.ndarray, cosine: np.ndarray, done: np.ndarray, beam: int) -> tuple[np.ndarray, ...]:
    """The ``beam`` best different nodes of each query, best first."""
    # Of a node reached twice the entry that is already expanded stays.
    order = np.lexsort((~done, node, query))
    query, node, cosine, done = query[order], node[order], cosine[order], done[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (node[1:] != node[:-1])
    query, node, cosine, done = query[new], node[new], cosine[new], done[new]
    order = np.lexsort((-cosine, query))
    query, node, cosine, done = query[order], node[order], cosine[order], done[order]
    keep = _rank(query) < beam
    return query[keep], node[keep], cosine[keep], done[keep]


def _rank(query: np.ndarray) -> np.ndarray:
    """Position of each entry within its query; entries are sorted by query."""
    return np.arange(len(query)) - np.searchsorted(query, query)


def search(
    vectors: np.ndarray, levels: list[Level], queries: np.ndarray, beam: int, first: np.ndarray | None = None,
    cosine: float = 2.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector of the best vectors reached, at most ``beam`` a query.

    ``first`` (one entry a query) receives the smallest vector that was seen at ``cosine``
    or more on the way, so that the members of a large group point to few of them.
    """
    top = min(len(levels[0][0]) - 1, FIRST)
    near = queries @ vectors[:top].T
    picked = np.argpartition(-near, min(beam, top) - 1, axis=1)[:, :beam]
    query = np.repeat(np.arange(len(queries)), picked.shape[1])
    node = picked.ravel()
    near = near[query, node]
    for begin, neighbours in levels:
        done = np.zeros(len(query), bool)
        query, node, near, done = _best(query, node, near, done, beam)
        settled = []
        while len(query):
            open_ = np.flatnonzero(~done)
            now = open_[_rank(query[open_]) < EXPANDED]
            active = np.zeros(len(queries), bool)
            active[query[now]] = True
            rest = active[query]
            # A query leaves when all vectors in its beam are expanded.
            settled.append((query[~rest], node[~rest], near[~rest]))
            done[now] = True
            n = begin[node[now] + 1] - begin[node[now]]
            to = neighbours[np.repeat(begin[node[now]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            of = np.repeat(query[now], n)
            reached = np.einsum("ij,ij->i", queries[of], vectors[to])
            if first is not None:
                close = reached >= cosine
                np.minimum.at(first, of[close], to[close])
            query, node, near, done = _best(
                np.concatenate([query[rest], of]), np.concatenate([node[rest], to]),
                np.concatenate([near[rest], reached]), np.concatenate([done[rest], np.zeros(len(to), bool)]), beam)
        query, node, near = (np.concatenate(x) for x in zip(*settled))
    return query, node


def build_graph(vectors: np.ndarray) -> list[Level]:
    """Levels from the top. Level sizes are prefixes, so ``vectors`` must be in random order."""
    sizes = [len(vectors)]
    while sizes[0] > 16 * FIRST:
        sizes.insert(0, sizes[0] // 16)
    rng, levels, above = np.random.default_rng(0), [], FIRST
    for size in sizes:
        start = min(size, above)
        near = vectors[:start] @ vectors[:start].T
        b = np.argpartition(-near, min(NEAREST, start - 1), axis=1)[:, :NEAREST + 1].ravel()
        a = np.repeat(np.arange(start), len(b) // start)
        while start < size:
            # New vectors are linked with the nearest ones found among those before them.
            stop, grown, added = min(2 * start, size), [*levels, _level(a, b, start)], []
            for i in range(start, stop, BLOCK):
                query, node = search(vectors, grown, vectors[i:min(i + BLOCK, stop)], NEAREST)
                added.append((query + i, node))
            far = rng.integers(0, start, (stop - start, RANDOM))
            added.append((np.repeat(np.arange(start, stop), RANDOM), far.ravel()))
            a, b = np.concatenate([a, *(x for x, _ in added)]), np.concatenate([b, *(y for _, y in added)])
            start = stop
        levels.append(_level(a, b, size))
        above = size
    return levels


def needed_beam(vectors: np.ndarray, levels: list[Level], cosine: float) -> int:
    """The beam that finds a link for nearly all of some moved vectors, each still close enough to its origin."""
    rng = np.random.default_rng(1)
    origin = vectors[rng.choice(len(vectors), min(AUDITED, len(vectors)), replace=False)]
    aside = rng.normal(size=origin.shape)
    aside -= (aside * origin).sum(1, keepdims=True) * origin
    aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-12)
    near = rng.uniform(cosine, 1, (len(origin), 1))
    moved = (near * origin + np.sqrt(1 - near * near) * aside).astype(vectors.dtype)
    beam = BEAM
    while beam < len(vectors):
        query, node = search(vectors, levels, moved, beam)
        linked = np.einsum("ij,ij->i", moved[query], vectors[node]) >= cosine - 1e-6
        if len(np.unique(query[linked])) >= RECALL * len(moved):
            break
        beam *= 2
    return beam


def _units(vectors: list) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def build_shards(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """The graph of each shard, with its vectors in the random order that the levels need."""
    for batch in batches:
        for row in batch.itertuples():
            order = np.random.default_rng(0).permutation(len(row.ids))
            units = _units(row.vectors)[order]
            levels = build_graph(units.astype(np.float32))
            yield pd.DataFrame({
                "kind": [row.kind], "ids": [np.asarray(row.ids)[order].tobytes()], "vectors": [units.tobytes()],
                "levels": [[part.astype(np.int64).tobytes() for level in levels for part in level]],
                "beam": [needed_beam(units.astype(np.float32), levels, cosine)]})


def shard_links(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Search blocks of vectors in shards: links that connect each vector with its group, by exact cosine."""
    for batch in batches:
        for row in batch.itertuples():
            queries, own, ids = _units(row.query_vectors), np.asarray(row.query_ids), np.frombuffer(row.ids, np.int64)
            shard = np.frombuffer(row.vectors).reshape(len(ids), -1)
            parts = [np.frombuffer(part, np.int64) for part in row.levels]
            first = np.full(len(own), len(ids))
            query, node = search(
                shard.astype(np.float32), list(zip(parts[::2], parts[1::2])), queries.astype(np.float32), row.beam, first, cosine)
            seen = np.flatnonzero(first < len(ids))
            query, node = np.concatenate([query, seen]), np.concatenate([node, first[seen]])
            linked = (np.einsum("ij,ij->i", queries[query], shard[node]) >= cosine) & (own[query] != ids[node])
            yield pd.DataFrame({"a": own[query[linked]], "b": ids[node[linked]]}).drop_duplicates()


def count_links(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """How many vectors of one block of a group each vector of another links with."""
    for batch in batches:
        for row in batch.itertuples():
            own, ids = np.asarray(row.ids), np.asarray(row.other_ids)
            linked = _units(row.vectors) @ _units(row.other_vectors).T >= cosine
            linked &= own[:, None] != ids
            yield pd.DataFrame({"first_id": own, "links": linked @ np.asarray(row.copies)})


def _blocks(vectors: DataFrame, group: str, size: int) -> DataFrame:
    """``ids``, ``copies`` and ``vectors`` of random blocks of about ``size`` of each ``group``."""
    counts = vectors.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count(F.lit(1)) / size).alias("_blocks"))
    return vectors.join(counts, F.col(group) == F.col("_group")).groupBy(
        group, F.pmod(F.xxhash64("first_id"), "_blocks")).agg(
        F.collect_list(F.struct("first_id", "copies", "vector")).alias("v")).select(
        group, F.col("v.first_id").alias("ids"), F.col("v.copies").alias("copies"), F.col("v.vector").alias("vectors"))


def link_embeddings(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Needs columns ``vec_id``, ``embedding`` and ``label``. Vectors with a null label,
    and those that are null, empty, zero or not finite throughout, link with nothing.
    Vectors of different lengths are never compared. Equal vectors are searched once.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    checked = rows.select("vec_id", F.struct("label", F.size("embedding").alias("size")).alias("kind"),
                          vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(checked.where("usable").groupBy("kind", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "embeddings")
    kind = distinct.schema["kind"].dataType.simpleString()
    graphs = stored(_blocks(distinct, "kind", SHARD).drop("copies").mapInPandas(
        lambda batches: build_shards(batches, cosine),
        f"kind {kind}, ids binary, vectors binary, levels array<binary>, beam long"), "embeddings")
    queries = _blocks(distinct, "kind", BLOCK).select(
        "kind", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    links = stored(graphs.join(queries, "kind").drop("kind").repartition("query_ids").mapInPandas(
        lambda batches: shard_links(batches, cosine), "a long, b long"), "embeddings")

    groups = stored(components(links), "embeddings")
    members = groups.union(groups.select("component", "component").distinct()).toDF("first_id", "component_id")
    grouped = stored(_blocks(distinct.join(members, "first_id"), "component_id", BLOCK), "embeddings")
    others = grouped.select("component_id", F.col("ids").alias("other_ids"), F.col("copies").alias("other_copies"),
                            F.col("vectors").alias("other_vectors"))
    counts = grouped.drop("copies").join(others.withColumnRenamed("other_copies", "copies"), "component_id").drop(
        "component_id").mapInPandas(lambda batches: count_links(batches, cosine), "first_id long, links long")
    totals = counts.groupBy("first_id").agg(F.sum("links").alias("links")).join(members, "first_id")
    named = distinct.join(totals, "first_id", "left").select(
        "kind", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"))
    linked = checked.where("usable").join(named, ["kind", "vector"]).select("vec_id", "n_links", "component_id")
    alone = checked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.93 or more and its group."""
    return link_embeddings(read(spark, sf_dir, "embeddings"))
