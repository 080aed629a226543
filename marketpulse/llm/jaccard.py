"""Group documents whose word shingles overlap, without comparing all pairs.

With a similarity of at least ``percent`` two sets must share one of the first few
shingles (the prefix) under any order of all shingles. Several orders are used, each
rare shingles first, and a candidate pair must pass the filter of every one. How
common a shingle is comes from a table of counts of fixed size over all documents;
it only makes the filters sharper and never decides about a link.

Groups of thousands of copies would give millions of pairs. So each distinct set
stands for all documents that have it, and documents with the same smallest hash are
compared with one of them first. Only documents that are not yet
connected are then joined through the prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read, small_batches, split_by_ids, stored, with_texts
from marketpulse.llm.graph import components
from marketpulse.llm.words import U64, mix, shingle_hashes, slices, word_hashes

ORDERS = 3
HEADS = 4
CELL_BITS = 20
BLOCKS = 64


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order."""
    words, bounds = word_hashes(texts, fold_case=True)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingle_hashes(words[a:b], k))


def shingle_commonness(texts: DataFrame, k: int) -> np.ndarray:
    """For each of 2**20 groups of shingles, how far above average its documents are (a power of two)."""
    cells = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, np.int64)
        for batch in slices(batches, 0):
            hashes = np.concatenate(list(_sets(batch.column(0), k)))
            counts += np.bincount((hashes >> U64(64 - CELL_BITS)).astype(np.int64), minlength=cells)
        blocks = [part.tobytes() for part in np.split(counts, BLOCKS)] if counts.any() else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())],
                                         names=["block", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["block", "counts"])

    schema = "block int, counts binary"
    with small_batches(texts.sparkSession):
        summed = texts.mapInArrow(count, schema).repartition("block").mapInArrow(total, schema).collect()
    counts = np.zeros((BLOCKS, cells // BLOCKS), np.int64)
    for row in summed:
        counts[row["block"]] += np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    return np.log2(1 + counts / max(1.0, counts.mean())).astype(np.uint8)


def prefixes(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document the size and signature of its shingle set and its prefix under each order."""
    common = shingle_commonness(docs.select("text"), k)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("signature", pa.binary()),
                        ("heads", pa.list_(pa.int64())), ("prefix0", pa.list_(pa.int64())),
                        *((f"prefix{i}", pa.list_(pa.int32())) for i in range(1, ORDERS))])
    seeds = mix(np.arange(1, 1 + max(ORDERS, HEADS), dtype=U64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sizes, signatures, heads, first = [], [], [], [[] for _ in range(ORDERS)]
            for hashes in _sets(batch.column(1), k):
                n = len(hashes)
                sizes.append(n)
                sums = [int(np.add.reduce(mix(hashes + U64(i)))) for i in range(2)]
                signatures.append(np.array(sums, U64).tobytes() if n else None)
                heads.append([hashes[np.argmin(mix(hashes ^ s))].view(np.int64) for s in seeds[:HEADS]] if n else [])
                rank = common[(hashes >> U64(64 - CELL_BITS)).astype(np.int64)].astype(U64) << U64(56)
                length = n - (percent * n + 99) // 100 + 1 if n else 0
                for i, prefix in enumerate(first):
                    order = rank | (mix(hashes ^ seeds[i]) >> U64(8))
                    picked = np.argpartition(order, length - 1)[:length] if n else slice(0)
                    if i == 0 and n:
                        picked = picked[np.argsort(order[picked])]
                    # The later orders only filter candidates, for which half of the hash is enough.
                    prefix.append(hashes[picked].view(np.int64) if i == 0 else hashes[picked].astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()),
                 pa.array(heads, schema.field("heads").type),
                 *(pa.array(p, schema.field(f"prefix{i}").type) for i, p in enumerate(first))], schema=schema)

    ddl = "doc_id long, n_shingles long, signature binary, heads array<long>, prefix0 array<long>, " + ", ".join(
        f"prefix{i} array<int>" for i in range(1, ORDERS))
    return docs.mapInArrow(run, ddl)


def verified(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices([whole], 2, 3):
                keep = []
                for x, y in zip(_sets(batch.column(2), k), _sets(batch.column(3), k)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = with_texts(pairs, docs)
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), "jaccard")


def _similar_size(x: Column, y: Column, percent: int) -> Column:
    return (100 * x >= percent * y) & (100 * y >= percent * x)


def near_copies(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    Words are compared without regard to the case of A-Z. Documents are linked when
    their sets of ``k``-word shingles have a Jaccard similarity of ``percent`` or
    more; a text with fewer words is one shingle, and one without words (or null) is
    linked with nothing. The component is named by its smallest id. Rows with the
    same id count as one document with several texts.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(prefixes(docs, k, percent), "jaccard")
    classes = stored(sets.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id")), "jaccard")
    chosen = sets.join(
        classes, [sets.signature == classes.signature, sets.doc_id == classes.first_id], "left_semi").drop("signature")

    # A few comparisons per document: each with the first document that has the same smallest hash.
    heads = chosen.select("doc_id", "n_shingles", F.posexplode("heads").alias("i", "head"))
    pivots = heads.groupBy("i", "head").agg(F.min(F.struct("doc_id", "n_shingles")).alias("p"), F.count(F.lit(1)).alias("n"))
    star = heads.join(pivots.where("n > 1"), ["i", "head"]).where(
        (F.col("doc_id") != F.col("p.doc_id")) & _similar_size(F.col("n_shingles"), F.col("p.n_shingles"), percent)
    ).select(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = verified(star, docs, k, percent)
    known = components(links)

    # Documents of different components that share a shingle of the first prefix.
    postings = chosen.select("doc_id", "n_shingles", "prefix0").join(known, chosen.doc_id == known.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.posexplode("prefix0").alias("at", "shingle"))
    mixed = postings.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    postings = stored(postings.join(mixed.select("shingle"), "shingle"), "jaccard")
    x, y = postings.alias("x"), postings.alias("y")
    # Nothing before the first shared shingle is shared, which bounds what two sets can have in common.
    most = F.least(F.col("x.n_shingles") - F.col("x.at"), F.col("y.n_shingles") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & ((100 + percent) * most >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles")))
                   ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    others = [f"prefix{i}" for i in range(1, ORDERS)]
    pairs = stored(pairs, "jaccard")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    orders = split_by_ids(chosen.select("doc_id", *others), "doc_id", ids)[0]
    for side in ("a", "b"):
        pairs = pairs.join(orders.select(F.col("doc_id").alias(side), F.struct(*others).alias(f"of_{side}")), side)
    for name in others:
        pairs = pairs.where(F.arrays_overlap(F.col("of_a")[name], F.col("of_b")[name]))
    more = verified(pairs.select("a", "b"), docs, k, percent)

    joined = components(links.union(more))
    named = classes.join(joined, classes.first_id == joined.node, "left").select(
        "signature", F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "signature").join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Of rows with the same id one stays; rows with a null id are not changed.
    """
    groups = stored(near_copies(docs, k, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n")), "jaccard")
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_id"))
    likely, others = split_by_ids(docs, "doc_id", groups.where("component_id <> doc_id or n > 1").select("doc_id"))
    nameless = likely.where("doc_id is null")
    settled = likely.where("doc_id is not null").join(copies, F.col("doc_id") == F.col("_id"), "left_anti")
    return others.unionByName(nameless).unionByName(settled.dropDuplicates(["doc_id"]))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.9."""
    return near_copies(read(spark, sf_dir, "documents"), k=3, percent=90)
