"""Pack tokenized documents into fixed-size training sequences.

Only the histogram of piece lengths (at most ``capacity`` numbers) decides the
packing, so the plan is made on the driver whatever the size of the corpus. It
first fixes pairs that dominate every other way to fill a sequence (Martello and
Toth's reduction) and then places the rest by best fit, longest first. The plan is
a short list of slots; each piece finds its slot by its length and its rank among
the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import read, stored
from marketpulse.llm.words import slices

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_BYTES = 32 << 20


class WordIds(dict):
    """Token ids of text segments as little-endian 32-bit bytes, encoded on first use.

    A space between two other characters always starts a new segment for this
    vocabulary, so segments are encoded independently and repeated words cost one
    look-up. The cache starts anew when it has grown to about ``CACHE_BYTES``.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        self._encode = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        ).encode_ordinary
        self._bytes = 0

    def __missing__(self, segment: str) -> bytes:
        ids = array("I", self._encode(segment)).tobytes()
        # An entry takes about 200 bytes besides its text and ids.
        self._bytes += 200 + 2 * len(segment) + len(ids)
        if self._bytes > CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = text.split(" ")
        segments = [words[0]]
        for word in words[1:]:
            # Spaces next to other white space are encoded with what surrounds them.
            if word[:1].strip() and segments[-1][-1:].strip():
                segments.append(" " + word)
            else:
                segments[-1] += " " + word
        return b"".join(map(self.__getitem__, segments))


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, id_col: str = "doc_id",
    text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens.

    A document's ids end with ``END_ID``; a null text counts as empty. A longer
    document is cut so that only its first piece is shorter than ``capacity``.
    ``block`` and ``rank`` number the pieces of one length within a batch.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as f:
        ranks = f.read()
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("block", pa.int64()), ("rank", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.list_(pa.int32())))
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(ranks), array("I", [END_ID]).tobytes()
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, 1):
            rows, seen = [], {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = words.encode(text.as_py() or "") + end
                n = len(data) // 4
                start, stop = 0, n % capacity or capacity
                for piece in range(-(-n // capacity)):
                    part, length = data[4 * start:4 * stop], stop - start
                    rank = seen.get(length, 0)
                    seen[length] = rank + 1
                    row = (doc_id, piece, start, length, zlib.crc32(part), block, rank)
                    rows.append((*row, np.frombuffer(part, np.int32)) if with_ids else row)
                    start, stop = stop, stop + capacity
            block += 1
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, rank long"
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(run, ddl + (", ids array<int>" if with_ids else ""))


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots ``(length, first_rank, count, first_sequence, offset)``.

    The pieces of ``length`` ranked from ``first_rank`` go one each to ``count``
    consecutive sequences from ``first_sequence``, at ``offset``.
    """
    left = {length: n for length, n in histogram.items() if n}
    used = dict.fromkeys(left, 0)
    slots: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        slots.append((length, used[length], count, first, offset))
        used[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]

    for length in sorted(left, reverse=True):
        while left.get(length) and (partner := dominating_partner(left, length, capacity)) is not None:
            if not partner:
                count = left[length]
                place(length, count, sequences, 0)
            else:
                count = left[length] // 2 if partner == length else min(left[length], left[partner])
                place(length, count, sequences, 0)
                place(partner, count, sequences, length)
            sequences += count

    # Open sequences: free space, first sequence and how many are alike.
    open_: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        while n := left.get(length, 0):
            at = bisect_left(open_, (length,))
            if at < len(open_):
                free, first, alike = open_.pop(at)
            else:
                free, first = capacity, sequences
                alike = -(-n // (capacity // length))
                sequences += alike
            each = min(free // length, n)
            filled = min(alike, n // each)
            for k in range(each):
                place(length, filled, first, capacity - free + k * length)
            for rest in ((free - each * length, first, filled), (free, first + filled, alike - filled)):
                if rest[0] and rest[2]:
                    insort(open_, rest)
    return slots


def dominating_partner(left: dict[int, int], length: int, capacity: int) -> int | None:
    """The piece length that is provably best beside ``length``: 0 for none, null if not provable.

    A partner dominates when it fills the space exactly, or when every set of two or
    more other pieces that fits is no longer than the partner alone.
    """
    free = capacity - length
    others = sorted(x for x in left if x <= free and (x != length or left[x] > 1))
    if not others:
        return 0
    best = others[-1]
    if best == free:
        return best
    smallest = [x for x in others[:3] for _ in range(min(3, left[x] - (x == length)))][:3]
    if len(smallest) < 2 or smallest[0] + smallest[1] > free:
        return best
    if len(smallest) == 3 and sum(smallest) <= free:
        return None
    low, high, longest_pair = 0, len(others) - 1, 0
    while low <= high:
        pair = others[low] + others[high]
        if pair > free or (low == high and left[others[low]] - (others[low] == length) < 2):
            high -= 1
        else:
            longest_pair = max(longest_pair, pair)
            low += 1
    return best if longest_pair <= best else None


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, id_col: str = "doc_id",
    text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Sequences hold at most ``capacity`` tokens and are filled from 0 without gaps.
    Repeated rows are packed as separate documents, an empty table gives no rows and
    other columns are ignored. ``with_ids`` adds the token ids themselves.
    """
    spark = docs.sparkSession
    pieces = stored(tokenized_pieces(docs, tokenizer_dir, capacity, id_col, text_col, with_ids), "packing")
    per_block = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = per_block.select("block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most a few slots for each possible length.
    slots = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "slot_length long, first_rank long, count long, first_sequence long, offset long",
    )
    overall = F.col("before") + F.col("rank")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return (
        pieces.join(first_rank, ["block", "length"])
        .join(
            F.broadcast(slots),
            (F.col("length") == F.col("slot_length"))
            & (overall >= F.col("first_rank")) & (overall < F.col("first_rank") + F.col("count")),
        )
        .select(*columns, (F.col("first_sequence") + overall - F.col("first_rank")).alias("sequence_id"), "offset")
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, sf_dir, "documents"), os.environ["TOKENIZER_DIR"])
