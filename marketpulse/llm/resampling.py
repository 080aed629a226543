"""Draw the documents that most resemble a target collection, with seeded noise.

Every word and pair of neighbouring words falls into one of a fixed number of buckets.
How much more frequent a bucket is in the target than in the corpus gives its gain; a
document's weight is the mean gain of its words and pairs. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in proportion
to their importance.

The lowest sum still drawn is found without sorting the corpus: a quantile sketch
brackets it, exact counts outside the bracket confirm or widen it, and only the rows
inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.ranking import ranked
from marketpulse.llm.common import read, stored
from marketpulse.llm.words import slices

BUCKETS = 10_000
# Rows that are sorted at once to find a cutoff.
SORTED_ROWS = 100_000

# A word is a run of digits, letters and bytes of non-ASCII characters; A-Z count as a-z.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

# Remainders of the CRC-32 polynomial for every byte.
CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC = (CRC >> np.uint32(1)) ^ np.where(CRC & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
ONES, BYTE_MASK, EIGHT = np.uint32(0xFFFFFFFF), np.uint32(0xFF), np.uint32(8)
LONG_WORD = 64


def _crc_over(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Continue one CRC-32 per word over the word's bytes, all words side by side."""
    order = np.argsort(-lengths, kind="stable")
    crc, at, left = state[order], starts[order], lengths[order]
    alive = np.searchsorted(-left, -np.arange(min(LONG_WORD, left[0] if len(left) else 0)), "left")
    for place, n in enumerate(alive):
        crc[:n] = CRC[(crc[:n] ^ data[at[:n] + place]) & BYTE_MASK] ^ (crc[:n] >> EIGHT)
    for i in range(np.searchsorted(-left, -LONG_WORD, "left")):
        rest = data[at[i] + LONG_WORD:at[i] + left[i]]
        crc[i] = zlib.crc32(rest, int(crc[i] ^ ONES)) ^ 0xFFFFFFFF
    out = np.empty_like(crc)
    out[order] = crc
    return out


def word_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and text number and bucket of every word and pair of neighbouring words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = FOLDED[np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    # A gap between texts keeps their words apart.
    inside = np.insert(IN_WORD[data], offsets[1:], False)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(offsets[1:] + np.arange(len(texts)), starts)
    starts = starts - text
    words = _crc_over(np.full(len(starts), ONES), data, starts, lengths)
    first = np.flatnonzero(text[1:] == text[:-1])
    spaced = CRC[(words[first] ^ np.uint32(32)) & BYTE_MASK] ^ (words[first] >> EIGHT)
    pairs = _crc_over(spaced, data, starts[first + 1], lengths[first + 1])
    hashed = (np.concatenate([words, pairs]) ^ ONES) % np.uint32(buckets)
    return np.bincount(text, minlength=len(texts)), np.concatenate([text, text[first]]), hashed


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words and pairs of all texts (one column) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches, 0):
            counts += np.bincount(word_buckets(batch.column(0), buckets)[2], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    corpus_sum, target_sum = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_sum / ((s + 1) * target_sum)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(
    docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (words and pairs) and ``weight`` of every document.

    Texts without words, null ones included, weigh 0. Repeated rows count each time,
    an empty target or corpus is allowed, and other columns are left out.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    gains = bucket_gains(bucket_counts(source.select(text_col), buckets),
                         bucket_counts(target.select(F.col(text_col).cast("string")), buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            n_words, text, bucket = word_buckets(batch.column(1), buckets)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.bincount(text, weights=gains[bucket], minlength=batch.num_rows).astype(np.int64)
            columns = [batch.column(0), *map(pa.array, (n_words, n, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return source.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def kth_largest(rows: DataFrame, value: Column, k: int) -> int:
    """The ``k``-th largest of the whole numbers ``value``, of which there must be at least ``k``."""
    rows = rows.select(value.alias("value"))
    n, low, high = rows.agg(F.count("value"), F.min("value"), F.max("value")).first()
    while n > SORTED_ROWS and low < high:
        margin = 0.001
        while True:
            share = 1 - k / n
            places = F.array(F.lit(max(0.0, share - margin)), F.lit(min(1.0, share + margin)))
            sketched = F.percentile_approx("value", places, F.lit(10_000))
            near = rows.agg(sketched if margin < 1 else F.array(F.min("value"), F.max("value"))).first()[0]
            above, top, below = rows.agg(
                F.count_if(F.col("value") > near[1]), F.count_if(F.col("value") == near[1]),
                F.count_if((F.col("value") >= near[0]) & (F.col("value") < near[1]))).first()
            if above < k <= above + top + below:
                break
            margin *= 10
        if k <= above + top:
            return near[1]
        k, n, low, high = k - above - top, below, near[0], near[1] - 1
        rows = rows.where(F.col("value").between(low, high))
    if low == high:
        return low
    return rows.orderBy(F.desc("value")).limit(k).agg(F.min("value")).first()[0]


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends only on the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(weights: DataFrame, percent: int, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``min_words`` words.

    Adds ``score`` (weight and noise) and ``rank``, which counts drawn documents from
    1 by descending score, then ascending ``doc_id``, and is null for all others. A row
    without an id has no score and is never drawn. Rows that repeat an id share its noise.
    """
    scored = stored(weights.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling")
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    k = percent * scored.where(able).count() // 100
    if not k:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    lowest = kth_largest(scored.where(able), F.col("score"), k)
    tied = able & (F.col("score") == lowest)
    above, ties = scored.agg(F.count_if(able & (F.col("score") > lowest)), F.count_if(tied)).first()
    drawn = able & (F.col("score") >= lowest)
    if above + ties > k:
        last = ~kth_largest(scored.where(tied), F.bitwise_not("doc_id"), k - above)
        drawn &= (F.col("score") > lowest) | (F.col("doc_id") <= last)
    order = [F.desc("score"), F.asc("doc_id")]
    # Rows that repeat the last id drawn may be one too many.
    top = ranked(scored.where(drawn), order, None).withColumn(
        "rank", F.when(F.col("rank") <= k, F.col("rank").cast("long")))
    rest = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return top.select(*rest.columns).union(rest)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by their likeness to the benchmark texts."""
    weights = importance_weights(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return resample(weights, percent=25).select("doc_id", "n_features", "weight", "score", "rank")
