"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import run_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile hands rows to Python in batches of about ``BATCH_BYTES``.

    By default a batch is 10,000 rows of any length, which the executor and its Python
    worker each hold in memory outside the heap. A limit that the session has set stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back.

    Later steps then see the same rows even when executors are lost, and nothing
    upstream runs twice.
    """
    path = run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Inside a higher-order function an expression is evaluated again for every
    element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


FILTER_BITS = 1 << 23


def split_by_ids(df: DataFrame, col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``col`` may be among the values of the one column of ``ids``, and the others.

    The values are hashed into a bitmap of fixed size (1 MB), which is broadcast, so
    the rows are told apart before anything is shuffled. The first part also holds a
    few rows that only share a hash; a join must settle them.
    """
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1

    member = place(F.col(ids.columns[0]))
    # Longer than every name of the caller, so that none of its columns is overwritten.
    own = "_" * (1 + max(map(len, df.columns)))
    bucket, bits = f"{own}bucket", f"{own}bits"
    bitmaps = ids.groupBy(F.bitmap_bucket_number(member).alias(bucket)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias(bits))
    bit = F.bitmap_bit_position(place(F.col(col)))
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False))
    marked = df.withColumn(bucket, F.bitmap_bucket_number(place(F.col(col)))).join(
        F.broadcast(bitmaps), bucket, "left")
    return marked.where(hit).select(*df.columns), marked.where(~hit).select(*df.columns)


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text_a`` and ``text_b`` to rows that name two documents ``a`` and ``b``."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = stored(split_by_ids(docs, "doc_id", ids)[0], "texts")
    return pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
