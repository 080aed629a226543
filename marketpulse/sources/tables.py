"""Reading the input tables and declaring the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

BARS_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in BAR_COLUMNS]
)

INDICATOR_COLUMNS = [
    "rsi", "macd_hist", "ema_21", "ema_50", "ema_200", "atr", "bb_lower", "bb_mid", "bb_upper",
]

INDICATORS_SCHEMA = T.StructType(
    list(BARS_SCHEMA.fields) + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
)

SENTIMENT_TYPE = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("cashtags", T.ArrayType(T.StringType())),
        T.StructField("title_sentiment", SENTIMENT_TYPE),
        T.StructField("selftext_sentiment", SENTIMENT_TYPE),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("version_partition", T.IntegerType()),
        T.StructField("version_offset", T.LongType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table below ``root``, optionally projected.

    Projection and later filters reach the Parquet scan (``ReadSchema`` and
    ``PushedFilters`` in the plan), so only the needed columns and row groups are read.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_topic_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_topic").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields]
    )


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_bars").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BARS_SCHEMA.fields]
    )


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read the listing-status file with every column as text.

    A CSV file is read with a header and no type inference, and with no text
    treated as missing, so a symbol spelled ``NA`` stays a symbol. Parquet columns
    are cast to string.
    """
    if path.endswith(".csv"):
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("nullValue", "\u0000")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
