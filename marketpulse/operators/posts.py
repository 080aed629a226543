"""Posts: typing, versions, quarantine and the producer-side wire record."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import utc_timestamp
from marketpulse.functions.ranking import ranked
from marketpulse.sources.frames import WIRE_FIELDS, decode_frames

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Epoch seconds of 9999-12-31T23:59:59Z, the largest timestamp Spark represents.
_MAX_EPOCH = 253402300799
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _truncated(text: Column) -> Column:
    """Text read as a decimal number and truncated toward zero; null when not a number below 1e15."""
    d = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(1e15), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)))


def text_to_int(text: Column) -> Column:
    t = _truncated(text)
    return F.when((t >= _INT_MIN) & (t <= _INT_MAX), t.cast("int"))


def epoch_text_to_timestamp(text: Column) -> Column:
    t = _truncated(text)
    return F.when(F.abs(t) <= _MAX_EPOCH, F.timestamp_seconds(t.cast("long")))


def subreddit_of(permalink: Column) -> Column:
    """Element 2 (0-based) of the permalink split on '/', null when there is none."""
    return F.get(F.split(permalink, "/"), 2)


def valid_frames(topic: DataFrame) -> DataFrame:
    """Decoded valid messages, one row per distinct (partition, offset)."""
    return (
        decode_frames(topic)
        .where(F.col("valid"))
        .dropDuplicates(["partition", "offset"])
    )


def cast_posts(decoded_valid: DataFrame, *others: str) -> DataFrame:
    """Type the wire strings: counts to int, epoch text to timestamp, add the community; keep ``others`` as they are."""
    return decoded_valid.select(
        "partition", "offset", "timestamp", "id", "title", "selftext",
        text_to_int(F.col("score")).alias("score"),
        text_to_int(F.col("num_comments")).alias("num_comments"),
        "author",
        epoch_text_to_timestamp(F.col("created_utc")).alias("created_utc"),
        "url", "permalink",
        subreddit_of(F.col("permalink")).alias("subreddit"),
        *others,
    )


def latest_post_versions(decoded: DataFrame, fields: Sequence[str] = WIRE_FIELDS) -> DataFrame:
    """Newest version of every post id among valid messages.

    Only ``fields`` of the messages are shuffled and returned, typed, with the
    ``subreddit`` when ``permalink`` is among them.

    The version order is (timestamp, partition, offset); copies of one message are
    identical, so repeated deliveries cannot change the pick. ``max`` over a struct
    led by the version key is one aggregate with a map-side partial step, and the
    result stays hash-partitioned by ``id`` for the joins that follow.
    """
    version = F.struct(
        F.col("timestamp").alias("ts"),
        F.col("partition").alias("p"),
        F.col("offset").alias("o"),
        *[F.col(f) for f in fields if f != "id"],
    )
    latest = (
        decoded.where(F.col("valid") & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(version).alias("v"))
    )
    typed = {"score": text_to_int, "num_comments": text_to_int, "created_utc": epoch_text_to_timestamp}
    kept = [typed.get(f, lambda c: c)(F.col(f"v.{f}")).alias(f) for f in WIRE_FIELDS if f in fields and f != "id"]
    if "permalink" in fields:
        kept.append(subreddit_of(F.col("v.permalink")).alias("subreddit"))
    return latest.select(
        "id",
        *kept,
        F.col("v.ts").alias("version_ts"),
        F.col("v.p").alias("version_partition"),
        F.col("v.o").alias("version_offset"),
    )


def latest_by_version(posts: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Keep the row with the greatest (version_ts, version_partition, version_offset) per ``key``.

    Used to merge a stored posts table with a new batch; merging the same batch
    again gives the same rows.
    """
    cols = posts.columns
    version = F.struct(
        F.col("version_ts").alias("_ts"),
        F.col("version_partition").alias("_p"),
        F.col("version_offset").alias("_o"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    return posts.groupBy(*key).agg(F.max(version).alias("_v")).select(
        *[F.col(f"_v._row.{c}").alias(c) for c in cols]
    )


def quarantine_frames(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, once per (partition, offset), with the first failed check."""
    return (
        decoded.where(~F.col("valid"))
        .select("partition", "offset", "timestamp", "reason")
        .dropDuplicates(["partition", "offset"])
    )


def posts_to_wire(forum_posts: DataFrame, *others: str) -> DataFrame:
    """Nine-string wire record of each fetched post; nulls become the text 'None'. ``others`` stay as they are."""

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("None"))

    epoch = F.concat(F.col("created_utc").try_cast("long").cast("string"), F.lit(".0"))
    return forum_posts.select(
        text(F.col("id")).alias("id"),
        text(F.col("title")).alias("title"),
        text(F.col("selftext")).alias("selftext"),
        text(F.col("score").cast("long").cast("string")).alias("score"),
        text(F.col("num_comments").cast("long").cast("string")).alias("num_comments"),
        text(F.col("author")).alias("author"),
        text(epoch).alias("created_utc"),
        text(F.col("url")).alias("url"),
        text(F.col("permalink")).alias("permalink"),
        "fetched_at",
        *others,
    )


# Look-back of each listing time filter, in seconds; 'all' has none.
TIME_FILTER_SECONDS = {
    "hour": 3600,
    "day": 86400,
    "week": 7 * 86400,
    "month": 30 * 86400,
    "year": 365 * 86400,
    "all": None,
}


def latest_fetches(forum_posts: DataFrame) -> DataFrame:
    """Each post once, by its latest fetch (greatest fetched_at, then larger score)."""
    first = ["fetched_at", "score"]
    cols = first + [c for c in forum_posts.columns if c not in ("id", *first)]
    return (
        forum_posts.groupBy("id")
        .agg(F.max(F.struct(*cols)).alias("v"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def daily_top_posts(
    forum_posts: DataFrame, first: dt.date, last: dt.date, communities: Sequence[str] | None = None, k: int | None = None
) -> DataFrame:
    """Each community's top posts of every day, as ``top_posts`` gives them for the day that ends with the run date.

    Adds ``run_date`` and ``rank``. A post is created within one day only, so all days
    from ``first`` to ``last`` take one pass.
    """
    # Created after the run date minus one day and not after the run date, 00:00 UTC.
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.ceil(F.col("created_utc") / 86400).cast("int")).alias("run_date")
    posts = forum_posts if communities is None else forum_posts.where(F.col("subreddit").isin(*communities))
    within = latest_fetches(posts).select("*", day).where(F.col("run_date").between(first, last))
    order = Window.partitionBy("run_date", "subreddit").orderBy(F.desc("score"), "id")
    ranked_posts = within.withColumn("rank", F.row_number().over(order))
    return ranked_posts if k is None else ranked_posts.where(F.col("rank") <= k)


def listed_posts(forum_posts: DataFrame, community: str, time_filter: str, as_of: str) -> DataFrame:
    """A community's posts within a time filter as of a time.

    Each id counts once with its latest fetch (greatest fetched_at, then larger score).
    """
    if time_filter not in TIME_FILTER_SECONDS:
        raise ValueError(f"time filter must be one of {sorted(TIME_FILTER_SECONDS)}")
    latest = latest_fetches(forum_posts)
    end = F.unix_seconds(utc_timestamp(as_of))
    cond = (F.col("subreddit") == F.lit(community)) & (F.col("created_utc") <= end)
    span = TIME_FILTER_SECONDS[time_filter]
    if span is not None:
        cond = cond & (F.col("created_utc") > end - F.lit(span))
    return latest.where(cond)


def top_posts(
    forum_posts: DataFrame, community: str, time_filter: str, as_of: str, k: int | None = None
) -> DataFrame:
    """A community's top posts for a time filter as of a time, ranked by score then id.

    The final ordering is a distributed top-k (``TakeOrderedAndProject``); only the
    ``k`` winners are numbered.
    """
    needed = forum_posts.select("id", "fetched_at", "subreddit", "score", "num_comments", "title", "created_utc")
    out = ranked(listed_posts(needed, community, time_filter, as_of), [F.desc("score"), F.asc("id")], k)
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "id", F.col("score").cast("long").alias("score"),
        F.col("num_comments").cast("long").alias("num_comments"), "title", "created_utc",
    )


# Equivalent SQL (DuckDB) for the producer-side records.
POSTS_TO_WIRE_SQL = """
SELECT coalesce(id, 'None') AS id, coalesce(title, 'None') AS title, coalesce(selftext, 'None') AS selftext,
       coalesce(CAST(score AS VARCHAR), 'None') AS score,
       coalesce(CAST(num_comments AS VARCHAR), 'None') AS num_comments,
       coalesce(author, 'None') AS author,
       coalesce(CAST(CAST(trunc(created_utc) AS BIGINT) AS VARCHAR) || '.0', 'None') AS created_utc,
       coalesce(url, 'None') AS url, coalesce(permalink, 'None') AS permalink, fetched_at
FROM forum_posts
"""

# Top 25 of 'marketmoonshots' for the year before 2025-01-01 00:00 UTC (epoch 1735689600).
TOP_POSTS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, score DESC) AS rn FROM forum_posts
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id ASC) AS INTEGER) AS rank,
       id, score, num_comments, title, created_utc
FROM latest
WHERE rn = 1 AND subreddit = 'marketmoonshots'
  AND created_utc > 1735689600 - 365 * 86400 AND created_utc <= 1735689600
ORDER BY score DESC, id ASC
LIMIT 25
"""
