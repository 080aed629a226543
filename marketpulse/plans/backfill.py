"""Publish the top posts of many past days to the topic, restartably.

Days are published in blocks. A block's messages are written to a folder of their own;
only then is each of its days recorded as finished, together with that folder. The
topic consists of recorded folders, so what a stopped run left behind is never read,
and running a day again adds nothing once it is finished.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.posts import daily_top_posts, posts_to_wire
from marketpulse.sources.store import finished_runs, record_finished
from marketpulse.sources.tables import TOPIC_SCHEMA
from marketpulse.sources.topic import TOPIC_COLUMNS, encode_post_frames, plan_publish

LISTING = "listing struct<run_date:date,subreddit:string,rank:int,id:string,score:bigint>"


def published_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages of finished days, each with the ``listing`` entry that it publishes."""
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_SCHEMA), LISTING])
    paths = sorted(set(finished_runs(spark, root).values()))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def backfill_daily_posts(
    spark: SparkSession, forum_posts: DataFrame, topic: DataFrame, root: str, first: str, last: str,
    communities: list[str] | None = None, k: int | None = None, days_at_once: int = 100,
) -> DataFrame:
    """Append each community's top posts of every day from ``first`` to ``last`` to the topic.

    ``topic`` holds the messages from elsewhere; those published here are below ``root``.
    Returns the messages of the asked days. A day's messages have greater offsets than
    those of earlier days, if days are first run in order.
    """
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    done = finished_runs(spark, root)
    days = [d for d in (start + dt.timedelta(i) for i in range((end - start).days + 1)) if str(d) not in done]
    for i in range(0, len(days), days_at_once):
        block = days[i:i + days_at_once]
        posts = daily_top_posts(forum_posts, block[0], block[-1], communities, k).where(F.col("run_date").isin(block))
        listed = posts.withColumn("listing", F.struct("run_date", "subreddit", "rank", "id", F.col("score").cast("long").alias("score")))
        existing = topic.select(TOPIC_COLUMNS).unionByName(published_messages(spark, root).select(TOPIC_COLUMNS))
        messages = plan_publish(
            encode_post_frames(posts_to_wire(listed, "listing"), "listing"), existing, order=("listing.run_date", "fetched_at", "id"))
        path = f"{root}/messages/{block[0]}-{uuid.uuid4().hex[:8]}"
        messages.select(*TOPIC_COLUMNS, "listing").write.parquet(path)
        record_finished(spark, root, [str(d) for d in block], path)
    return published_messages(spark, root).where(F.col("listing.run_date").between(start, end))
