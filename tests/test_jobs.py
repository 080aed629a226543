"""Jobs that write tables: reruns change nothing, appends respect the topic's rules."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketpulse.operators import posts
from marketpulse.plans import jobs, queries
from marketpulse.sources import tables, topic
from marketpulse.sources.store import VersionedTable


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_posts_ingest_rerun_is_harmless(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = tables.read_topic_table(spark, d)
    listings = tables.read_listings(spark, tables.table_path(d, "listings"))
    first = _sorted(jobs.posts_ingest(spark, t, listings, f"{work}/posts", f"{work}/q"))
    second = _sorted(jobs.posts_ingest(spark, t, listings, f"{work}/posts", f"{work}/q"))
    assert first == second
    latest = queries.latest_post_versions(spark, d)
    assert len(first) == latest.count()


def test_market_refresh_rerun_leaves_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = jobs.posts_ingest(
        spark, tables.read_topic_table(spark, d),
        tables.read_listings(spark, tables.table_path(d, "listings")), f"{work}/posts", f"{work}/q",
    )
    bars = tables.read_bars(spark, d)
    payloads = tables.read_table(spark, d, "profile_payloads")
    a = _sorted(jobs.market_refresh(spark, stored, bars, payloads, f"{work}/t", "2024-12-31", "1y"))
    snap = {n: _sorted(VersionedTable(spark, f"{work}/t/{n}").read()) for n in ("indicators", "stock_profiles", "etf_profiles")}
    b = _sorted(jobs.market_refresh(spark, stored, bars, payloads, f"{work}/t", "2024-12-31", "1y"))
    assert a == b
    for n, rows in snap.items():
        assert _sorted(VersionedTable(spark, f"{work}/t/{n}").read()) == rows


def test_publish_rules(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    existing = tables.read_topic_table(spark, d)
    new = queries.publish_posts_to_topic(spark, d)
    assert new.count() == tables.read_table(spark, d, "forum_posts").count()
    both = existing.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    # One partition per key across old and new messages.
    assert both.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    # New offsets are above every old offset of their partition and unique.
    base = existing.groupBy("partition").agg(F.max("offset").alias("m"))
    assert new.join(base, "partition").where("offset <= m").count() == 0
    assert new.groupBy("partition", "offset").count().where("count > 1").count() == 0
    # Within a key, offsets grow with the fetch time.
    planned = topic.plan_publish(queries.encode_post_frames(spark, d), existing).checkpoint()
    w = Window.partitionBy("key").orderBy("offset")
    ordered = planned.withColumn("prev", F.lag("fetched_at").over(w))
    assert ordered.where("prev > fetched_at").count() == 0
    # Round trip: decoding gives back the wire fields.
    dec = posts.valid_frames(new)
    assert dec.count() == new.count()


def test_market_refresh_merges_profiles_of_different_runs(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.createDataFrame([("1", ["S", "E", "X", "N"])], "id string, cashtags array<string>")
    bars = spark.createDataFrame([], tables.BARS_SCHEMA)
    # Made-up profile responses.
    old = [
        ("S", dt.datetime(2024, 1, 1), '{"quoteType": "EQUITY", "sector": "Energy", "beta": 1}'),
        ("E", dt.datetime(2024, 1, 1), '{"quoteType": "ETF", "beta": 3}'),
        ("X", dt.datetime(2024, 1, 1), '{"quoteType": "INDEX"}'),
    ]
    new = [
        ("S", dt.datetime(2024, 1, 2), '{"quoteType": "EQUITY", "beta": 2}'),
        ("E", dt.datetime(2024, 1, 2), '{"quoteType": "ETF", "beta": null}'),
    ]

    def run(rows):
        payloads = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, payload string")
        jobs.market_refresh(spark, stored, bars, payloads, work, "2024-01-02")
        return {k: VersionedTable(spark, f"{work}/{k}_profiles_wide").read().first().asDict() for k in ("stock", "etf")}

    run(old)
    merged = run(new)
    assert merged["stock"]["sector"] == "Energy" and merged["stock"]["beta"] == 2
    assert merged["etf"]["beta"] == 3
    assert run(old) == merged
    report = {(r["ticker"], r["quote_type"], r["reason"]) for r in spark.read.parquet(f"{work}/profile_report").collect()}
    assert {("X", "INDEX", "quote_type"), ("N", None, "missing")} <= report


def test_failed_append_can_be_retried(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = spark.range(20).select(
        F.lit(b"a").alias("key"), F.lit(b"v").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    broken = messages.withColumn("topic", F.when(F.col("offset") == 19, F.raise_error(F.lit("lost"))).otherwise("t"))
    attempts = iter([broken, messages])
    written, n = jobs.with_retries(lambda: topic.append_to_topic(next(attempts), work, "1"), "publish", wait_s=0)
    assert n == 2 and sorted(r["offset"] for r in written.collect()) == list(range(20))
    with pytest.raises(PySparkException):
        topic.append_to_topic(broken, work, "1")


def test_listed_posts_of_one_day(spark):
    noon = int(dt.datetime(2024, 5, 2, 12, tzinfo=dt.timezone.utc).timestamp())
    rows = [("a", "x", 1, noon, 1), ("a", "x", 5, noon, 2), ("b", "y", 1, noon, 1), ("c", "x", 1, noon - 86400, 1)]
    forum = spark.createDataFrame(rows, "id string, subreddit string, score int, created_utc long, fetched_at int")
    listed = posts.listed_posts(forum, "x", "day", "2024-05-03 00:00:00").collect()
    assert [(r["id"], r["score"]) for r in listed] == [("a", 5)]
