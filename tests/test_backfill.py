"""Publishing many days: each day's top posts, exactly once also after a stopped run."""

import os
import tempfile
from collections import defaultdict

import pytest

from marketpulse.operators.posts import top_posts, valid_frames
from marketpulse.plans import backfill
from marketpulse.sources import tables

FIRST, LAST = "2024-01-01", "2025-01-01"


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return tables.read_table(spark, d, "forum_posts"), tables.read_topic_table(spark, d)


def _messages(df):
    return sorted((*r["listing"], bytes(r["value"]), r["partition"], r["offset"]) for r in df.collect())


def test_stopped_run_is_completed_without_repeats(spark, inputs, monkeypatch):
    forum, topic = inputs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    record, blocks = backfill.record_finished, []

    def stop_after_one(*args):
        if blocks:
            raise KeyboardInterrupt  # the second block is written but not recorded
        blocks.append(record(*args))

    with monkeypatch.context() as stopped:
        stopped.setattr(backfill, "record_finished", stop_after_one)
        with pytest.raises(KeyboardInterrupt):
            backfill.backfill_daily_posts(spark, forum, topic, root, FIRST, LAST, days_at_once=200)
    early = _messages(backfill.published_messages(spark, root))
    whole = _messages(backfill.backfill_daily_posts(spark, forum, topic, root, FIRST, LAST, days_at_once=200))
    assert early and set(early) < set(whole)
    assert _messages(backfill.backfill_daily_posts(spark, forum, topic, root, FIRST, LAST)) == whole

    published = backfill.published_messages(spark, root)
    assert len({m[:3] for m in whole}) == len(whole) == valid_frames(published).count()
    assert published.where("key is null").count() == 0
    # Partitions and offsets go on from the topic; a key's offsets grow with the run date.
    of_key = {bytes(r["key"]): r["partition"] for r in topic.select("key", "partition").distinct().collect()}
    largest = {r["partition"]: r["offset"] for r in topic.groupBy("partition").agg({"offset": "max"}).toDF("partition", "offset").collect()}
    offsets = defaultdict(list)
    for r in published.collect():
        key = bytes(r["key"])
        assert of_key.setdefault(key, r["partition"]) == r["partition"] and r["offset"] > largest[r["partition"]]
        offsets[key].append((r["listing"]["run_date"], r["offset"]))
    for pairs in offsets.values():
        assert [o for _, o in sorted(pairs)] == sorted({o for _, o in pairs})


def test_days_equal_the_daily_listing(spark, inputs):
    forum, topic = inputs
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = backfill.backfill_daily_posts(spark, forum, topic, root, "2024-05-01", "2024-05-20", k=3).collect()
    community, day = max((r["listing"]["subreddit"], r["listing"]["run_date"]) for r in messages)
    got = sorted((r["listing"]["rank"], r["listing"]["id"]) for r in messages
                 if (r["listing"]["subreddit"], r["listing"]["run_date"]) == (community, day))
    want = top_posts(forum, community, "day", f"{day} 00:00:00", 3).collect()
    assert got == [(r["rank"], r["id"]) for r in want]
