"""The post topic as a table: offset-bounded scans and appends by the producer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import utc_timestamp
from marketpulse.sources.frames import WIRE_FIELDS, frame_value
from marketpulse.sources.store import VersionedTable

TOPIC_NAME = "market_posts"
TOPIC_PARTITIONS = 5
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def messages_from(topic: DataFrame, starting_offsets: DataFrame | dict[int, int] | str = "earliest") -> DataFrame:
    """Messages at or after each partition's starting offset, as delivered (repeats included).

    ``starting_offsets`` is 'earliest', a dict or a (partition, start_offset) frame;
    a partition with no start is read from its earliest message.
    """
    msgs = topic.select(*TOPIC_COLUMNS)
    if isinstance(starting_offsets, str):
        if starting_offsets != "earliest":
            raise ValueError("starting_offsets must be 'earliest', a dict or a DataFrame")
        return msgs
    if isinstance(starting_offsets, dict):
        spark = topic.sparkSession
        starts = spark.createDataFrame(
            [(int(p), int(o)) for p, o in starting_offsets.items()], "partition int, start_offset bigint"
        )
    else:
        starts = starting_offsets.select("partition", "start_offset")
    # One row per partition of the topic.
    joined = msgs.join(F.broadcast(starts), "partition", "left")
    return joined.where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).select(*TOPIC_COLUMNS)


def scan_topic(topic: DataFrame, starting_offsets: DataFrame | dict[int, int] | str = "earliest") -> DataFrame:
    """``messages_from`` with every (partition, offset) once."""
    return messages_from(topic, starting_offsets).dropDuplicates(["partition", "offset"])


def next_offsets(messages: DataFrame) -> DataFrame:
    """Offset to resume from in each partition after reading ``messages``."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def encode_post_frames(wire: DataFrame, *others: str) -> DataFrame:
    """Key (UTF-8 author) and framed value of each wire record; ``others`` stay as they are."""
    return wire.select(
        "id", "fetched_at",
        F.encode(F.col("author"), "UTF-8").alias("key"),
        frame_value([F.col(f) for f in WIRE_FIELDS]).alias("value"),
        *others,
    )


def plan_publish(
    encoded: DataFrame, existing: DataFrame, publish_time: str | None = None, order: Sequence[str] = ("fetched_at", "id")
) -> DataFrame:
    """Assign partitions and offsets to new messages for an append to the topic.

    A key already on the topic keeps its partition; a new key goes to
    ``pmod(hash(key), 5)``. Offsets continue after each partition's largest offset
    and grow in ``order`` within a partition; they are unique but may have
    gaps (a globally sorted, range-partitioned id, so no task sees every message).
    Other columns are kept after those of the topic.
    """
    known = existing.groupBy("key").agg(F.min("partition").alias("known_partition"))
    base = existing.groupBy("partition").agg(F.max("offset").alias("base"))
    routed = encoded.join(known, "key", "left").withColumn(
        "partition",
        F.coalesce(F.col("known_partition"), F.pmod(F.hash("key"), F.lit(TOPIC_PARTITIONS))).cast("int"),
    )
    ordered = routed.orderBy("partition", *order).withColumn("_seq", F.monotonically_increasing_id())
    ts = F.current_timestamp() if publish_time is None else utc_timestamp(publish_time)
    return ordered.join(F.broadcast(base), "partition", "left").select(
        "key", "value", F.lit(TOPIC_NAME).alias("topic"), "partition",
        (F.coalesce(F.col("base"), F.lit(-1)) + 1 + F.col("_seq")).alias("offset"),
        ts.alias("timestamp"),
        *[c for c in encoded.columns if c not in ("id", "key", "value")],
    )


def append_to_topic(messages: DataFrame, topic_path: str, batch_id: str) -> DataFrame:
    """Append messages to the topic folder as one batch and return them as written.

    Each attempt writes to a folder of its own, and only after the whole write has
    succeeded does the batch's manifest name it. So a failed append can be tried
    again, and a batch that is published twice counts once.
    """
    batch = VersionedTable(messages.sparkSession, f"{topic_path.rstrip('/')}/batch={batch_id}")
    return batch.replace(messages.select(*TOPIC_COLUMNS), note="published").select(*TOPIC_COLUMNS)
