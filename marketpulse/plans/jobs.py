"""The post job, the market job and the scheduled daily run."""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.operators import bars as bars_ops
from marketpulse.operators import cashtags, indicators, posts, profiles
from marketpulse.operators.sentiment import ClassifierFactory, lexicon_classifier, with_sentiment
from marketpulse.sources import topic as topic_ops
from marketpulse.sources.frames import decode_frames
from marketpulse.sources.posts_table import upsert_posts
from marketpulse.sources.store import VersionedTable, upsert_by_key
from marketpulse.sources.tables import INDICATORS_SCHEMA, POSTS_SCHEMA

log = logging.getLogger("marketpulse")

PROFILE_LONG_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("num_value", T.DoubleType()),
        T.StructField("text_value", T.StringType()),
        T.StructField("date_value", T.DateType()),
        T.StructField("value_kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def log_counts(df: DataFrame, key: str, what: str) -> dict:
    """Log the row count per value of ``key`` (a small aggregate) and return it."""
    counts = {r[key]: r["n"] for r in df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    log.warning("%s: %s", what, counts)
    return counts


def enrich_posts(decoded: DataFrame, listings: DataFrame, factory: ClassifierFactory) -> DataFrame:
    """Latest versions of valid messages, tagged with tickers and scored for sentiment."""
    latest = posts.latest_post_versions(decoded)
    tagged = cashtags.tag_posts(latest, cashtags.symbol_dictionary(listings))
    return with_sentiment(tagged, factory).select(*POSTS_SCHEMA.fieldNames())


def write_quarantine(decoded: DataFrame, quarantine_path: str) -> str:
    """Write this run's undecodable messages to their own folder below ``quarantine_path``."""
    path = f"{quarantine_path.rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    posts.quarantine_frames(decoded).write.mode("errorifexists").parquet(path)
    return path


def posts_ingest(
    spark: SparkSession,
    topic: DataFrame,
    listings: DataFrame,
    table_root: str,
    quarantine_path: str,
    starting_offsets="earliest",
    factory: ClassifierFactory = lexicon_classifier,
) -> DataFrame:
    """Topic to posts table: decode, quarantine bad frames, keep newest versions, tag, score, upsert.

    The decoded topic feeds both the quarantine and the posts, so it is persisted
    (memory and disk) rather than decoded twice; a lost executor recomputes its
    blocks from lineage. The quarantine write and the posts upsert run as
    concurrent Spark jobs.
    """
    # Repeated deliveries fall away in the quarantine and the newest versions.
    messages = topic_ops.messages_from(topic, starting_offsets)
    decoded = decode_frames(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            bad = pool.submit(write_quarantine, decoded, quarantine_path)
            stored = pool.submit(upsert_posts, spark, table_root, enrich_posts(decoded, listings, factory))
            log_counts(spark.read.parquet(bad.result()), "reason", "quarantined frames per reason")
            return stored.result()
    finally:
        decoded.unpersist()


def profile_merge(stored: DataFrame, values: DataFrame, kind: str) -> DataFrame:
    """Merge responses of one kind into a stored long profile table, in fetch order.

    Each stored value keeps the response it came from, so replaying an older
    response changes nothing. Symbols are stored in order, so that a look-up reads few
    files, and a symbol's repeated payload text compresses to little more than one copy.
    """
    both = stored.withColumn("kind", F.lit(kind)).unionByName(values)
    merged = profiles.latest_profile_values(both.repartitionByRange("symbol"), kind)
    return merged.select(*PROFILE_LONG_SCHEMA.fieldNames()).sortWithinPartitions("symbol", "field")


def log_rejected(responses: DataFrame, path: str, what: str) -> None:
    """Write symbol, quote type and reason of each response to a new log folder; log counts per reason."""
    responses.write.mode("errorifexists").parquet(path)
    log_counts(responses.sparkSession.read.schema(responses.schema).parquet(path), "reason", what)


def market_refresh(
    spark: SparkSession,
    posts_table: DataFrame,
    bars: DataFrame,
    payloads: DataFrame,
    tables_root: str,
    as_of: str | dt.date,
    period: str = "1y",
) -> DataFrame:
    """Posts table to profile and indicator tables; returns the indicator rows it wrote.

    Tickers come from the stored posts. Profiles of those tickers are merged into
    the stock table (an explicit null clears) and the ETF table (a null keeps);
    rejected and missing profiles are logged and reported, never fatal. Prices are
    cut to the period first, then filled and turned into indicators, and upserted
    by (ticker, date). Rerunning with the same inputs rewrites identical tables.
    """
    # The ticker list (bounded by the symbol dictionary) feeds three branches, so
    # it is computed once and held in memory and disk.
    tickers = cashtags.mentioned_tickers(posts_table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Profiles and prices touch different tables, so the two branches are
        # submitted as concurrent Spark jobs; an error in either is raised here.
        with ThreadPoolExecutor(max_workers=2) as pool:
            prof = pool.submit(_refresh_profiles, spark, tickers, payloads, tables_root)
            ind = pool.submit(_refresh_indicators, spark, tickers, bars, tables_root, as_of, period)
            prof.result()
            return ind.result()
    finally:
        tickers.unpersist()


def _refresh_profiles(spark: SparkSession, tickers: DataFrame, payloads: DataFrame, tables_root: str) -> None:
    wanted = payloads.join(tickers.select(F.col("ticker").alias("symbol")), "symbol", "left_semi")
    # Parsed values feed both merges: parse once.
    values = profiles.profile_values(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stock_tbl = VersionedTable(spark, f"{tables_root}/stock_profiles", PROFILE_LONG_SCHEMA)
        etf_tbl = VersionedTable(spark, f"{tables_root}/etf_profiles", PROFILE_LONG_SCHEMA)
        stock = stock_tbl.replace(profile_merge(stock_tbl.read(), values, "stock"), note="stock profiles")
        etf = etf_tbl.replace(profile_merge(etf_tbl.read(), values, "etf"), note="etf profiles")
        for kind, long in (("stock", stock), ("etf", etf)):
            # Columns follow the merged table, so a field that this run did not see stays.
            schema = profiles.infer_profile_schema(long.withColumn("kind", F.lit(kind)))
            wide = profiles.wide_profiles(long, schema, kind)
            VersionedTable(spark, f"{tables_root}/{kind}_profiles_wide").replace(wide, note="wide view")
    finally:
        values.unpersist()

    report = profiles.profile_status(tickers, payloads).where(F.col("kind").isin("rejected", "missing"))
    log_rejected(report, f"{tables_root}/profile_report/run={uuid.uuid4().hex[:12]}",
                 "mentioned tickers without a usable profile")


def _refresh_indicators(
    spark: SparkSession, tickers: DataFrame, bars: DataFrame, tables_root: str, as_of, period: str
) -> DataFrame:
    clean = bars_ops.clean_bars(bars_ops.within_period(bars, period, as_of))
    cut = bars_ops.price_history(clean, tickers, period, as_of)
    new_rows = indicators.indicator_table(bars_ops.fill_business_days(cut))
    ind_tbl = VersionedTable(spark, f"{tables_root}/indicators", INDICATORS_SCHEMA)
    staged = VersionedTable(spark, f"{tables_root}/indicator_runs", INDICATORS_SCHEMA).replace(
        new_rows, note=f"run {as_of} {period}"
    )
    # In ticker order, so that the page of one ticker reads few files.
    ind_tbl.replace(upsert_by_key(ind_tbl.read(), staged, ["ticker", "date"]).orderBy("ticker", "date"), note="indicator upsert")
    return staged


def with_retries(step: Callable[[], DataFrame], name: str, attempts: int = 5, wait_s: float = 1.0):
    """Run a step, retrying on failure; returns (result, attempts used)."""
    for i in range(1, attempts + 1):
        try:
            return step(), i
        except Exception:
            log.exception("step %s failed on attempt %d of %d", name, i, attempts)
            if i == attempts:
                raise
            time.sleep(wait_s)
    raise AssertionError("unreachable")


def daily_market_run(
    spark: SparkSession,
    forum_posts: DataFrame,
    topic: DataFrame,
    listings: DataFrame,
    bars: DataFrame,
    payloads: DataFrame,
    root: str,
    run_date: str | dt.date,
    community: str,
    attempts: int = 5,
) -> DataFrame:
    """The scheduled run for one day: declare tables, publish, post job, market job.

    Published are the posts that ``community`` lists for the day that ends with ``run_date``.
    Each step is retried up to ``attempts`` times. There is no catch-up: only
    ``run_date`` is processed. Returns one row per step with its attempts and output rows.
    """
    steps = []
    VersionedTable(spark, f"{root}/tables/indicators", INDICATORS_SCHEMA).ensure()
    for name in ("stock_profiles", "etf_profiles"):
        VersionedTable(spark, f"{root}/tables/{name}", PROFILE_LONG_SCHEMA).ensure()
    steps.append(("declare_tables", 1, 0))

    topic_path = f"{root}/topic"
    batch = str(run_date).replace("-", "")

    day_end = dt.date.fromisoformat(str(run_date)) + dt.timedelta(days=1)
    listed = posts.listed_posts(forum_posts, community, "day", f"{day_end} 00:00:00")

    def publish() -> DataFrame:
        encoded = topic_ops.encode_post_frames(posts.posts_to_wire(listed))
        msgs = topic_ops.plan_publish(encoded, topic.select(*topic_ops.TOPIC_COLUMNS))
        return topic_ops.append_to_topic(msgs, topic_path, batch)

    published, n = with_retries(publish, "publish", attempts)
    steps.append(("publish_posts", n, published.count()))

    full_topic = topic.select(*topic_ops.TOPIC_COLUMNS).unionByName(published)

    def post_job() -> DataFrame:
        return posts_ingest(spark, full_topic, listings, f"{root}/tables/posts", f"{root}/quarantine")

    stored_posts, n = with_retries(post_job, "posts_ingest", attempts)
    steps.append(("posts_ingest", n, stored_posts.count()))

    def market_job() -> DataFrame:
        return market_refresh(spark, stored_posts, bars, payloads, f"{root}/tables", run_date, "1y")

    written, n = with_retries(market_job, "market_refresh", attempts)
    steps.append(("market_refresh", n, written.count()))
    return spark.createDataFrame(steps, "step string, attempts int, rows bigint")
