"""Every query of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``:
post_topic, forum_posts, listings, daily_bars, profile_payloads,
market_holidays and sentiment_labels. Each function reads what it needs from there, applies the
operators with the parameters stated in its docstring and returns a lazy
DataFrame. Functions whose job includes writing a table write it below the
shared folder (``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import analytics, audiences, backtest, bars as bars_ops, cashtags, crowd
from marketpulse.operators import indicators as ind_ops
from marketpulse.operators import panel, posts as post_ops, profiles as prof_ops, views
from marketpulse.plans import backfill, indicator_runs, jobs, pages
from marketpulse.functions.dates import utc_timestamp
from marketpulse.functions.quantiles import exact_medians
from marketpulse.session import run_dir
from marketpulse.sources import frames, tables, topic as topic_ops
from marketpulse.sources.store import VersionedTable, upsert_by_key
from marketpulse.sources.tables import INDICATORS_SCHEMA

# Parameters of the standard instances.
MARKET_AS_OF = "2024-12-31"
SNAPSHOT_AS_OF = "2024-06-28"
EXTEND_UNTIL = ("2024-06-30", "2024-07-31", "2024-08-31", "2024-09-30", "2024-10-31", "2024-11-30", "2024-12-31")
PAGE_TICKER = "ZRB"
BACKFILL_DAYS = ("2024-01-01", "2025-01-01")
TREND_AS_OF = "2025-01-01 00:00:00"
TOP_POSTS_COMMUNITY = "marketmoonshots"
POSTS_SPLIT_TS = "2024-07-01 00:00:00"
INDICATORS_SPLIT = "2023-12-31"
FRESH_FROM = "2023-01-01"


# ---- shared building blocks ------------------------------------------------

def _topic(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_topic_table(spark, d)


def _decoded(spark: SparkSession, d: str) -> DataFrame:
    return frames.decode_frames(_topic(spark, d))


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_listings(spark, tables.table_path(d, "listings"))


def _dictionary(spark: SparkSession, d: str) -> DataFrame:
    return cashtags.symbol_dictionary(_listings(spark, d))


def _latest(spark: SparkSession, d: str, fields: Sequence[str] = frames.WIRE_FIELDS) -> DataFrame:
    return post_ops.latest_post_versions(_decoded(spark, d), fields)


def _tagged(spark: SparkSession, d: str, fields: Sequence[str] = frames.WIRE_FIELDS) -> DataFrame:
    return cashtags.tag_posts(_latest(spark, d, fields), _dictionary(spark, d))


def _mentions(spark: SparkSession, d: str) -> DataFrame:
    return cashtags.posts_for_ticker(_tagged(spark, d))


def _tickers(spark: SparkSession, d: str) -> DataFrame:
    return cashtags.mentioned_tickers(_tagged(spark, d, ["title", "selftext"]))


def _bars(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_bars(spark, d)


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return bars_ops.clean_bars(_bars(spark, d))


def _filled(spark: SparkSession, d: str) -> DataFrame:
    return bars_ops.fill_business_days(_clean(spark, d))


def _indicators(spark: SparkSession, d: str) -> DataFrame:
    return ind_ops.indicator_table(_filled(spark, d))


def _payloads(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "profile_payloads", ["symbol", "fetched_at", "payload"])


def _values(spark: SparkSession, d: str) -> DataFrame:
    return prof_ops.profile_values(_payloads(spark, d))


def _stock(spark: SparkSession, d: str) -> DataFrame:
    return prof_ops.upsert_stock_profiles(_values(spark, d))


def _etf(spark: SparkSession, d: str) -> DataFrame:
    return prof_ops.upsert_etf_profiles(_values(spark, d))


def _holidays(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "market_holidays", ["date"])


def _forum(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "forum_posts")


def _profiles(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame]:
    """Stock and ETF profiles, merged and written once, so that no response is parsed again when both are used."""
    merged = prof_ops.merged_profiles(_values(spark, d)).drop("fetched_at", "payload")
    stored = VersionedTable(spark, run_dir(spark, "profiles")).replace(merged, note="merged")
    return tuple(stored.where(F.col("kind") == kind).drop("kind") for kind in prof_ops.PROFILE_KINDS)


def _cards(stock: DataFrame, etf: DataFrame) -> DataFrame:
    return views.card_rows(views.stock_card(stock), views.etf_card(etf))


# ---- topic and posts ---------------------------------------------------------

def decode_post_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded, header exposed, undecodable frames flagged."""
    return _decoded(spark, data_dir).drop("reason")


def quarantine_bad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable messages with the reason, written to a quarantine folder and counted in the log."""
    bad = post_ops.quarantine_frames(_decoded(spark, data_dir))
    path = run_dir(spark, "quarantine")
    bad.write.parquet(path)
    stored = spark.read.parquet(path)
    jobs.log_counts(stored, "reason", "quarantined frames per reason")
    return stored


def topic_scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic read from each partition's median offset (a restart), next offsets recorded."""
    topic = _topic(spark, data_dir)
    starts = exact_medians(topic, "partition", "offset").withColumnRenamed("median", "start_offset")
    msgs = topic_ops.scan_topic(topic, starts)
    path = run_dir(spark, "topic_scan")
    msgs.write.parquet(f"{path}/messages")
    stored = spark.read.parquet(f"{path}/messages")
    topic_ops.next_offsets(stored).write.parquet(f"{path}/next_offsets")
    return stored


def cast_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every distinct valid message."""
    return post_ops.cast_posts(post_ops.valid_frames(_topic(spark, data_dir)))


def extract_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community name of each post's latest version."""
    return _latest(spark, data_dir, ["permalink"]).select("id", "permalink", "subreddit")


def latest_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each post id."""
    return _latest(spark, data_dir)


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole post job from the earliest offset into a fresh posts table."""
    root = run_dir(spark, "posts_ingest")
    return jobs.posts_ingest(
        spark, _topic(spark, data_dir), _listings(spark, data_dir), f"{root}/posts", f"{root}/quarantine"
    )


def posts_to_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched forum posts as nine-string wire records."""
    return post_ops.posts_to_wire(_forum(spark, data_dir))


def encode_post_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire records as framed binary messages keyed by author."""
    return topic_ops.encode_post_frames(post_ops.posts_to_wire(_forum(spark, data_dir)))


def publish_posts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: fetched posts appended to a topic holding the existing messages."""
    encoded = topic_ops.encode_post_frames(post_ops.posts_to_wire(_forum(spark, data_dir)))
    msgs = topic_ops.plan_publish(encoded, _topic(spark, data_dir))
    return topic_ops.append_to_topic(msgs, run_dir(spark, "topic"), "1")


def backfill_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top posts of every community and day from 2024-01-01 to 2025-01-01, appended to the topic."""
    return backfill.backfill_daily_posts(
        spark, _forum(spark, data_dir), _topic(spark, data_dir), run_dir(spark, "backfill"), *BACKFILL_DAYS,
    ).select("listing.*", "value", "partition", "offset")


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 25 posts of marketmoonshots for the past year as of 2025-01-01."""
    return post_ops.top_posts(_forum(spark, data_dir), TOP_POSTS_COMMUNITY, "year", "2025-01-01 00:00:00", 25)


# ---- tickers -------------------------------------------------------------------

def symbol_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listed symbols, from the listing file read as text."""
    return _dictionary(spark, data_dir)


def extract_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, body and merged ticker tags of each post."""
    return cashtags.extract_cashtags(_latest(spark, data_dir, ["title", "selftext"]), _dictionary(spark, data_dir))


def merge_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct union of title and body tags with its size."""
    return cashtags.merge_tag_sets(extract_cashtags(spark, data_dir))


def posts_with_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning at least one ticker."""
    return cashtags.posts_with_tickers(_tagged(spark, data_dir))


def posts_for_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (ticker, post) mention."""
    return _mentions(spark, data_dir)


def mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers mentioned in posts."""
    return _tickers(spark, data_dir)


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's sorted ticker list, one entry per mentioning post."""
    return cashtags.ticker_mentions(_tagged(spark, data_dir, ["title", "selftext"]))


def daily_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, authors and score per ticker and day."""
    return analytics.daily_ticker_mentions(_mentions(spark, data_dir))


def mention_next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mentions paired with the close-to-next-close return."""
    daily = analytics.daily_ticker_mentions(_mentions(spark, data_dir))
    return analytics.mention_next_day_return(daily, _filled(spark, data_dir))


def mention_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, how daily mention counts correlate with the next day's return."""
    return analytics.mention_return_correlation(mention_next_day_return(spark, data_dir))


def post_indicator_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mention with the indicator row of its day or the last trading day before."""
    filled = _filled(spark, data_dir)
    # The indicator table keeps every filled row of tickers with enough history, so
    # its date range comes from the filled bars without running the kernel twice.
    ranges = (
        filled.groupBy("ticker")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= ind_ops.MIN_ROWS)
        .drop("_n")
    )
    return analytics.post_indicator_context(
        _mentions(spark, data_dir), ind_ops.indicator_table(filled), ranges
    )


def trending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers of the 30 days before 2025-01-01, with the previous 30 days' count."""
    window = dt.timedelta(days=30)
    # Both windows are cut before the texts are searched for tickers.
    since = dt.datetime.fromisoformat(TREND_AS_OF) - 2 * window
    recent = _latest(spark, data_dir, ["title", "selftext", "created_utc"]).where(F.col("created_utc") > utc_timestamp(since))
    tagged = cashtags.tag_posts(recent, _dictionary(spark, data_dir))
    mentions = tagged.select(F.explode("cashtags").alias("ticker"), "created_utc")
    return analytics.trending_tickers(mentions, TREND_AS_OF, window, 10)


def co_mentioned_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tickers that one post mentions, with counts and similarity."""
    return crowd.co_mentioned_tickers(_tagged(spark, data_dir, ["title", "selftext"]))


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tickers an author posted about moved in the following trading week."""
    tagged = _tagged(spark, data_dir, ["title", "selftext", "author", "created_utc"])
    mentions = tagged.select(F.explode("cashtags").alias("ticker"), "author", "created_utc")
    return crowd.author_track_record(mentions, _filled(spark, data_dir))


def crowd_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly returns of the three most-mentioned tickers against all mentioned ones."""
    tagged = _tagged(spark, data_dir, ["title", "selftext", "created_utc"])
    mentions = tagged.select(F.explode("cashtags").alias("ticker"), "created_utc")
    return crowd.crowd_portfolio(mentions, _filled(spark, data_dir), k=3)


def shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers followed by the same authors in the second half of 2024, from stored daily summaries."""
    tagged = _tagged(spark, data_dir, ["title", "selftext", "author", "created_utc"])
    mentions = tagged.select(F.explode("cashtags").alias("ticker"), "author", "created_utc")
    daily = VersionedTable(spark, run_dir(spark, "audiences")).replace(audiences.daily_audiences(mentions), note="daily")
    return audiences.shared_audiences(daily, "2024-07-01", "2024-12-31")


def research_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, indicators, chatter and profile known on each trading day, with the next return; written."""
    tagged = _tagged(spark, data_dir, ["title", "selftext", "author", "created_utc"])
    mentions = tagged.select(F.explode("cashtags").alias("ticker"), "author", "created_utc")
    history = prof_ops.profile_history(_values(spark, data_dir))
    rows = panel.research_panel(_indicators(spark, data_dir), mentions, history)
    return VersionedTable(spark, run_dir(spark, "research_panel")).replace(rows, note="panel")


def approx_distinct_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct authors per ticker."""
    return analytics.approx_distinct_posters(_mentions(spark, data_dir))


def approx_mention_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers holding at least 1% of all mentions, from one sketch pass."""
    return analytics.approx_mention_heavy_hitters(_mentions(spark, data_dir))


def mentioned_ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per mentioned ticker with its last close and Bollinger bands."""
    banded = ind_ops.with_bands(_filled(spark, data_dir))
    return analytics.mentioned_ticker_summary(_mentions(spark, data_dir), banded)


def missing_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioned tickers with missing or short market data and why."""
    prof = prof_ops.mentioned_profiles(_tickers(spark, data_dir), _payloads(spark, data_dir))
    return analytics.missing_market_data(prof, _filled(spark, data_dir))


# ---- bars and indicators -----------------------------------------------------

def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw bar with its status; rejected bars written to a quarantine folder."""
    labelled = bars_ops.validate_bars(_bars(spark, data_dir))
    path = run_dir(spark, "bars_quarantine")
    labelled.where(F.col("status") != "ok").write.parquet(path)
    return labelled


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year of clean bars to 2024-12-31 for the mentioned tickers."""
    cut = bars_ops.within_period(_bars(spark, data_dir), "1y", MARKET_AS_OF)
    return bars_ops.price_history(bars_ops.clean_bars(cut), _tickers(spark, data_dir), "1y", MARKET_AS_OF)


def fill_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars filled to one row per weekday."""
    return _filled(spark, data_dir)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled bars with year, month, day, ISO week and week-based year."""
    return bars_ops.calendar_parts(_filled(spark, data_dir))


def yearly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest close per ticker and year."""
    return bars_ops.yearly_high_low(_filled(spark, data_dir))


def monthly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest close per ticker and month."""
    return bars_ops.monthly_high_low(_filled(spark, data_dir))


def weekly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest close per ticker, calendar year and ISO week."""
    return bars_ops.weekly_high_low(_filled(spark, data_dir))


def _series(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    return ind_ops.smoothed(_filled(spark, data_dir), names, keep=[]).select("ticker", "date", *names)


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA 21, 50 and 200 of the close for every ticker."""
    return _series(spark, data_dir, ["ema_21", "ema_50", "ema_200"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row RSI for every ticker."""
    return _series(spark, data_dir, ["rsi"])


def macd_hist(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD histogram (12, 26, 9) for every ticker."""
    return _series(spark, data_dir, ["macd_hist"])


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row ATR for every ticker."""
    return _series(spark, data_dir, ["atr"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row Bollinger bands for every ticker."""
    return ind_ops.with_bands(_filled(spark, data_dir)).select("ticker", "date", "bb_lower", "bb_mid", "bb_upper")


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history indicator table, written keyed by (ticker, date)."""
    table = VersionedTable(spark, run_dir(spark, "indicators"), INDICATORS_SCHEMA)
    return table.replace(_indicators(spark, data_dir), note="full history")


def extend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators stored up to mid-2024, then carried forward with the bars of one month at a time."""
    root, bars = run_dir(spark, "indicator_runs"), _bars(spark, data_dir)
    for after, until in zip([None, *EXTEND_UNTIL], EXTEND_UNTIL):
        arrived = bars.where(F.col("date") <= until)
        indicator_runs.extend_indicators(spark, root, arrived if after is None else arrived.where(F.col("date") > after), until)
    return indicator_runs.carried_indicators(spark, root)


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators to 2023 stored, then 2024's run (cut to one year first) merged in."""
    bars = _bars(spark, data_dir)
    old_bars = bars_ops.clean_bars(bars.where(F.col("date") <= F.lit(INDICATORS_SPLIT).cast("date")))
    stored = ind_ops.indicator_table(bars_ops.fill_business_days(old_bars))
    # The fresh run covers the year before 2024-01-01 through 2024-12-31, cut first.
    fresh_bars = bars_ops.clean_bars(bars.where(
        (F.col("date") > F.lit(FRESH_FROM).cast("date")) & (F.col("date") <= F.lit(MARKET_AS_OF).cast("date"))
    ))
    fresh = ind_ops.indicator_table(bars_ops.fill_business_days(fresh_bars))
    table = VersionedTable(spark, run_dir(spark, "indicators"), INDICATORS_SCHEMA)
    table.replace(stored, note="stored")
    return table.replace(upsert_by_key(table.read(), fresh, ["ticker", "date"]), note="merged")


def latest_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest full-history indicator row on or before 2024-06-28."""
    return analytics.latest_indicator_snapshot(_indicators(spark, data_dir), SNAPSHOT_AS_OF)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns 1, 5 and 20 rows after each indicator signal; the fired signals are written."""
    table = VersionedTable(spark, run_dir(spark, "signals"))
    return backtest.signal_returns(table.replace(backtest.fired_signals(_indicators(spark, data_dir)), note="fired signals"))


def market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market job over a freshly ingested posts table, as of 2024-12-31 for one year."""
    root = run_dir(spark, "market")
    stored_posts = jobs.posts_ingest(
        spark, _topic(spark, data_dir), _listings(spark, data_dir), f"{root}/tables/posts", f"{root}/quarantine"
    )
    return jobs.market_refresh(
        spark, stored_posts, _bars(spark, data_dir), _payloads(spark, data_dir), f"{root}/tables", MARKET_AS_OF, "1y"
    )


def daily_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled daily run for 2024-12-31 with retries."""
    return jobs.daily_market_run(
        spark, _forum(spark, data_dir), _topic(spark, data_dir), _listings(spark, data_dir),
        _bars(spark, data_dir), _payloads(spark, data_dir), run_dir(spark, "daily"), MARKET_AS_OF,
        TOP_POSTS_COMMUNITY,
    )


# ---- views -----------------------------------------------------------------------

def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows rounded to 3 decimals, in date order per ticker."""
    return views.indicator_series(_indicators(spark, data_dir))


def macd_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD histogram bar colours."""
    return views.macd_direction(_indicators(spark, data_dir))


def volume_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume bar colours of the filled series."""
    return views.volume_direction(_filled(spark, data_dir))


def chart_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled closes cut to each ticker's last 6 months."""
    return views.chart_range(_filled(spark, data_dir).select("ticker", "date", "close"), "6m")


def thin_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 points of every ticker's full price line that keep its shape."""
    return views.thin_series(_filled(spark, data_dir), 100)


def exclude_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled bars without weekends and listed holidays."""
    filled = _filled(spark, data_dir).drop("filled")
    return views.exclude_closed_days(filled, _holidays(spark, data_dir))


def ticker_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows for the 6-month range with bar colours."""
    return views.ticker_chart_series(_indicators(spark, data_dir), _holidays(spark, data_dir), "6m")


def ticker_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6-month chart of one ticker from stored tables; its card and feed are written beside it."""
    root = run_dir(spark, "ticker_page")
    posts = jobs.posts_ingest(
        spark, _topic(spark, data_dir), _listings(spark, data_dir), f"{root}/posts", f"{root}/quarantine")
    jobs.market_refresh(
        spark, posts, _bars(spark, data_dir), _payloads(spark, data_dir), f"{root}/tables", MARKET_AS_OF, "1y")
    pages.store_feeds(spark, posts, f"{root}/tables")
    page = pages.ticker_page(spark, f"{root}/tables", _holidays(spark, data_dir), PAGE_TICKER, "6m")
    for name, rows in (("card", page.card), ("feed", page.feed)):
        VersionedTable(spark, f"{root}/page/{name}").replace(rows, note=PAGE_TICKER)
    return page.chart


# ---- profiles ----------------------------------------------------------------------

def route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every profile response; each rejected symbol is logged with its reason."""
    routed = prof_ops.route_profiles(_payloads(spark, data_dir))
    rejected = routed.where(F.col("kind") == "rejected").select("symbol", "quote_type", "reason")
    jobs.log_rejected(rejected, run_dir(spark, "rejected_profiles"), "rejected profile responses")
    return routed


def clean_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, renamed and lower-cased keys of stock and ETF responses."""
    return prof_ops.clean_profile_keys(_payloads(spark, data_dir))


def normalize_profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values of every kept key."""
    return prof_ops.normalize_profile_values(_payloads(spark, data_dir))


def infer_profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column type per (kind, field) over all responses."""
    return prof_ops.infer_profile_schema(_values(spark, data_dir))


def upsert_stock_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock profile table from responses in fetch order (a null clears); wide table written."""
    long = _stock(spark, data_dir)
    wide = prof_ops.wide_profiles(long, infer_profile_schema(spark, data_dir), "stock")
    VersionedTable(spark, run_dir(spark, "stock_profiles")).replace(wide, note="wide")
    return long.drop("value_kind")


def upsert_etf_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETF profile table from responses in fetch order (a null keeps); wide table written."""
    long = _etf(spark, data_dir)
    wide = prof_ops.wide_profiles(long, infer_profile_schema(spark, data_dir), "etf")
    VersionedTable(spark, run_dir(spark, "etf_profiles")).replace(wide, note="wide")
    return long.drop("value_kind")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a profile field had and when it held; the history table is written."""
    history = prof_ops.profile_history(_values(spark, data_dir))
    return VersionedTable(spark, run_dir(spark, "profile_history")).replace(history, note="history")


def mentioned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile kind of every mentioned ticker, 'missing' when none."""
    return prof_ops.mentioned_profiles(_tickers(spark, data_dir), _payloads(spark, data_dir))


def lookup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-then-ETF profile lookup of every mentioned ticker."""
    return prof_ops.lookup_profile(_tickers(spark, data_dir), *_profiles(spark, data_dir))


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted metric card of every stock profile."""
    return views.stock_card(_stock(spark, data_dir))


def etf_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted metric card of every ETF profile."""
    return views.etf_card(_etf(spark, data_dir))


def card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards as ordered (field, value) text rows."""
    return _cards(*_profiles(spark, data_dir))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, summary and descriptors of each profiled symbol."""
    return views.profile_summary(*_profiles(spark, data_dir))


def ticker_info_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows of every mentioned ticker, stock table first."""
    stock, etf = _profiles(spark, data_dir)
    return views.ticker_info_card(prof_ops.lookup_profile(_tickers(spark, data_dir), stock, etf), _cards(stock, etf))


# ---- equivalent SQL (DuckDB) of the standard instances above --------------------

def _equivalent_sql() -> dict[str, str]:
    from marketpulse.operators.bars import CLEAN_BARS_SQL, fill_sql
    from marketpulse.operators.indicators import INDICATOR_TABLE_SQL, indicator_table_sql

    doubles = ["open", "high", "low", "close", "volume", "rsi", "macd_hist", "ema_21", "ema_50", "ema_200",
               "atr", "bb_lower", "bb_mid", "bb_upper"]
    rounded = ", ".join(f"round_even(round({c}, 9) * 1000, 0) / 1000 AS {c}" for c in doubles)
    series = f"SELECT ticker, date, {rounded} FROM ({INDICATOR_TABLE_SQL})"
    macd = f"""SELECT ticker, date, macd_hist, CASE WHEN macd_hist >= 0 THEN 'green' ELSE 'red' END AS direction
FROM ({INDICATOR_TABLE_SQL})"""
    snap_cols = ", ".join(["close", "volume", "rsi", "macd_hist", "ema_21", "ema_50", "ema_200", "atr",
                           "bb_lower", "bb_mid", "bb_upper"])
    snapshot = f"""
WITH t AS ({INDICATOR_TABLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
      FROM t WHERE date <= DATE '{SNAPSHOT_AS_OF}')
SELECT ticker, date, {snap_cols} FROM r WHERE rn = 1
"""
    chart = f"""
WITH t AS ({INDICATOR_TABLE_SQL}),
a AS (SELECT ticker, max(date) AS anchor FROM t GROUP BY ticker)
SELECT t.ticker, t.date, {", ".join(f"round_even(round(t.{c}, 9) * 1000, 0) / 1000 AS {c}" for c in doubles)},
       CASE WHEN t.open - t.close <= 0 THEN 'green' ELSE 'red' END AS volume_direction,
       CASE WHEN t.macd_hist >= 0 THEN 'green' ELSE 'red' END AS macd_direction
FROM t JOIN a USING (ticker)
WHERE t.date > CAST(a.anchor - INTERVAL 6 MONTH AS DATE) AND isodow(t.date) <= 5
  AND t.date NOT IN (SELECT date FROM market_holidays WHERE date IS NOT NULL)
"""
    stored = indicator_table_sql(fill_sql(f"SELECT * FROM ({CLEAN_BARS_SQL}) WHERE date <= DATE '{INDICATORS_SPLIT}'"))
    fresh = indicator_table_sql(fill_sql(
        f"SELECT * FROM ({CLEAN_BARS_SQL}) WHERE date > DATE '{FRESH_FROM}' AND date <= DATE '{MARKET_AS_OF}'"
    ))
    upsert = f"""
WITH s AS ({stored}), n AS ({fresh})
SELECT * FROM n
UNION ALL
SELECT s.* FROM s ANTI JOIN n ON s.ticker = n.ticker AND s.date = n.date
"""
    return {
        "indicator_table": INDICATOR_TABLE_SQL,
        "extend_indicators": INDICATOR_TABLE_SQL,
        "indicator_series": series,
        "macd_direction": macd,
        "latest_indicator_snapshot": snapshot,
        "ticker_chart_series": chart,
        "upsert_indicators": upsert,
    }


EQUIVALENT_SQL = _equivalent_sql()
