"""Questions that join the chatter to prices: mention counts, returns, context, trends.

As-of lookups against the filled daily series use its calendar: the fill has a row
for every weekday between a ticker's first and last bar, so "the latest row on or
before day d" is the previous weekday of d clamped to the ticker's range. That turns
each as-of join into an equi-join on (ticker, date), which shuffles on a composite
key and is spread evenly even when one ticker takes a third of all mentions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import next_weekday, prev_weekday, utc_date, utc_timestamp
from marketpulse.functions.ranking import ranked

NONE_AUTHOR = "None"


def _author() -> F.Column:
    """The author text, with the wire's 'None' for a deleted author counted as missing."""
    return F.when(F.col("author") != NONE_AUTHOR, F.col("author"))


def daily_ticker_mentions(mentions: DataFrame) -> DataFrame:
    """Posts, distinct authors and total score per ticker and UTC day.

    ``mentions`` has one row per (ticker, post), so posts are counted without a
    distinct; the distinct author count is a two-level aggregate that stays
    parallel for a hot ticker.
    """
    return (
        mentions.where(F.col("created_utc").isNotNull())
        .withColumn("day", utc_date("created_utc"))
        .groupBy("ticker", "day")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.countDistinct(_author()).alias("n_authors"),
            F.sum(F.col("score").cast("long")).alias("score_sum"),
        )
    )


def ticker_sentiment_daily(scored: DataFrame) -> DataFrame:
    """Daily title-label counts per ticker from tagged posts scored once each."""
    label = F.col("title_sentiment.label")
    return (
        scored.where(F.col("created_utc").isNotNull())
        .select(F.explode("cashtags").alias("ticker"), "id", "created_utc", "title_sentiment")
        .withColumn("day", utc_date("created_utc"))
        .groupBy("ticker", "day")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count(F.when(label == "Positive", 1)).alias("n_positive"),
            F.count(F.when(label == "Neutral", 1)).alias("n_neutral"),
            F.count(F.when(label == "Negative", 1)).alias("n_negative"),
        )
    )


def series_range(filled: DataFrame) -> DataFrame:
    """First and last date of each ticker's filled series (one row per ticker)."""
    return filled.groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))


def mention_next_day_return(daily: DataFrame, filled: DataFrame) -> DataFrame:
    """Daily mentions with the close on or before the day, the next close after it, and the return."""
    rng = series_range(filled)
    closes = filled.select("ticker", "date", "close")
    d = daily.select("ticker", "day", "n_posts").join(rng, "ticker", "left")
    on_or_before = F.least(prev_weekday(F.col("day")), F.col("_last"))
    after = F.greatest(next_weekday(F.col("day")), F.col("_first"))
    keyed = d.select(
        "ticker", "day", "n_posts",
        F.when(F.col("day").isNotNull() & (on_or_before >= F.col("_first")), on_or_before).alias("_d0"),
        F.when(F.col("day").isNotNull() & (after <= F.col("_last")), after).alias("_d1"),
    )
    c0 = closes.select("ticker", F.col("date").alias("_d0"), F.col("close").alias("close_day"))
    c1 = closes.select("ticker", F.col("date").alias("_d1"), F.col("close").alias("next_close"))
    out = keyed.join(c0, ["ticker", "_d0"], "left").join(c1, ["ticker", "_d1"], "left")
    ret = F.when(F.col("close_day") != 0, F.col("next_close") / F.col("close_day") - 1)
    return out.select("ticker", "day", "n_posts", "close_day", "next_close", ret.alias("ret"))


def mention_return_correlation(pairs: DataFrame, min_days: int = 3) -> DataFrame:
    """Per ticker, the Pearson correlation of daily mentions with next-day returns.

    ``pairs`` is the output of ``mention_next_day_return``. Days without a return
    are left out; tickers with fewer than ``min_days`` such days get no
    correlation (null), and a constant series gives null too.
    """
    usable = pairs.where(F.col("ret").isNotNull())
    return usable.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_posts").alias("n_posts"),
        F.avg("ret").alias("mean_ret"),
        F.covar_pop(F.col("n_posts").cast("double"), F.col("ret")).alias("_cov"),
        F.stddev_pop(F.col("n_posts").cast("double")).alias("_sx"),
        F.stddev_pop("ret").alias("_sy"),
    ).select(
        "ticker", "n_days", "n_posts", "mean_ret",
        # A constant series has no correlation: the division gives null, not an error.
        F.when(
            F.col("n_days") >= min_days, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
        ).alias("corr"),
    )


def post_indicator_context(mentions: DataFrame, indicators: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Each mention with the ticker's indicator row on the post's UTC day or the last one before.

    ``ranges`` (ticker, _first, _last) of the indicator series may be given when it
    is cheaper to get elsewhere (from the filled bars instead of re-running the
    indicator kernel); by default it is taken from ``indicators``.
    """
    rng = ranges if ranges is not None else series_range(indicators)
    day = utc_date("created_utc")
    asof = F.least(prev_weekday(day), F.col("_last"))
    keyed = mentions.select("ticker", "id", "created_utc").join(rng, "ticker", "left").select(
        "ticker", "id", "created_utc", F.when(day.isNotNull() & (asof >= F.col("_first")), asof).alias("ind_date")
    )
    ind = indicators.select(
        "ticker", F.col("date").alias("ind_date"), "close", "rsi", "macd_hist", "bb_lower", "bb_upper"
    )
    return keyed.join(ind, ["ticker", "ind_date"], "left").select(
        "ticker", "id", "created_utc", "ind_date", "close", "rsi", "macd_hist", "bb_lower", "bb_upper"
    )


def trending_tickers(mentions: DataFrame, as_of: str | dt.datetime, window: dt.timedelta, k: int) -> DataFrame:
    """Top ``k`` tickers by posts in (as_of - window, as_of], with the count one window earlier."""
    end = utc_timestamp(as_of)
    secs = int(window.total_seconds())
    start = end - F.make_dt_interval(secs=F.lit(secs))
    prev_start = end - F.make_dt_interval(secs=F.lit(2 * secs))
    ts = F.col("created_utc")
    recent = (ts > start) & (ts <= end)
    before = (ts > prev_start) & (ts <= start)
    counts = (
        mentions.where((ts > prev_start) & (ts <= end))
        .groupBy("ticker")
        .agg(F.count(F.when(recent, 1)).alias("n_posts"), F.count(F.when(before, 1)).alias("n_prev"))
        .where(F.col("n_posts") > 0)
    )
    out = ranked(counts, [F.desc("n_posts"), F.asc("ticker")], k)
    return out.select(F.col("rank").cast("int"), "ticker", "n_posts", "n_prev")


def approx_distinct_posters(mentions: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct authors per ticker from mergeable HLL sketches (about 1.6% error at 2^12).

    Sketches are built map-side and merged, so a hot ticker never collects its
    authors in one place; small counts are exact in the sketch's list mode.
    """
    sketch = F.hll_sketch_agg(_author(), lg_config_k)
    return mentions.groupBy("ticker").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("n_authors_est")
    )


def approx_mention_heavy_hitters(
    mentions: DataFrame, threshold: float = 0.01, slack: float = 0.0005, max_items: int = 10_000
) -> DataFrame:
    """Tickers with at least ``threshold`` of all mentions, from one frequent-items pass.

    One global aggregate keeps a bounded frequent-items sketch per partition and the
    total count; sketches merge in the final step. At most 1/threshold tickers can
    qualify, so the sketch is asked for that many (with margin).
    """
    k = int(2 / threshold) + 10
    agg = mentions.agg(
        F.expr(f"approx_top_k(ticker, {k}, {max_items})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = agg.select(F.explode("top").alias("t"), "total").select(
        F.col("t.item").alias("ticker"), (F.col("t.count") / F.col("total")).alias("share_est")
    )
    return items.where(F.col("share_est") >= F.lit(threshold - slack))


def latest_indicator_snapshot(indicators: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Each ticker's indicator row with the greatest date on or before ``as_of``."""
    cols = ["close", "volume", "rsi", "macd_hist", "ema_21", "ema_50", "ema_200", "atr", "bb_lower", "bb_mid", "bb_upper"]
    return (
        indicators.where(F.col("date") <= F.lit(as_of).cast("date"))
        .groupBy("ticker")
        .agg(F.max(F.struct("date", *cols)).alias("x"))
        .select("ticker", "x.date", *[F.col(f"x.{c}").alias(c) for c in cols])
    )


def mentioned_ticker_summary(mentions: DataFrame, banded: DataFrame) -> DataFrame:
    """Posts per mentioned ticker with its last filled close and Bollinger bands.

    Every mentioned ticker has at least one mention row, so the mention counts
    also give the ticker list and the posts are tagged only once.
    """
    n = mentions.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_posts"))
    last = banded.groupBy("ticker").agg(
        F.max(F.struct("date", "close", "bb_lower", "bb_mid", "bb_upper")).alias("x")
    ).select(
        "ticker", F.col("x.date").alias("last_date"), F.col("x.close").alias("last_close"),
        F.col("x.bb_lower").alias("bb_lower"), F.col("x.bb_mid").alias("bb_mid"), F.col("x.bb_upper").alias("bb_upper"),
    )
    return (
        n.join(last, "ticker", "left")
        .select(
            "ticker", F.col("n_posts").cast("long").alias("n_posts"),
            "last_date", "last_close", "bb_lower", "bb_mid", "bb_upper",
        )
    )


def missing_market_data(profiles: DataFrame, filled: DataFrame, min_rows: int = 34) -> DataFrame:
    """Mentioned tickers with no bars, a short history, or no or a rejected profile.

    ``profiles`` is ``mentioned_profiles`` output, one row per mentioned ticker.
    """
    n = filled.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_filled"))
    base = (
        profiles.select("ticker", F.col("kind").alias("profile_kind"))
        .join(n, "ticker", "left")
        .withColumn("n_filled", F.coalesce(F.col("n_filled"), F.lit(0)).cast("long"))
    )
    problems = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("n_filled") == 0, F.lit("no_bars")),
                F.when((F.col("n_filled") >= 1) & (F.col("n_filled") < min_rows), F.lit("short_history")),
                F.when(F.col("profile_kind") == "missing", F.lit("no_profile")),
                F.when(F.col("profile_kind") == "rejected", F.lit("rejected_profile")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return base.select("ticker", "n_filled", "profile_kind", problems.alias("problems")).where(
        F.size("problems") > 0
    )
