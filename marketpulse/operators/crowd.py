"""What the crowd talks about together, and whether following it would have paid.

A trading week is five rows of the filled daily series, which has one row for every
weekday between a ticker's first and last bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import prev_weekday, utc_date
from marketpulse.operators.analytics import NONE_AUTHOR, series_range

WEEK_ROWS = 5


def week_returns(filled: DataFrame) -> DataFrame:
    """``ticker, date, week_return``: close five rows later over this close, less 1.

    Null when the series ends before that or this close is 0.
    """
    later = F.lead("close", WEEK_ROWS).over(Window.partitionBy("ticker").orderBy("date"))
    return filled.select("ticker", "date", F.when(F.col("close") != 0, later / F.col("close") - 1).alias("week_return"))


def author_track_record(mentions: DataFrame, filled: DataFrame) -> DataFrame:
    """Per author, how the tickers they posted about moved in the following trading week.

    A call is a distinct (author, ticker, UTC day). It is entered at the latest row
    on or before that day; calls without an entry or exit are counted, not scored.
    """
    calls = mentions.where(F.col("created_utc").isNotNull() & (F.col("author") != NONE_AUTHOR)).select(
        "author", "ticker", utc_date("created_utc").alias("day")).distinct()
    entry = F.least(prev_weekday("day"), F.col("_last"))
    entered = calls.join(series_range(filled), "ticker", "left").select(
        "author", "ticker", F.when(entry >= F.col("_first"), entry).alias("date"))
    gain = F.col("week_return")
    return entered.join(week_returns(filled), ["ticker", "date"], "left").groupBy("author").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.countDistinct("ticker").alias("n_tickers"),
        F.count(gain).alias("n_scored"),
        F.avg(gain).alias("mean_return"),
        F.avg((gain > 0).cast("double")).alias("hit_rate"),
    )


def co_mentioned_tickers(tags: DataFrame) -> DataFrame:
    """Every pair of tickers that one post mentions, with its post counts and Jaccard similarity.

    ``tags`` has one row per post with its sorted distinct ``cashtags``. Each ticker is
    also paired with itself, so that one aggregate counts the pairs and the tickers.
    """
    first = tags.select("cashtags", F.posexplode("cashtags").alias("i", "ticker_a"))
    pairs = first.select("ticker_a", F.explode(
        F.slice("cashtags", F.col("i") + 1, F.size("cashtags"))).alias("ticker_b"))
    counts = pairs.groupBy("ticker_a", "ticker_b").agg(F.count(F.lit(1)).alias("n_both"))
    own = counts.where("ticker_a = ticker_b")
    together = counts.where("ticker_a <> ticker_b")
    for side in ("a", "b"):
        posts = own.select(F.col("ticker_a").alias(f"ticker_{side}"), F.col("n_both").alias(f"n_{side}"))
        together = together.join(posts, f"ticker_{side}")
    return together.select(
        "ticker_a", "ticker_b", "n_both", "n_a", "n_b",
        (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("similarity"))


def _monday_after(day: Column) -> Column:
    return F.date_add(day, 7 - F.weekday(day))


def crowd_portfolio(mentions: DataFrame, filled: DataFrame, k: int) -> DataFrame:
    """Weekly returns of the ``k`` most-mentioned tickers and of all mentioned ones, Monday to Monday.

    Mentions of the seven days before a Monday decide what is held from it on. Ties go
    to the smaller ticker. Growth is the product of all returns so far.
    """
    week = _monday_after(utc_date("created_utc"))
    posts = mentions.where("created_utc is not null").groupBy("ticker", week.alias("date")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    candidates = posts.join(week_returns(filled).where("week_return is not null"), ["ticker", "date"])
    # A week's group is at most one row per listed symbol.
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("n_posts"), "ticker"))
    held = F.col("rank") <= k
    weeks = candidates.withColumn("rank", rank).groupBy(F.col("date").alias("week")).agg(
        F.array_sort(F.collect_list(F.when(held, F.struct("rank", "ticker")))).getField("ticker").alias("tickers"),
        F.avg(F.when(held, F.col("week_return"))).alias("crowd_return"),
        F.avg("week_return").alias("all_return"),
    )
    # One row per week, so a single window partition stays small.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.select(
        "week", "tickers", "crowd_return", "all_return",
        *[F.product(1 + F.col(f"{who}_return")).over(so_far).alias(f"{who}_growth") for who in ("crowd", "all")])
