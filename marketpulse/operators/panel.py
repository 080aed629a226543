"""A modelling table: what was known about a ticker on each trading day, and what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import next_weekday, utc_date
from marketpulse.operators.analytics import NONE_AUTHOR

# Profile fields of the panel and the typed value each is taken from.
PROFILE_FIELDS = {"sector": "text_value", "marketcap": "num_value", "recommendationkey": "text_value"}


def chatter_by_row(mentions: DataFrame) -> DataFrame:
    """Posts and authors per ticker and weekday; weekend posts count on Monday.

    ``day_posts`` and ``day_authors`` leave the weekend out.
    """
    day = utc_date("created_utc")
    author = F.when(F.col("author") != NONE_AUTHOR, F.col("author"))
    rows = mentions.where("created_utc is not null").select(
        "ticker", next_weekday(F.date_sub(day, 1)).alias("date"), day.alias("day"), author.alias("author"))
    same_day = F.col("day") == F.col("date")
    return rows.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("author").alias("n_authors"),
        F.count_if(same_day).alias("day_posts"),
        F.countDistinct(F.when(same_day, F.col("author"))).alias("day_authors"))


def research_panel(indicators: DataFrame, mentions: DataFrame, history: DataFrame) -> DataFrame:
    """One row per indicator row with the chatter since the row before, the profile of that day and the next return.

    ``history`` is the output of ``profile_history``; only stock values whose response
    was fetched by the end of the row's UTC day are used. A ticker's first row counts
    the posts of its own day only.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    close = F.when(F.col("close") != 0, F.col("close"))
    rows = indicators.select(
        "ticker", "date", "close", "rsi", "macd_hist",
        (F.lead("close").over(by_date) / close - 1).alias("next_return"),
        (F.row_number().over(by_date) == 1).alias("is_first"), F.lit(True).alias("is_row"))
    changes = history.where((F.col("kind") == "stock") & F.col("field").isin(*PROFILE_FIELDS)).select(
        F.col("symbol").alias("ticker"), utc_date("valid_from").alias("date"), "valid_from", F.lit(False).alias("is_row"),
        # A struct tells a value that was cleared from one that did not change.
        *[F.when(F.col("field") == f, F.struct(F.col(v).alias("value"))).alias(f) for f, v in PROFILE_FIELDS.items()])
    # Changes sort before the row of their day, so each row sees the last change up to then.
    known = Window.partitionBy("ticker").orderBy("date", "is_row", "valid_from").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    merged = rows.unionByName(changes, allowMissingColumns=True)
    panel = merged.withColumns({f: F.last(f, ignorenulls=True).over(known)["value"] for f in PROFILE_FIELDS}).where("is_row")

    def count(of_row: str, of_day: str):
        return F.coalesce(F.when(F.col("is_first"), F.col(of_day)).otherwise(F.col(of_row)), F.lit(0))

    return panel.join(chatter_by_row(mentions), ["ticker", "date"], "left").select(
        "ticker", "date", "close", "rsi", "macd_hist",
        count("n_posts", "day_posts").alias("n_posts"), count("n_authors", "day_authors").alias("n_authors"),
        *PROFILE_FIELDS, "next_return")
