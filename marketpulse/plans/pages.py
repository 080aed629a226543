"""The page of one ticker, served from the stored tables.

Indicators, profiles and feed entries are stored in ticker order. The filter on the
ticker reaches the Parquet scan, which skips all files and row groups of other tickers,
so a page costs the same however many tickers there are. Nothing is computed anew.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import views
from marketpulse.plans.jobs import PROFILE_LONG_SCHEMA
from marketpulse.sources.store import VersionedTable
from marketpulse.sources.tables import INDICATORS_SCHEMA


class TickerPage(NamedTuple):
    """``chart`` has a row a trading day, ``card`` the labelled profile fields, ``feed`` the posts, newest first."""

    chart: DataFrame
    card: DataFrame
    feed: DataFrame


def store_feeds(spark: SparkSession, posts: DataFrame, tables_root: str) -> DataFrame:
    """Write the feed entries of all tickers from the stored posts, to be run after the post job."""
    entries = views.post_digest(posts).orderBy("ticker", F.desc("created_utc"), "id")
    return VersionedTable(spark, f"{tables_root}/feeds").replace(entries, note="feeds")


def ticker_page(
    spark: SparkSession, tables_root: str, holidays: DataFrame, ticker: str, range_: str = "6m"
) -> TickerPage:
    """Everything stored about exactly ``ticker``; a ticker without stored rows has an empty page."""
    def rows(name: str, column: str, schema=None) -> DataFrame:
        return VersionedTable(spark, f"{tables_root}/{name}", schema).read().where(F.col(column) == ticker)

    stock, etf = (rows(f"{kind}_profiles", "symbol", PROFILE_LONG_SCHEMA) for kind in ("stock", "etf"))
    card = views.with_labels(views.card_rows(views.stock_card(stock), views.etf_card(etf)))
    return TickerPage(
        views.ticker_chart_series(rows("indicators", "ticker", INDICATORS_SCHEMA), holidays, range_),
        card.orderBy("position"), rows("feeds", "ticker").orderBy(F.desc("created_utc"), "id"))
