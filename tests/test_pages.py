"""The page of one ticker reads only its own stored rows and computes no indicator."""

import os
import tempfile

import pytest

from marketpulse.operators import views
from marketpulse.plans import jobs, pages
from marketpulse.sources import tables


@pytest.fixture(scope="module")
def stored(spark, data_root):
    d, root = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts = jobs.posts_ingest(
        spark, tables.read_topic_table(spark, d), tables.read_listings(spark, tables.table_path(d, "listings")),
        f"{root}/posts", f"{root}/q")
    jobs.market_refresh(
        spark, posts, tables.read_bars(spark, d), tables.read_table(spark, d, "profile_payloads"), f"{root}/t", "2024-12-31")
    pages.store_feeds(spark, posts, f"{root}/t")
    return posts, tables.read_table(spark, d, "market_holidays"), f"{root}/t"


def test_page_reads_one_ticker(spark, stored):
    posts, holidays, root = stored
    page = pages.ticker_page(spark, root, holidays, "ZRB", "6m")
    for rows, column in ((page.chart, "ticker"), (page.card, "symbol"), (page.feed, "ticker")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert f"EqualTo({column},ZRB)" in plan and "Python" not in plan and "Pandas" not in plan
        assert {r[column] for r in rows.collect()} <= {"ZRB"}
    assert page.chart.count() > 50
    want = {r["id"] for r in posts.where("array_contains(cashtags, 'ZRB')").collect()}
    assert {r["id"] for r in page.feed.collect()} == want
    shown = [r["created_utc"] for r in page.feed.collect() if r["created_utc"]]
    assert shown == sorted(shown, reverse=True)


def test_card_has_readable_labels(spark, stored):
    _, holidays, root = stored
    symbol = spark.read.parquet(f"{root}/stock_profiles/v*").first()["symbol"]
    card = pages.ticker_page(spark, root, holidays, symbol).card.collect()
    assert [r["position"] for r in card] == list(range(1, 35))
    assert (card[0]["field"], card[0]["label"]) == ("previousclose", "Previous Close")
    assert all(r["label"] for r in card)


@pytest.mark.parametrize("ticker", ["", "zrb", "no such ticker"])
def test_unknown_tickers_have_an_empty_page(spark, stored, ticker):
    assert [rows.count() for rows in pages.ticker_page(spark, stored[2], stored[1], ticker)] == [0, 0, 0]


def test_absent_thousands_fields_are_empty_text_for_stocks_only(spark):
    # A made-up profile without market capitalisation.
    profile = spark.createDataFrame(
        [("S", "beta", 1.25, None, None), ("S", "sharesshort", None, None, None)],
        "symbol string, field string, num_value double, text_value string, date_value date")
    card = views.stock_card(profile).first()
    assert (card["marketcap"], card["sharesshort"], card["beta"], card["bookvalue"]) == ("", "", 1.25, None)
    etf = views.etf_card(profile.replace("sharesshort", "totalassets")).first()
    assert (etf["totalassets"], etf["averagevolume"]) == ("", None)
