"""Spark queries against equivalent SQL run in DuckDB, over the same tables."""

import math
import os

import duckdb
import pytest

from marketpulse.operators import bars, cashtags, indicators, posts, profiles, views
from marketpulse.plans import equivalent_sql, queries

TABLES = ["post_topic", "forum_posts", "listings", "daily_bars", "profile_payloads", "market_holidays"]

CASES = {
    "validate_bars": (queries.validate_bars, bars.VALIDATE_BARS_SQL),
    "fill_business_days": (queries.fill_business_days, bars.FILL_BUSINESS_DAYS_SQL),
    "calendar_parts": (queries.calendar_parts, bars.CALENDAR_PARTS_SQL),
    "yearly_high_low": (queries.yearly_high_low, bars.YEARLY_HIGH_LOW_SQL),
    "monthly_high_low": (queries.monthly_high_low, bars.MONTHLY_HIGH_LOW_SQL),
    "weekly_high_low": (queries.weekly_high_low, bars.WEEKLY_HIGH_LOW_SQL),
    "bollinger_bands": (queries.bollinger_bands, indicators.BOLLINGER_BANDS_SQL),
    "ema": (queries.ema, indicators.EMA_SQL),
    "rsi": (queries.rsi, indicators.RSI_SQL),
    "atr": (queries.atr, indicators.ATR_SQL),
    "macd_hist": (queries.macd_hist, indicators.MACD_HIST_SQL),
    "volume_direction": (queries.volume_direction, views.VOLUME_DIRECTION_SQL),
    "chart_range": (queries.chart_range, views.CHART_RANGE_6M_SQL),
    "exclude_closed_days": (queries.exclude_closed_days, views.EXCLUDE_CLOSED_DAYS_SQL),
    "posts_to_wire": (queries.posts_to_wire, posts.POSTS_TO_WIRE_SQL),
    "top_posts": (queries.top_posts, posts.TOP_POSTS_SQL),
    "symbol_dictionary": (queries.symbol_dictionary, cashtags.SYMBOL_DICTIONARY_SQL),
    "route_profiles": (queries.route_profiles, profiles.ROUTE_PROFILES_SQL),
    "clean_profile_keys": (queries.clean_profile_keys, profiles.CLEAN_PROFILE_KEYS_SQL),
    "normalize_profile_values": (queries.normalize_profile_values, profiles.NORMALIZE_PROFILE_VALUES_SQL),
    "infer_profile_schema": (queries.infer_profile_schema, profiles.INFER_PROFILE_SCHEMA_SQL),
    "upsert_stock_profiles": (queries.upsert_stock_profiles, profiles.UPSERT_STOCK_PROFILES_SQL),
    "upsert_etf_profiles": (queries.upsert_etf_profiles, profiles.UPSERT_ETF_PROFILES_SQL),
    "stock_card": (queries.stock_card, views.STOCK_CARD_SQL),
    "etf_card": (queries.etf_card, views.ETF_CARD_SQL),
    "card_rows": (queries.card_rows, views.CARD_ROWS_SQL),
    "profile_summary": (queries.profile_summary, views.PROFILE_SUMMARY_SQL),
    **{name: (getattr(queries, name), sql) for name, sql in queries.EQUIVALENT_SQL.items()},
    **{name: (getattr(queries, name), sql) for name, sql in equivalent_sql.EQUIVALENT_SQL.items()},
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: repr(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    got = _rows(tuple(r) for r in df.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    assert_same_rows(got, want)
