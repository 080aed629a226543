"""As-of queries against brute-force versions computed in pandas on the same tables."""

import os

import pandas as pd

from marketpulse.plans import queries


def _filled_pdf(spark, data_dir):
    return queries.fill_business_days(spark, data_dir).select("ticker", "date", "close").toPandas()


def test_next_day_return_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = queries.mention_next_day_return(spark, data_dir).toPandas()
    filled = _filled_pdf(spark, data_dir)
    by_ticker = {t: g.sort_values("date") for t, g in filled.groupby("ticker")}
    for row in got.itertuples():
        g = by_ticker.get(row.ticker)
        if g is None:
            assert pd.isna(row.close_day) and pd.isna(row.next_close)
            continue
        before = g[g["date"] <= row.day]
        after = g[g["date"] > row.day]
        want0 = before["close"].iloc[-1] if len(before) else None
        want1 = after["close"].iloc[0] if len(after) else None
        assert (pd.isna(row.close_day) and want0 is None) or row.close_day == want0
        assert (pd.isna(row.next_close) and want1 is None) or row.next_close == want1


def test_post_indicator_context_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = queries.post_indicator_context(spark, data_dir).toPandas()
    ind = queries.indicator_table(spark, data_dir).select("ticker", "date", "rsi").toPandas()
    dates = {t: sorted(g["date"]) for t, g in ind.groupby("ticker")}
    assert len(got) == queries.posts_for_ticker(spark, data_dir).count()
    for row in got.itertuples():
        if pd.isna(row.created_utc):
            assert pd.isna(row.ind_date)
            continue
        day = row.created_utc.date()
        cands = [d for d in dates.get(row.ticker, []) if d <= day]
        want = cands[-1] if cands else None
        assert (pd.isna(row.ind_date) and want is None) or row.ind_date == want
