"""The profile history replays the merges; the panel only knows what was known by then."""

import datetime as dt
import os

import pytest

from marketpulse.operators.panel import research_panel
from marketpulse.operators.profiles import profile_history
from marketpulse.plans import queries


def _ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_history_keeps_every_change(spark):
    # Made-up values of one field: 1, the same again, a null and 2.
    rows = [("S", _ts(d), kind, "beta", v, None, None) for kind in ("stock", "etf")
            for d, v in ((1, 1.0), (3, 1.0), (4, None), (5, 2.0))]
    values = spark.createDataFrame(rows, "symbol string, fetched_at timestamp, kind string, field string, "
                                         "num_value double, text_value string, date_value date")
    got = profile_history(values).orderBy("kind", "valid_from").collect()
    assert [(r["kind"], r["num_value"], r["valid_to"] is None) for r in got] == [
        ("etf", 1.0, False), ("etf", 2.0, True), ("stock", 1.0, False), ("stock", None, False), ("stock", 2.0, True)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_open_history_rows_are_the_merged_profiles(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    history = queries.profile_history(spark, data_dir)
    cols = ["symbol", "field", "num_value", "text_value", "date_value"]
    for kind, merged in (("stock", queries.upsert_stock_profiles), ("etf", queries.upsert_etf_profiles)):
        held = history.where((history.kind == kind) & history.valid_to.isNull()).select(*cols).collect()
        want = merged(spark, data_dir).select(*cols).collect()
        assert sorted(map(tuple, held), key=repr) == sorted(map(tuple, want), key=repr)


def test_panel_rows(spark):
    # Made-up series: Monday 8 and Tuesday 9 January, Monday 15 January 2024.
    ind = spark.createDataFrame(
        [("T", dt.date(2024, 1, d), c, None, None) for d, c in ((8, 10.0), (9, 0.0), (15, 12.0))],
        "ticker string, date date, close double, rsi double, macd_hist double")
    posts = [(_ts(7), "x"), (_ts(8), "a"), (_ts(8), "None"), (_ts(13), "a"), (_ts(14), "b"), (_ts(15), "b"), (None, "c")]
    mentions = spark.createDataFrame([("T", a, t) for t, a in posts], "ticker string, author string, created_utc timestamp")
    history = spark.createDataFrame(
        [("T", "stock", "sector", _ts(9, 23), None, "Energy"), ("T", "stock", "sector", _ts(12), None, None),
         ("T", "stock", "marketcap", _ts(1), 5.0, None), ("T", "etf", "marketcap", _ts(9), 7.0, None),
         ("U", "stock", "sector", _ts(1), None, "Other")],
        "symbol string, kind string, field string, valid_from timestamp, num_value double, text_value string")
    got = [tuple(r)[5:] for r in research_panel(ind, mentions, history).orderBy("date").collect()]
    assert got == [(2, 1, None, 5.0, None, -1.0), (0, 0, "Energy", 5.0, None, None), (3, 2, None, 5.0, None, None)]
