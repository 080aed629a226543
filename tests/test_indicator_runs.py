"""Indicators carried forward over any cuts equal those of the whole history."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.operators.bars import clean_bars, fill_business_days
from marketpulse.operators.indicators import indicator_table
from marketpulse.plans import indicator_runs
from marketpulse.sources import tables


def _frame(df):
    return df.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)


def assert_equal_tables(got, want):
    got, want = _frame(got), _frame(want)
    assert got[["ticker", "date"]].equals(want[["ticker", "date"]])
    for c in want.columns[2:]:
        scale = want["close" if c == "macd_hist" else c].abs().fillna(1)
        a, b = got[c].to_numpy(float), want[c].to_numpy(float)
        assert (np.isnan(a) == np.isnan(b)).all() and (np.nan_to_num(abs(a - b)) <= 1e-9 * np.maximum(scale, 1)).all(), c


def test_day_by_day_equals_the_whole_history(spark, data_root):
    bars = tables.read_bars(spark, os.path.join(data_root, "odd"))
    some = bars.where("date >= '2024-09-02'").groupBy("ticker").count().orderBy("count", "ticker").limit(12).select("ticker")
    bars = spark.createDataFrame(bars.join(some, "ticker").where("date >= '2024-09-02'").toPandas(), bars.schema)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Some days alone, then a weekend, a month and the rest.
    cuts = ["2024-09-02", "2024-09-03", "2024-09-04", "2024-09-07", "2024-09-08", "2024-10-12", "2024-11-01", "2025-01-31"]
    for after, until in zip(["2000-01-01", *cuts], cuts):
        indicator_runs.extend_indicators(spark, root, bars.where(f"date > '{after}' and date <= '{until}'"), until)
    want = indicator_table(fill_business_days(clean_bars(bars)))
    assert want.count() > 0
    assert_equal_tables(indicator_runs.carried_indicators(spark, root), want)


def _bars(spark, days, first=0):
    # Made-up prices; every 7th high is missing.
    rows = [("T", d, 10.0 + i % 5, None if i % 7 == 0 else 12.0 + i % 3, 9.0, 10.0 + i * 37 % 11, 1.0) for i, d in enumerate(days, first)]
    return spark.createDataFrame(rows, tables.BARS_SCHEMA)


def test_weekend_bar_fills_the_next_monday_of_a_later_run(spark):
    root, start = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.date(2024, 6, 1)
    days = [start, *(dt.date(2024, 6, 4) + dt.timedelta(i) for i in range(60))]
    one, rest = _bars(spark, days[:1]), _bars(spark, days[1:], 1)
    indicator_runs.extend_indicators(spark, root, one, "2024-06-02")
    assert indicator_runs.carried_indicators(spark, root).count() == 0
    indicator_runs.extend_indicators(spark, root, rest, "2024-12-31")
    got = indicator_runs.carried_indicators(spark, root)
    assert_equal_tables(got, indicator_table(fill_business_days(one.unionByName(rest))))
    assert got.agg({"date": "min"}).first()[0] == dt.date(2024, 6, 3)


def test_stopped_and_repeated_runs_change_nothing(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = [dt.date(2024, 6, 3) + dt.timedelta(i) for i in range(90)]
    indicator_runs.extend_indicators(spark, root, _bars(spark, days[:50]), "2024-07-22")
    before = _frame(indicator_runs.carried_indicators(spark, root))
    later = _bars(spark, days[50:], 50)
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr(indicator_runs, "record_finished", lambda *args: 1 / 0)
        indicator_runs.extend_indicators(spark, root, later, "2024-08-31")
    assert _frame(indicator_runs.carried_indicators(spark, root)).equals(before)
    for _ in range(2):
        indicator_runs.extend_indicators(spark, root, later, "2024-08-31")
    assert_equal_tables(indicator_runs.carried_indicators(spark, root), indicator_table(fill_business_days(_bars(spark, days))))


def test_tickers_handed_over_together_equal_the_whole_history(spark, monkeypatch):
    monkeypatch.setattr(indicator_runs, "GROUPS", 1)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = [dt.date(2024, 6, 3) + dt.timedelta(i) for i in range(90)]
    # "A" ends before the second run, "Z" begins in it.
    spans = {"A": days[:50], "T": days, "Z": days[40:]}
    parts = [_bars(spark, some, i).withColumn("ticker", F.lit(t)) for i, (t, some) in enumerate(spans.items())]
    bars = parts[0].unionByName(parts[1]).unionByName(parts[2])
    for after, until in (("2024-01-01", "2024-07-22"), ("2024-07-22", "2024-12-31")):
        indicator_runs.extend_indicators(spark, root, bars.where(f"date > '{after}' and date <= '{until}'"), until)
    assert_equal_tables(indicator_runs.carried_indicators(spark, root), indicator_table(fill_business_days(bars)))
