"""Signals fire when a condition begins; returns look ahead by rows."""

import datetime as dt

import pytest

from marketpulse.operators.backtest import fired_signals, signal_returns


def test_signals_and_returns(spark):
    # Made-up indicator rows of one ticker: close, rsi, macd_hist.
    days = [(10.0, None, None), (11.0, 20.0, -1.0), (0.0, 40.0, -1.0), (12.0, 25.0, 1e-9), (15.0, 29.0, 1.0), (12.0, 80.0, -1e-9)]
    rows = [("T", dt.date(2024, 1, i + 1), *d, None, 11.5) for i, d in enumerate(days)]
    table = spark.createDataFrame(
        rows, "ticker string, date date, close double, rsi double, macd_hist double, bb_lower double, bb_upper double")
    fired = fired_signals(table)
    got = {(r["signal"], r["date"].day) for r in fired.where("signal <> 'any'").collect()}
    assert got == {("rsi_low", 4), ("rsi_high", 6), ("macd_up", 4), ("band_high", 4)}
    out = {(r["signal"], r["horizon"]): tuple(r)[2:] for r in signal_returns(fired).collect()}
    assert len(out) == 21
    assert out["rsi_low", 1] == (1, 1, 0.25, 1.0) and out["rsi_low", 5] == (1, 0, None, None)
    assert out["band_low", 1] == (0, 0, None, None)
    returns = [0.1, -1.0, 0.25, -0.2]
    n_signals, n_scored, mean, hits = out["any", 1]
    assert (n_signals, n_scored, hits) == (6, 4, 0.5) and mean == pytest.approx(sum(returns) / 4)
