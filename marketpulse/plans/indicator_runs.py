"""Indicators carried forward run by run, from new bars and what earlier runs stored.

Every moving average here is a linear recurrence y = (1 - a) y + a x. A block of new
values therefore continues it from one stored number, however long the series already
is. Averages that start with a plain mean keep its running sum until enough values are
there, and Wilder's averages keep the decayed sums of values and of weights.

A run writes its new indicator rows, together with one state row for each ticker (without
a date), to a folder that is recorded when it is complete.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators.bars import clean_bars, fill_business_days
from marketpulse.operators.indicators import MIN_ROWS
from marketpulse.sources.store import finished_runs, record_finished
from marketpulse.sources.tables import BAR_COLUMNS, INDICATOR_COLUMNS

EMA_LENGTHS = (12, 26, 21, 50, 200)
SIGNAL, WILDER, BAND = 9, 14, 20
# Tickers are handed to Python in so many groups: one call for each ticker would cost more than its numbers.
# The fixed number of tasks keeps Spark from joining them into one, since their bytes are few.
GROUPS, TASKS = 256, 32
STATE = ["n_rows", *(f"mean_{n}" for n in EMA_LENGTHS), "signal", "n_signals", "n_missing", "gain", "loss", "n_changes", "spread", "spread_weight", "n_spreads"]
RUN_SCHEMA = ", ".join([
    "ticker string, date date", *(f"{c} double" for c in [*BAR_COLUMNS, *INDICATOR_COLUMNS]),
    "last_date date, bar_date date, closes binary", *(f"{c} double" for c in STATE)])


def decayed(x: np.ndarray, alpha: float, start: float, missing: int = 0) -> np.ndarray:
    """The recurrence y = (1 - alpha) y + alpha x over ``x``, continued from ``start``.

    ``missing`` values came after ``start``; the next value then counts for more, as it
    does after missing values within ``x``.
    """
    out, value, old = [], float(start), (1 - alpha) ** missing
    for new in x.tolist():
        old *= 1 - alpha
        if new == new:
            value = (old * value + alpha * new) / (old + alpha) if value == value else new
            old = 1.0
        out.append(value)
    return np.array(out, float)


def seeded(x: np.ndarray, n: int, seen: int, value: float, missing: int = 0) -> tuple[np.ndarray, float]:
    """Exponential average that starts with the mean of the first ``n`` values.

    ``seen`` values came before ``x``. ``value`` is their sum as long as they are fewer
    than ``n``, then the average; the second result is the same after ``x``.
    """
    first = min(max(n - seen, 0), len(x))
    out = np.full(len(x), np.nan)
    if first:
        value += x[:first].sum()
        if seen + first < n:
            return out, value
        value, missing = value / n, 0
        out[first - 1] = value
    out[first:] = decayed(x[first:], 2 / (n + 1), value, missing)
    return out, out[-1] if len(x) else value


def extend_tickers(new: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Indicator rows of the new filled bars of some tickers, and the state of each ticker after them.

    ``state`` has one row for each ticker, from earlier runs; it is empty but for the newest bar if the ticker is new.
    """
    new = new.sort_values(["ticker", "date"])
    names = new["ticker"].to_numpy()
    starts = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(names) else []
    bars = {c: new[c].to_numpy(object if c == "date" else float) for c in ["date", *BAR_COLUMNS]}
    places = {names[a]: slice(a, b) for a, b in zip(starts, [*starts[1:], len(names)])}
    parts, after = [], []
    for row in state.to_dict("records"):
        place = places.get(row["ticker"], slice(0, 0))
        rows, row = extend_ticker({c: values[place] for c, values in bars.items()}, row)
        after.append(row)
        if rows:
            parts.append({"ticker": np.full(len(rows["date"]), row["ticker"], object), **rows})
    rows = pd.DataFrame({c: np.concatenate([part[c] for part in parts]) for c in parts[0]} if parts else {})
    return pd.concat([part.reindex(columns=_columns()).astype(object) for part in (rows, pd.DataFrame(after))], ignore_index=True).astype(
        {c: float for c in [*BAR_COLUMNS, *INDICATOR_COLUMNS, *STATE]})


def extend_ticker(new: dict[str, np.ndarray], state: dict) -> tuple[dict[str, np.ndarray], dict]:
    """Indicators of one ticker's new bars, which are in order of date, and its state after them."""
    # A mean is missing for good if a value of its warm-up was.
    is_new = np.isnan(state["n_rows"])
    s = {c: 0.0 if is_new else float(state[c]) for c in STATE}
    closes = np.frombuffer(state["closes"]) if isinstance(state["closes"], bytes) else np.zeros(0)
    if len(closes):
        later = new["date"] > state["last_date"]
        new = {c: values[later] for c, values in new.items()}
    if not len(new["date"]):
        return {}, state
    close, high, low = (new[c] for c in ("close", "high", "low"))
    seen, k = int(s["n_rows"]), len(close)
    series = np.concatenate([closes, close])
    before = np.concatenate([closes[-1:] if seen else [np.nan], close[:-1]])

    mean = {}
    for n in EMA_LENGTHS:
        mean[n], s[f"mean_{n}"] = seeded(close, n, seen, s[f"mean_{n}"], int(s["n_missing"]))
    macd = mean[12] - mean[26]
    ready = ~np.isnan(macd)
    signal = np.full(k, np.nan)
    signal[ready], s["signal"] = seeded(macd[ready], SIGNAL, int(s["n_signals"]), s["signal"])
    s["n_signals"] += ready.sum()
    present = np.flatnonzero(~np.isnan(close))
    s["n_missing"] = k - 1 - present[-1] if len(present) else s["n_missing"] + k

    def wilder(x: np.ndarray, name: str) -> np.ndarray:
        sums = decayed(np.nan_to_num(x), 1 / WILDER, s[name])
        s[name] = sums[-1]
        return sums

    change = close - before
    gain, loss = wilder(np.maximum(change, 0), "gain"), wilder(np.maximum(-change, 0), "loss")
    n_changes = s["n_changes"] + np.cumsum(~np.isnan(change))
    s["n_changes"] = n_changes[-1]
    spread = np.fmax(high - low, np.fmax(abs(high - before), abs(low - before)))
    spread[np.isnan(high) | np.isnan(low) | np.isnan(before)] = np.nan
    n_spreads = s["n_spreads"] + np.cumsum(~np.isnan(spread))
    weight = decayed(1.0 * ~np.isnan(spread), 1 / WILDER, s["spread_weight"])
    s["spread_weight"], s["n_spreads"] = weight[-1], n_spreads[-1]
    total = wilder(spread, "spread")

    with np.errstate(invalid="ignore", divide="ignore"):
        new["rsi"] = np.where((n_changes >= WILDER) & (gain + loss > 0), 100 * gain / (gain + loss), np.nan)
        new["atr"] = np.where(n_spreads >= WILDER, total / weight, np.nan)
    new["macd_hist"] = macd - signal
    for n in (21, 50, 200):
        new[f"ema_{n}"] = mean[n]
    last = np.concatenate([np.full(BAND, np.nan), series])[-(k + BAND - 1):]
    windows = np.lib.stride_tricks.sliding_window_view(last, BAND)
    middle, width = windows.mean(axis=1), 2 * windows.std(axis=1)
    new["bb_lower"], new["bb_mid"], new["bb_upper"] = middle - width, middle, middle + width

    s["n_rows"] = seen + k
    return new, {**state, **s, "last_date": new["date"][-1], "closes": series[-(BAND - 1):].tobytes()}


def _columns() -> list[str]:
    return [field.split()[0] for field in RUN_SCHEMA.split(", ")]


def _state(spark: SparkSession, root: str) -> DataFrame:
    runs = finished_runs(spark, root)
    rows = spark.read.schema(RUN_SCHEMA).parquet(runs[max(runs)]) if runs else spark.createDataFrame([], RUN_SCHEMA)
    return rows.where(F.col("date").isNull())


def carried_indicators(spark: SparkSession, root: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """The indicator table so far: all rows of the tickers that have at least ``min_rows``."""
    paths = list(finished_runs(spark, root).values())
    rows = spark.read.schema(RUN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RUN_SCHEMA)
    long_enough = _state(spark, root).where(F.col("n_rows") >= min_rows).select("ticker")
    return rows.where(F.col("date").isNotNull()).join(long_enough, "ticker", "left_semi").select(
        "ticker", "date", *BAR_COLUMNS, *INDICATOR_COLUMNS)


def extend_indicators(spark: SparkSession, root: str, bars: DataFrame, until: str) -> None:
    """Add the bars up to ``until`` (ISO date) that came since the last run.

    A run for a date that is already covered changes nothing, and one that stopped
    halfway can simply be repeated.
    """
    if until <= max(finished_runs(spark, root), default=""):
        return
    state = _state(spark, root)
    bar = F.struct("date", *BAR_COLUMNS).alias("bar")
    last_bars = state.select("ticker", F.col("bar_date").alias("date"), *BAR_COLUMNS)
    known = clean_bars(bars).select("ticker", "date", *BAR_COLUMNS).unionByName(last_bars)
    # A ticker's last bar fills the days up to its next one, also when it is a weekend bar without a row.
    newest = known.groupBy(F.col("ticker").alias("t")).agg(F.max(bar).alias("bar")).select(
        F.col("t").alias("ticker"), F.col("bar.date").alias("bar_date"), *[F.col(f"bar.{c}").alias(c) for c in BAR_COLUMNS])
    before = newest.join(state.drop("bar_date", *BAR_COLUMNS), "ticker", "left").select(_columns())
    path = f"{root}/runs/{until}-{uuid.uuid4().hex[:8]}"
    new, old = (df.withColumn("group", F.pmod(F.xxhash64("ticker"), F.lit(GROUPS))).repartition(TASKS, "group").groupBy("group")
                for df in (fill_business_days(known).drop("filled"), before))
    new.cogroup(old).applyInPandas(extend_tickers, RUN_SCHEMA).write.parquet(path)
    record_finished(spark, root, [until], path)
