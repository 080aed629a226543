"""Technical indicators over filled daily bars.

Bollinger bands are native window aggregates. The recursive smoothers (EMA and
Wilder's RMA behind RSI, MACD and ATR) have no closed form that stays numerically
stable over long series, so they run in one grouped ``applyInPandas`` kernel per
ticker. A ticker's group is one row per business day (about 261 a year), so group
size is bounded by the calendar, not by data volume. The kernel's grouping reuses
the ticker partitioning of the fill's window, so the chain has one shuffle.

Definitions (rows counted from 1 per ticker, earlier rows null):

- EMA(x, n): mean of the first n values at row n, then e += a * (x - e), a = 2/(n+1).
- RMA(x, n): sum(r^i x[t-i]) / sum(r^i) over the values present so far,
  r = 1 - 1/n, defined once n values exist (a missing value is skipped).
- rsi: 100 G / (G + L), G = RMA(max(d, 0), 14), L = RMA(max(-d, 0), 14),
  d the close change; null when G + L = 0.
- macd_hist: m - EMA(m, 9) with m = EMA(close, 12) - EMA(close, 26).
- atr: RMA(true range, 14), the true range null on row 1.
- bands: 20-row mean of the close, minus and plus 2 population deviations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.sources.tables import BAR_COLUMNS, INDICATOR_COLUMNS

# Minimum filled rows for the full indicator table: MACD's signal needs 34.
MIN_ROWS = 34

SMOOTHED = ["rsi", "macd_hist", "ema_21", "ema_50", "ema_200", "atr"]


def ema(x: np.ndarray, n: int) -> np.ndarray:
    """Mean-seeded exponential average of a gap-free series; NaN before row n."""
    out = np.full(len(x), np.nan)
    if len(x) < n:
        return out
    seeded = x.astype(float).copy()
    seeded[: n - 1] = np.nan
    seeded[n - 1] = x[:n].mean()
    tail = pd.Series(seeded[n - 1 :]).ewm(alpha=2.0 / (n + 1), adjust=False).mean().to_numpy()
    out[n - 1 :] = tail
    return out


def rma(x: np.ndarray, n: int) -> np.ndarray:
    """Wilder's average as a decayed weighted mean of the values present so far."""
    s = pd.Series(x, dtype=float)
    return s.ewm(alpha=1.0 / n, adjust=True, ignore_na=False, min_periods=n).mean().to_numpy()


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    d = np.diff(close.astype(float), prepend=np.nan)
    gain = rma(np.where(np.isnan(d), np.nan, np.maximum(d, 0.0)), n)
    loss = rma(np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0)), n)
    total = gain + loss
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(total > 0, 100.0 * gain / total, np.nan)


def macd_hist(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9) -> np.ndarray:
    m = ema(close, fast) - ema(close, slow)
    out = np.full(len(close), np.nan)
    valid = np.flatnonzero(~np.isnan(m))
    if len(valid):
        start = valid[0]
        sig = ema(m[start:], signal)
        out[start:] = m[start:] - sig
    return out


def atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    prev = np.concatenate([[np.nan], close[:-1].astype(float)])
    with np.errstate(invalid="ignore"):
        tr = np.fmax(high - low, np.fmax(np.abs(high - prev), np.abs(low - prev)))
    # A missing high, low or previous close makes the true range missing.
    tr = np.where(np.isnan(high) | np.isnan(low) | np.isnan(prev), np.nan, tr)
    return rma(tr, n)


def _kernel(columns: list[str], min_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame({c: pdf[c].iloc[0:0] if c in pdf else pd.Series([], dtype=float) for c in columns})
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        close = pdf["close"].to_numpy(dtype=float)
        high = pdf["high"].to_numpy(dtype=float)
        low = pdf["low"].to_numpy(dtype=float)
        if "rsi" in columns:
            pdf["rsi"] = rsi(close)
        if "macd_hist" in columns:
            pdf["macd_hist"] = macd_hist(close)
        for n in (21, 50, 200):
            if f"ema_{n}" in columns:
                pdf[f"ema_{n}"] = ema(close, n)
        if "atr" in columns:
            pdf["atr"] = atr(high, low, close)
        return pdf[columns]

    return run


def with_bands(filled: DataFrame, length: int = 20, width: float = 2.0) -> DataFrame:
    """Bollinger bands as native window aggregates; null before row ``length``."""
    w = Window.partitionBy("ticker").orderBy("date")
    frame = w.rowsBetween(-(length - 1), 0)
    mid = F.avg("close").over(frame)
    dev = F.stddev_pop("close").over(frame)
    full = F.row_number().over(w) >= length
    return (
        filled.withColumn("bb_mid", F.when(full, mid))
        .withColumn("_dev", F.when(full, dev))
        .withColumn("bb_lower", F.col("bb_mid") - F.lit(width) * F.col("_dev"))
        .withColumn("bb_upper", F.col("bb_mid") + F.lit(width) * F.col("_dev"))
        .drop("_dev")
    )


def smoothed(filled: DataFrame, series: list[str], min_rows: int = 1, keep: list[str] | None = None) -> DataFrame:
    """Run the per-ticker kernel, adding the requested smoothed series.

    ``keep`` lists the input columns carried through (ticker and date always are).
    Tickers with fewer than ``min_rows`` rows are left out.
    """
    keep = keep if keep is not None else [c for c in filled.columns if c not in ("ticker", "date")]
    base = ["ticker", "date"] + [c for c in keep if c not in ("ticker", "date")]
    needed = sorted(set(base) | {"close", "high", "low"}, key=lambda c: (c != "ticker", c != "date", c))
    in_df = filled.select(*needed)
    out_cols = base + series
    schema = T.StructType(
        [in_df.schema[c] for c in base] + [T.StructField(s, T.DoubleType()) for s in series]
    )
    return in_df.groupBy("ticker").applyInPandas(_kernel(out_cols, min_rows), schema)


def indicator_table(filled: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Filled bars plus all nine indicators, for tickers with at least ``min_rows`` rows."""
    banded = with_bands(filled.select("ticker", "date", *BAR_COLUMNS))
    out = smoothed(banded, SMOOTHED, min_rows=min_rows, keep=BAR_COLUMNS + ["bb_lower", "bb_mid", "bb_upper"])
    return out.select("ticker", "date", *BAR_COLUMNS, *INDICATOR_COLUMNS)


# Equivalent SQL (DuckDB). Each builder takes the SQL of a filled series, so the
# same checks cover full histories and cut ones.
def _bands_sql(filled_sql: str) -> str:
    return f"""
WITH f AS ({filled_sql}),
w AS (
  SELECT ticker, date,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m,
         stddev_pop(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s
  FROM f
)
SELECT ticker, date,
       CASE WHEN rn >= 20 THEN m - 2 * s END AS bb_lower,
       CASE WHEN rn >= 20 THEN m END AS bb_mid,
       CASE WHEN rn >= 20 THEN m + 2 * s END AS bb_upper
FROM w
"""


def _filled_numbered(filled_sql: str) -> str:
    return f"""f AS MATERIALIZED (
  SELECT ticker, date, high, low, close,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM ({filled_sql}))"""


def _ema_cte(name: str, n: int, src: str = "f", value: str = "close", start: int = 1) -> str:
    a = 2.0 / (n + 1)
    last = start + n - 1
    return f"""{name}_seed AS (
  SELECT ticker, {last} AS rn, avg({value}) AS e FROM {src}
  WHERE rn BETWEEN {start} AND {last} GROUP BY ticker HAVING count({value}) = {n}),
{name}(ticker, rn, e) AS (
  SELECT ticker, rn, e FROM {name}_seed
  UNION ALL
  SELECT s.ticker, s.rn, p.e + CAST({a!r} AS DOUBLE) * (s.{value} - p.e) FROM {name} p JOIN {src} s ON s.ticker = p.ticker AND s.rn = p.rn + 1)"""


def _rma_cte(name: str, n: int, src: str, value: str) -> str:
    r = f"CAST({1.0 - 1.0 / n!r} AS DOUBLE)"
    present = f"CASE WHEN {{v}} IS NULL THEN CAST(0 AS DOUBLE) ELSE CAST(1 AS DOUBLE) END"
    return f"""{name}(ticker, rn, num, den, cnt) AS (
  SELECT ticker, rn, coalesce({value}, CAST(0 AS DOUBLE)), {present.format(v=value)},
         CASE WHEN {value} IS NULL THEN 0 ELSE 1 END
  FROM {src} WHERE rn = 1
  UNION ALL
  SELECT s.ticker, s.rn, {r} * p.num + coalesce(s.{value}, CAST(0 AS DOUBLE)),
         {r} * p.den + {present.format(v="s." + value)},
         p.cnt + CASE WHEN s.{value} IS NULL THEN 0 ELSE 1 END
  FROM {name} p JOIN {src} s ON s.ticker = p.ticker AND s.rn = p.rn + 1)"""


def _ema_sql(filled_sql: str) -> str:
    return f"""
WITH RECURSIVE {_filled_numbered(filled_sql)},
{_ema_cte("e21", 21)},
{_ema_cte("e50", 50)},
{_ema_cte("e200", 200)}
SELECT f.ticker, f.date, e21.e AS ema_21, e50.e AS ema_50, e200.e AS ema_200
FROM f LEFT JOIN e21 USING (ticker, rn) LEFT JOIN e50 USING (ticker, rn) LEFT JOIN e200 USING (ticker, rn)
"""

def _rsi_sql(filled_sql: str) -> str:
    return f"""
WITH RECURSIVE {_filled_numbered(filled_sql)},
d AS MATERIALIZED (
  SELECT ticker, rn, date,
         CASE WHEN prev_close IS NOT NULL THEN greatest(close - prev_close, 0) END AS g,
         CASE WHEN prev_close IS NOT NULL THEN greatest(prev_close - close, 0) END AS l
  FROM f),
{_rma_cte("rg", 14, "d", "g")},
{_rma_cte("rl", 14, "d", "l")}
SELECT d.ticker, d.date,
       CASE WHEN rg.cnt >= 14 AND rg.num / rg.den + rl.num / rl.den > 0
            THEN 100 * (rg.num / rg.den) / (rg.num / rg.den + rl.num / rl.den) END AS rsi
FROM d JOIN rg USING (ticker, rn) JOIN rl USING (ticker, rn)
"""

def _atr_sql(filled_sql: str) -> str:
    return f"""
WITH RECURSIVE {_filled_numbered(filled_sql)},
t AS MATERIALIZED (
  SELECT ticker, rn, date,
         CASE WHEN high IS NULL OR low IS NULL OR prev_close IS NULL THEN NULL
              ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS tr
  FROM f),
{_rma_cte("ra", 14, "t", "tr")}
SELECT t.ticker, t.date, CASE WHEN ra.cnt >= 14 THEN ra.num / ra.den END AS atr
FROM t JOIN ra USING (ticker, rn)
"""

def _macd_sql(filled_sql: str) -> str:
    return f"""
WITH RECURSIVE {_filled_numbered(filled_sql)},
{_ema_cte("e12", 12)},
{_ema_cte("e26", 26)},
m AS MATERIALIZED (
  SELECT f.ticker, f.rn, e12.e - e26.e AS m FROM f JOIN e12 USING (ticker, rn) JOIN e26 USING (ticker, rn)),
{_ema_cte("sig", 9, "m", "m", 26)}
SELECT f.ticker, f.date, m.m - sig.e AS macd_hist
FROM f LEFT JOIN m USING (ticker, rn) LEFT JOIN sig USING (ticker, rn)
"""


def indicator_table_sql(filled_sql: str, min_rows: int = MIN_ROWS) -> str:
    """Equivalent SQL of the full indicator table over a filled series."""
    return f"""
WITH fb AS MATERIALIZED ({filled_sql}),
n AS (SELECT ticker FROM fb GROUP BY ticker HAVING count(*) >= {min_rows})
SELECT fb.ticker, fb.date, fb.open, fb.high, fb.low, fb.close, fb.volume,
       r.rsi, m.macd_hist, e.ema_21, e.ema_50, e.ema_200, a.atr, b.bb_lower, b.bb_mid, b.bb_upper
FROM fb JOIN n USING (ticker)
JOIN ({_rsi_sql("SELECT * FROM fb")}) r USING (ticker, date)
JOIN ({_macd_sql("SELECT * FROM fb")}) m USING (ticker, date)
JOIN ({_ema_sql("SELECT * FROM fb")}) e USING (ticker, date)
JOIN ({_atr_sql("SELECT * FROM fb")}) a USING (ticker, date)
JOIN ({_bands_sql("SELECT * FROM fb")}) b USING (ticker, date)
"""


def _full_history_sql():
    from marketpulse.operators.bars import FILL_BUSINESS_DAYS_SQL

    return (
        _bands_sql(FILL_BUSINESS_DAYS_SQL),
        _ema_sql(FILL_BUSINESS_DAYS_SQL),
        _rsi_sql(FILL_BUSINESS_DAYS_SQL),
        _atr_sql(FILL_BUSINESS_DAYS_SQL),
        _macd_sql(FILL_BUSINESS_DAYS_SQL),
        indicator_table_sql(FILL_BUSINESS_DAYS_SQL),
    )


BOLLINGER_BANDS_SQL, EMA_SQL, RSI_SQL, ATR_SQL, MACD_HIST_SQL, INDICATOR_TABLE_SQL = _full_history_sql()
