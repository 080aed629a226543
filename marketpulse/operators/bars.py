"""Daily bars: validation, look-back cuts, the business-day fill and period extremes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.dates import period_start
from marketpulse.sources.tables import BAR_COLUMNS

BAR_KEY = ["ticker", "date"]


def validate_bars(bars: DataFrame) -> DataFrame:
    """Label every raw bar: null_close, duplicate, conflict or ok.

    Per (ticker, date) the chosen bar has the largest close, then volume, then open
    (nulls lowest); it is 'ok', exact copies of any kept row are 'duplicate', other
    rows of that date are 'conflict'. One window partitioned by ticker does this,
    the same partitioning the fill uses next.
    """
    order = [F.col("date")] + [F.col(c).desc_nulls_last() for c in ["close", "volume", "open", "high", "low"]]
    w = Window.partitionBy("ticker").orderBy(*order)
    prev_same = F.lit(True)
    for c in ["date"] + BAR_COLUMNS:
        prev_same = prev_same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    first_of_date = F.coalesce(F.lag("date").over(w) != F.col("date"), F.lit(True))
    status = (
        F.when(F.col("close").isNull(), "null_close")
        .when(F.coalesce(prev_same, F.lit(False)), "duplicate")
        .when(first_of_date, "ok")
        .otherwise("conflict")
    )
    return bars.select("ticker", "date", *BAR_COLUMNS, status.alias("status"))


def clean_bars(bars: DataFrame) -> DataFrame:
    return validate_bars(bars).where(F.col("status") == "ok").drop("status")


def within_period(bars: DataFrame, period: str, as_of: str | dt.date) -> DataFrame:
    """Bars dated after ``as_of`` minus ``period`` and at most ``as_of``."""
    end = F.lit(as_of).cast("date")
    start = period_start(end, period)
    upto = bars.where(F.col("date") <= end)
    return upto if start is None else upto.where(F.col("date") > start)


def price_history(
    clean: DataFrame,
    tickers: DataFrame | None,
    period: str,
    as_of: str | dt.date,
) -> DataFrame:
    """Clean bars of the given tickers dated after ``as_of`` minus ``period`` and at most ``as_of``.

    Cut the raw bars with ``within_period`` before cleaning them, so that the scan
    reads only these dates.
    """
    cut = within_period(clean, period, as_of)
    if tickers is not None:
        cut = cut.join(tickers.select("ticker"), "ticker", "left_semi")
    return cut.select("ticker", "date", *BAR_COLUMNS)


def fill_business_days(clean: DataFrame) -> DataFrame:
    """One row per Monday-to-Friday between each ticker's first and last bar.

    Each bar covers the days up to the next bar (a backward as-of join without a
    join node): ``lead`` finds the next bar, ``sequence`` lists the covered days and
    weekends are dropped. A weekend bar is never output but fills the next Monday.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    with_next = clean.select("ticker", "date", *BAR_COLUMNS, F.lead("date").over(w).alias("_next"))
    covered = F.sequence(F.col("date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date")))
    spans = with_next.select("ticker", "date", *BAR_COLUMNS, F.explode(covered).alias("d"))
    return spans.where(F.weekday("d") < 5).select(
        "ticker",
        F.col("d").alias("date"),
        *BAR_COLUMNS,
        (F.col("d") != F.col("date")).alias("filled"),
    )


def calendar_parts(filled: DataFrame) -> DataFrame:
    """Year, month, day, ISO week and ISO week-based year of each filled bar."""
    return filled.select(
        "ticker", "date", "close",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("week"),
        F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("week_year"),
    )


def _high_low(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy("ticker", *keys)
        .agg(F.max("close").alias("max_close"), F.min("close").alias("min_close"))
        .orderBy("ticker", *keys)
    )


def yearly_high_low(filled: DataFrame) -> DataFrame:
    return _high_low(filled.withColumn("year", F.year("date")), ["year"])


def monthly_high_low(filled: DataFrame) -> DataFrame:
    return _high_low(
        filled.withColumn("year", F.year("date")).withColumn("month", F.month("date")), ["year", "month"]
    )


def weekly_high_low(filled: DataFrame, iso_year: bool = False) -> DataFrame:
    """Extremes per (year, ISO week). By default the calendar year is paired with the
    ISO week, so 2024-12-30 falls in (2024, 1); ``iso_year`` uses the week-based year."""
    year = F.expr("extract(YEAROFWEEK FROM date)").cast("int") if iso_year else F.year("date")
    return _high_low(
        filled.withColumn("year", year).withColumn("week", F.weekofyear("date")), ["year", "week"]
    )


# Equivalent SQL (DuckDB, input tables as views) used to test the operators above.
# It takes a different route where it can: copy numbers and a first-value pick for
# validation, and an ASOF join over a generated calendar for the fill.

VALIDATE_BARS_SQL = """
WITH r AS (
  SELECT ticker, date, open, high, low, close, volume,
         row_number() OVER (PARTITION BY ticker, date, open, high, low, close, volume) AS copy_no,
         first_value(struct_pack(o := open, h := high, l := low, c := close, v := volume)) OVER (
           PARTITION BY ticker, date
           ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                    high DESC NULLS LAST, low DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top
  FROM daily_bars
)
SELECT ticker, date, open, high, low, close, volume,
       CASE WHEN close IS NULL THEN 'null_close'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN open IS NOT DISTINCT FROM top.o AND high IS NOT DISTINCT FROM top.h
                 AND low IS NOT DISTINCT FROM top.l AND close IS NOT DISTINCT FROM top.c
                 AND volume IS NOT DISTINCT FROM top.v THEN 'ok'
            ELSE 'conflict' END AS status
FROM r
"""

CLEAN_BARS_SQL = f"SELECT * EXCLUDE (status) FROM ({VALIDATE_BARS_SQL}) WHERE status = 'ok'"

def fill_sql(clean_sql: str) -> str:
    """Equivalent SQL of the business-day fill over any clean-bars query."""
    return f"""
WITH clean AS ({clean_sql}),
rng AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM clean GROUP BY ticker),
days AS (
  SELECT ticker, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM rng
)
SELECT w.ticker, w.d AS date, c.open, c.high, c.low, c.close, c.volume, c.date <> w.d AS filled
FROM (SELECT * FROM days WHERE isodow(d) <= 5) w
ASOF JOIN clean c ON w.ticker = c.ticker AND w.d >= c.date
"""


FILL_BUSINESS_DAYS_SQL = fill_sql(CLEAN_BARS_SQL)

CALENDAR_PARTS_SQL = f"""
SELECT ticker, date, close, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(week(date) AS INTEGER) AS week,
       CAST(isoyear(date) AS INTEGER) AS week_year
FROM ({FILL_BUSINESS_DAYS_SQL})
"""

YEARLY_HIGH_LOW_SQL = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, max(close) AS max_close, min(close) AS min_close
FROM ({FILL_BUSINESS_DAYS_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_HIGH_LOW_SQL = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       max(close) AS max_close, min(close) AS min_close
FROM ({FILL_BUSINESS_DAYS_SQL}) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

WEEKLY_HIGH_LOW_SQL = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       max(close) AS max_close, min(close) AS min_close
FROM ({FILL_BUSINESS_DAYS_SQL}) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
