"""Returns that followed the dashboard's indicator signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = (1, 5, 20)
# Differences below this share of the close count as none.
TOLERANCE = 1e-6


def _settled(difference: Column) -> Column:
    return F.when(F.abs(difference) < TOLERANCE * F.abs("close"), F.lit(0.0)).otherwise(difference)


def signal_conditions() -> dict[str, Column]:
    """Condition of each signal on a row of the indicator table; null where a value is missing."""
    macd = _settled(F.col("macd_hist"))
    return {
        "rsi_low": F.col("rsi") < 30,
        "rsi_high": F.col("rsi") > 70,
        "macd_up": macd >= 0,
        "macd_down": macd < 0,
        "band_low": _settled(F.col("close") - F.col("bb_lower")) < 0,
        "band_high": _settled(F.col("close") - F.col("bb_upper")) > 0,
    }


def fired_signals(indicators: DataFrame) -> DataFrame:
    """``ticker, date, signal`` of every firing, with the return after each horizon.

    A signal fires where its condition begins to hold; 'any' fires on every row. A
    return is null when the ticker has no row that far ahead or a close of 0.
    """
    days = Window.partitionBy("ticker").orderBy("date")
    conditions = signal_conditions()
    held = indicators.select("ticker", "date", "close", *[c.alias(name) for name, c in conditions.items()])
    close = F.when(F.col("close") != 0, F.col("close"))
    fired = [F.when(F.col(name) & ~F.lag(name).over(days), F.lit(name)) for name in conditions]
    rows = held.select(
        "ticker", "date",
        F.array_compact(F.array(F.lit("any"), *fired)).alias("signals"),
        *[(F.lead("close", h).over(days) / close - 1).alias(f"return_{h}") for h in HORIZONS],
    )
    return rows.select("ticker", "date", F.explode("signals").alias("signal"), *[f"return_{h}" for h in HORIZONS])


def signal_returns(fired: DataFrame) -> DataFrame:
    """Count, mean return and share of gains per signal and horizon; signals that never fired included."""
    after = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"return_{h}").alias("r")) for h in HORIZONS
    ]))
    counts = fired.select("signal", after.alias("x")).groupBy("signal", F.col("x.horizon").alias("horizon")).agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.count("x.r").alias("n_scored"),
        F.avg("x.r").alias("mean_return"),
        F.avg((F.col("x.r") > 0).cast("double")).alias("hit_rate"),
    )
    names = [*signal_conditions(), "any"]
    rows = fired.sparkSession.createDataFrame([(s, h) for s in names for h in HORIZONS], "signal string, horizon int")
    return rows.join(counts, ["signal", "horizon"], "left").select(
        "signal", "horizon", F.coalesce("n_signals", F.lit(0)).alias("n_signals"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "mean_return", "hit_rate",
    )
