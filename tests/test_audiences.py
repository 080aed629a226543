"""Audiences that are too large to be kept exactly stay within the stated error."""

from pyspark.sql import functions as F

from marketpulse.operators.audiences import daily_audiences, shared_audiences


def test_large_audiences_are_estimated(spark):
    # Made-up authors: B shares 20,000 of its 30,000 with A, and a few dozen with C.
    spans = {"A": (0, 40_000), "B": (20_000, 50_000), "C": (49_960, 50_010), "D": (0, 10)}
    rows = None
    for ticker, (a, b) in spans.items():
        part = spark.range(a, b).select(F.lit(ticker).alias("ticker"), F.concat(F.lit("u"), "id").alias("author"),
                                        F.timestamp_seconds(F.col("id") % 10 * 86400).alias("created_utc"))
        rows = part if rows is None else rows.union(part)
    rows = rows.union(spark.createDataFrame([("D", "None", None)] * 40, "ticker string, author string, created_utc timestamp"))
    daily = daily_audiences(rows)
    assert daily.count() == 40
    (pair,) = shared_audiences(daily, "1970-01-01", "1970-01-10").collect()
    assert (pair.ticker_a, pair.ticker_b) == ("A", "B")
    assert abs(pair.n_a - 40_000) < 2_000 and abs(pair.n_b - 30_000) < 1_500 and abs(pair.similarity - 0.4) < 0.05
    # Half of the days have half of the authors.
    (half,) = shared_audiences(daily, "1970-01-01", "1970-01-05").collect()
    assert abs(half.n_a - 20_000) < 1_000
