"""Which tickers the same people follow, from daily summaries of each ticker's authors.

A day's authors of a ticker are kept as a theta sketch of fixed size. Sketches can be
merged and intersected, so any period is answered without reading posts again. Sets of
up to a few thousand authors are exact, larger ones are off by about 1.6%.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.dates import utc_date
from marketpulse.operators.analytics import NONE_AUTHOR


def daily_audiences(mentions: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and a sketch of the ``authors`` whose posts of that UTC day mention the ticker."""
    known = mentions.where((F.col("author") != NONE_AUTHOR) & F.col("created_utc").isNotNull())
    return known.groupBy("ticker", utc_date("created_utc").alias("day")).agg(F.theta_sketch_agg("author").alias("authors"))


def shared_audiences(
    daily: DataFrame, first: dt.date | str, last: dt.date | str, min_authors: int = 20, min_similarity: float = 0.1
) -> DataFrame:
    """Pairs of tickers whose authors from ``first`` to ``last`` overlap, with sizes and Jaccard similarity.

    Only one sketch per ticker is compared, so the work is bounded by the number of
    listed symbols. Audiences that differ in size by more than the similarity allows
    never meet: each is joined with those of its own and the neighbouring size classes.
    """
    period = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    audiences = period.groupBy("ticker").agg(F.theta_union_agg("authors").alias("authors")).select(
        "ticker", "authors", F.theta_sketch_estimate("authors").alias("n")).where(F.col("n") >= min_authors)
    size = F.floor(F.log(F.col("n")) / math.log(1 / min_similarity))
    a, b = (audiences.select(*[F.col(c).alias(f"{c}_{side}") for c in ("ticker", "authors", "n")],
                             size.alias("size") if side == "a" else F.explode(F.array(size - 1, size, size + 1)).alias("size"))
            for side in ("a", "b"))
    both = F.theta_sketch_estimate(F.theta_intersection("authors_a", "authors_b"))
    return a.join(b, "size").where("ticker_a < ticker_b").select(
        "ticker_a", "ticker_b", "n_a", "n_b", both.alias("n_both")
    ).withColumn("similarity", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).where(
        F.col("similarity") >= min_similarity)
