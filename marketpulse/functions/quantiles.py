"""Exact quantiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share of a group on either side of its middle that is ranked; the sketch errs by a tenth of it.
BAND = 0.001


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``median`` of the different whole numbers ``value`` of each ``group``: the lower middle for an even count.

    A quantile sketch, merged from partial ones, bounds each median. Values below the
    bounds are only counted and the narrow band between them is ranked, so no task
    holds all values of a group. Nulls don't count.
    """
    different = rows.select(group, value).where(F.col(value).isNotNull()).distinct()
    around = F.array(F.lit(0.5 - BAND), F.lit(0.5 + BAND))
    bounds = different.groupBy(group).agg(F.percentile_approx(value, around, F.lit(int(10 / BAND))).alias("_near"))
    placed = different.join(bounds, group)
    before = placed.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(value) < F.col("_near")[0]).alias("_below"))
    band = placed.where(F.col(value).between(F.col("_near")[0], F.col("_near")[1])).select(
        group, value, F.row_number().over(Window.partitionBy(group).orderBy(value)).alias("_rank"))
    return band.join(before, group).where(
        F.col("_below") + F.col("_rank") == F.ceil(F.col("_n") / 2)).select(group, F.col(value).alias("median"))
