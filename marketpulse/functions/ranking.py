"""Global ranking without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33 and the row's
# position within its partition below it.
_ROW_BITS = 33


def ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows numbered from 1 in ``order``; with ``k`` only the first ``k`` rows.

    With a limit Spark runs a distributed top-k and only ``k`` rows are numbered.
    Without one the rows are range-partitioned and sorted, tagged with their
    partition and position, and checkpointed to the shared folder so that both
    following steps see the same partitioning; each partition's row count (one
    small row per partition) gives its starting rank. No task sees every row and
    the numbering stays in the JVM. ``order`` must be a total order for the
    numbering to be reproducible.
    """
    if k is not None:
        top = df.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)
    tagged = (
        df.orderBy(*order)
        .select(*df.columns, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so a single-partition window is bounded by the partition count.
    starts = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_start")
    )
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return tagged.join(F.broadcast(starts), "_pid").select(
        (F.col("_start") + pos + 1).alias(rank_col), *df.columns
    )
