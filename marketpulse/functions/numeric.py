"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int) -> Column:
    """Round the scaled double to the nearest integer, halves to even.

    ``rint(x * 10^k) / 10^k`` rounds the binary product, so 1.015 gives 1.01 and
    2.675 gives 2.68, which is what pandas shows; ``bround`` works on the decimal
    expansion and would give 1.02 for the first.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_computed(col: Column | str, places: int) -> Column:
    """Half-even rounding of a computed value, first cleared of float noise.

    Sums and means taken in a different order differ in the last bits, which
    decides a tie such as 71.4125 either way. Rounding to 9 decimals first maps
    both to the same double, so the result no longer depends on partitioning.
    """
    c = F.col(col) if isinstance(col, str) else col
    return round_half_even(F.round(c, 9), places)


def short_decimal_text(col: Column | str) -> Column:
    """The fewest decimals, one or two, that show a value already rounded to 2 places.

    97.5 gives '97.5', 97.51 gives '97.51', 100 gives '100.0'.
    """
    c = F.col(col) if isinstance(col, str) else col
    one_place = F.abs(c * 10 - F.rint(c * 10)) < F.lit(1e-6)
    return F.when(c.isNull(), None).when(one_place, F.format_string("%.1f", c)).when(
        c.isNotNull(), F.format_string("%.2f", c)
    )


def thousands_text(col: Column | str) -> Column:
    """Truncate to a whole number and write it with comma separators; null gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_number(c.try_cast("long"), 0), F.lit(""))
