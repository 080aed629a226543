"""Calendar helpers. ``weekday`` counts Monday as 0 and Sunday as 6."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_weekday(col: Column | str) -> Column:
    return F.weekday(_c(col)) < 5


def prev_weekday(col: Column | str) -> Column:
    """The date itself on Monday to Friday, else the Friday before it."""
    d = _c(col)
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_sub(d, 2)).otherwise(d)


def next_weekday(col: Column | str) -> Column:
    """The first Monday-to-Friday date strictly after the date."""
    d = _c(col)
    wd = F.weekday(d)
    return F.when(wd == 4, F.date_add(d, 3)).when(wd == 5, F.date_add(d, 2)).otherwise(F.date_add(d, 1))


def period_start(as_of: Column, period: str) -> Column | None:
    """Exclusive lower bound of a named look-back period ending at ``as_of``.

    ``1d``/``5d`` are calendar days, ``Nmo`` and ``Ny`` calendar months and years;
    ``ytd`` returns the day before 1 January so that the bound stays exclusive;
    ``max`` returns None (no bound).
    """
    p = period.lower()
    if p == "max":
        return None
    if p == "ytd":
        return F.date_sub(F.trunc(as_of, "year"), 1)
    if p.endswith("mo"):
        return F.add_months(as_of, -int(p[:-2]))
    if p.endswith("y"):
        return F.add_months(as_of, -12 * int(p[:-1]))
    if p.endswith("d"):
        return F.date_sub(as_of, int(p[:-1]))
    raise ValueError(f"unknown period {period!r}; use 1d 5d 1mo 3mo 6mo 1y 2y 5y 10y ytd max")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(col)) / 86400).cast("int"))


def epoch_to_utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone; null outside years 1 to 9999."""
    days = F.floor(seconds / 86400)
    return F.when(days.between(-719162, 2932896), F.date_from_unix_date(days.try_cast("int")))


def utc_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal read as UTC ('2025-01-01 00:00:00' or a datetime).

    Built with ``make_timestamp(..., 'UTC')`` so the session time zone never
    shifts it; a value with its own offset is converted to UTC first.
    """
    d = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if d.tzinfo is not None:
        d = d.astimezone(dt.timezone.utc).replace(tzinfo=None)
    seconds = d.second + d.microsecond / 1_000_000
    return F.make_timestamp(
        F.lit(d.year), F.lit(d.month), F.lit(d.day), F.lit(d.hour), F.lit(d.minute),
        F.lit(seconds).cast("decimal(8,6)"), F.lit("UTC"),
    )
