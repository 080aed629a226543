"""Column expressions shared by the operators. All are built-in Spark expressions."""

from marketpulse.functions.numeric import round_half_even
from marketpulse.functions.dates import prev_weekday, next_weekday, is_weekday

__all__ = ["round_half_even", "prev_weekday", "next_weekday", "is_weekday"]
