"""Column expressions shared by the operators: built-in Spark functions only."""

from larkspur.functions.columns import (
    minute_index,
    minutes_between,
    month_start,
    percent,
    trim_spaces,
    wall_clock,
)
from larkspur.functions.ordering import newest_first, row_order

__all__ = [
    "minute_index",
    "minutes_between",
    "month_start",
    "newest_first",
    "percent",
    "row_order",
    "trim_spaces",
    "wall_clock",
]
