"""Sort orders used to pick one row among versions of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULL last, column by column: the tie-break among equal versions."""
    return [F.col(c).asc_nulls_last() for c in columns]


def newest_first(version: str, rest: Sequence[str]) -> list[Column]:
    """Greatest version first (NULL last), then the remaining columns ascending, NULL last."""
    return [F.col(version).desc_nulls_last(), *row_order(rest)]
