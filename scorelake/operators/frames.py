"""Small DataFrame utilities shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row, without a join.

    Each part contributes its own columns; the parts are stacked (missing columns NULL) and folded by a
    global aggregate, so the result is one row even when computed over empty tables.
    """
    names = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def check_limit(limit: int, low: int, high: int) -> int:
    """Validate a row limit given by a caller."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {limit!r}")
    return limit


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a dimension table for broadcast only after checking its size; larger tables join by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
