"""Joins, with broadcasts only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit+1)."""
    return df.limit(limit + 1).count() <= limit


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if its row count is proven <= ``limit``;
    otherwise unchanged, so the join shuffles (and adaptive execution may
    still broadcast it once it has measured the real size)."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df
