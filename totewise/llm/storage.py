"""Intermediate tables in the cluster's shared checkpoint folder, and size checks for broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from totewise.session import shared_path, stored

__all__ = ["broadcast_if_small", "shared_path", "stored", "uniform"]

# Rows of a few short columns that may be copied to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A repeatable number in (0, 1) drawn from the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
