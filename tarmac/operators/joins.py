"""Joining a small dimension to a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task.  Beyond it the join shuffles both sides.
MAX_BROADCAST_ROWS = 100_000


def join_dimension(left: DataFrame, dim: DataFrame, on: Column, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``dim`` to ``left``, broadcasting ``dim`` only when it holds at most ``max_rows`` rows.

    The row count is checked first (one small job over the dimension); a
    dimension past the bound is joined with an ordinary shuffle join instead.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(dim) if small else dim, on, how)
