"""Joins against small dimension-like inputs with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only up to this many rows (a per-file header summary is a few
# hundred bytes, so the bound keeps the broadcast well under 100 MB).
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "left",
                 max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 small_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is within bounds.

    Beyond the bound the join is left to the planner as a shuffle join, where
    adaptive execution splits skewed keys.  ``small`` should be checkpointed or
    cheap to recompute, since counting it runs a job.
    """
    n = small.count() if small_rows is None else small_rows
    right = F.broadcast(small) if n <= max_rows else small
    return big.join(right, on, how)
