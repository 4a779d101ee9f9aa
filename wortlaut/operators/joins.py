"""Join helpers that broadcast only sides of a proven, bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes, that is shipped to every task.  Larger ones fall back to a shuffle
# join.
BROADCAST_BYTES = 256 << 20


def join_small(large: DataFrame, small: DataFrame, on: Column | list[str] | str,
               how: str = "left", small_rows: int | None = None,
               row_bytes: int = 128) -> DataFrame:
    """Join ``large`` to ``small``, broadcasting ``small`` only if its size is known.

    ``small_rows`` is the row count recorded when the small table was built (for
    example in a saved model) and ``row_bytes`` what a row takes at most.  Without a count the planner decides from its own
    statistics and adaptive execution re-plans at run time.
    """
    if small_rows is not None and small_rows * row_bytes <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return large.join(small, on, how)
