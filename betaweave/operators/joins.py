"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task. A probe manifest (about 0.5 M ids) or a sample sheet
# (a few thousand samples) is far below it; above it the planner's shuffle join is used instead.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise leave it to the planner.

    The count runs on a projected dimension table (a few columns of a small table), so it is cheap;
    Spark's adaptive execution still re-plans at run time from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
