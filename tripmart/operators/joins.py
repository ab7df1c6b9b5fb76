"""Size-based broadcast hints for stored tables.

Join keys between trips and lookup tables are heavily skewed toward the busiest zones, so a shuffle
join is the last resort. The size check is independent of the session's auto-broadcast threshold.
Larger tables fall back to a shuffle join, where adaptive query execution handles the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most a few million rows, assuming unique keys.
MAX_BROADCAST_BYTES = 16 << 20


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the total size of the DataFrame's inputs is at most `max_bytes`.

    The sizes come from Spark's file listing, so this triggers no job and fetches no file paths.
    """
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return sum(int(str(size)) for size in sizes) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is within the size limit."""
    return F.broadcast(df) if is_small(df) else df
