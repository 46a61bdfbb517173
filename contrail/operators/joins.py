"""Join helpers: broadcast a side only when its measured size is within a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast; beyond it the join shuffles both sides
# and adaptive execution splits skewed partitions. The lookup sides used here are file
# headers (about 500 bytes a row) and load-log entries, so the cap keeps a broadcast
# near 50 MB at most.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Counting reads only the rows of ``small`` (one short job); the check keeps a side
    that grows with the data from being shipped to every executor.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def held_in_memory(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked as the side that a join keeps in memory while the other one passes by.

    For a lookup much smaller than the wide rows it is joined to, which then are never sorted:
    broadcast when it holds at most ``max_rows`` rows, else kept partition by partition.
    """
    return broadcast_if_small(lookup.hint("shuffle_hash"), max_rows)
