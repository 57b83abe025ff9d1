"""Broadcasting only what is proven small.

A lookup is broadcast to every task only when its row count is known to be
within ``max_rows``: either from an upper bound the caller proves (a lookup
derived from the registry has at most a fixed number of rows per config), or
from a count that reads at most ``max_rows + 1`` rows.  Beyond the bound the
join is left to a shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registry-sized lookups (a few rows per dataset or table) stay far below this.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_within(df: DataFrame, upper_bound: int, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its proven row bound ``upper_bound`` is within ``max_rows``."""
    return F.broadcast(df) if upper_bound <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when a count shows at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
