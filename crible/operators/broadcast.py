"""Broadcast only what is known to be small.

Dimension tables (publishers) are broadcast after a row count proves they are
small; above the limit the join is left to Spark's shuffle join.  Tables whose
size is bounded by construction (a model capped at its vocabulary size) use
``F.broadcast`` directly at their call sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
