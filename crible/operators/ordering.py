"""Exact global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted on the order keys, the
result is written once, and each partition's row count is collected (one small
row per partition) to give its offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.session import materialize


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order_cols`` order.

    Ties on the order keys must not occur (include a unique key last).
    """
    ordered = materialize(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
                          .withColumn("_row", F.monotonically_increasing_id()))
    # The id holds the partition above its lowest 33 bits and the row's place below.
    partition, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    counts = sorted((r[0], r[1]) for r in ordered.groupBy(partition.alias("p")).count().collect())
    before = dict(zip((p for p, _ in counts), accumulate((n for _, n in counts), initial=start)))
    offsets = F.array(*(F.lit(before.get(p, 0)).cast("long") for p in range(counts[-1][0] + 1 if counts else 1)))
    return ordered.withColumn(name, F.element_at(offsets, partition.cast("int") + 1) + place).drop("_row")
