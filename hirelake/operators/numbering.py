"""Gap-free global numbering without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY moves every row into
one task. Here the rows are range-partitioned on the full sort key instead, so a
value shared by a third of the rows (such as an income of 0) still spreads over
many partitions as long as the key ends in a unique column. Each partition is
sorted and numbered locally; a second pass adds the number of rows in all
earlier partitions. The intermediate result is written once to the checkpoint
folder so both passes see the same partitions even after executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import materialize

_PART = "_range_part"
_LOCAL = "_range_local"
_OFFSET = "_range_offset"


def number_rows(df: DataFrame, order: Sequence[Column], column: str = "n",
                partitions: int | None = None) -> DataFrame:
    """Add ``column`` = 1..N following ``order``, which must be a total order.

    Without ``partitions`` the range exchange uses the session's shuffle
    partitions and adaptive execution may merge neighbouring small ranges,
    which keeps them in order. The offsets table has one row per range
    partition, so its size is bounded by the partition count and it is safe to
    broadcast.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), 33)))
    stable = materialize(tagged, "numbering")
    counts = stable.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(_OFFSET))
    return (stable.join(F.broadcast(offsets), _PART)
            .withColumn(column, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long"))
            .drop(_PART, _LOCAL, _OFFSET))
