"""Places in a global order, found without a task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraylake.session import Intermediates

# ``monotonically_increasing_id`` puts the partition number above this many bits.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[str], tmp: Intermediates, group: str | None = None, place: str = "place") -> DataFrame:
    """Add ``place``, the row's number (from 0) in the given order, nulls first.

    With ``group``, a column without nulls, rows are numbered within each of its
    values. Rows are range-partitioned and sorted, so a group of any size is
    spread over tasks; only one row per task and group is then looked at to find
    where each task's numbers start. Rows that tie are numbered in any order.
    """
    keys = [group] if group else []
    spread = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    ranged = tmp.store(spread.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", _ROW_BITS).alias("_task")
    starts = ranged.groupBy(*keys, task).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*keys, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = ranged.withColumn("_task", task).join(starts, [*keys, "_task"])
    return numbered.select(*df.columns, (F.col("_at") + F.col("_shift")).alias(place))
