"""Numbering the rows of a table in a total order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() counts within a task below this bit; the number of the task is above it.
TASK_BIT = 33


def numbered(rows: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, counted from 1.

    Rows are sorted in ranges, stored in the new folder ``path``, and counted from the start of their range; only
    one count per range is combined. Rows that are equal in ``order`` are numbered in any order, so it should end
    with a unique column.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranges.write.parquet(path)
    stored = rows.sparkSession.read.schema(ranges.schema).parquet(path)
    task = F.shiftright("_at", TASK_BIT)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stored.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    within = F.col("_at").bitwiseAND(F.lit((1 << TASK_BIT) - 1))
    # One row per range: there are at most spark.sql.shuffle.partitions of them.
    return stored.join(F.broadcast(shifts), task == F.col("_task")).select(
        *(F.col(f"`{c}`") for c in rows.columns), (F.col("_shift") + within + 1).alias(name))
