"""Ranks and running sums over tables of any size.

Rows are dealt to tasks by ranges of the order, so each task numbers its own
rows and adds what the tasks before it hold. No task sees the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import cut_lineage


def in_ranges(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add the number of the range each row falls in; ranges follow ``order`` and hold similar numbers of rows.

    The result is checkpointed, as a second run could draw the ranges elsewhere.
    """
    return cut_lineage(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()))


def ranked(df: DataFrame, order: Sequence[Column], rank: str = "rank", sums: Mapping[str, str] | None = None) -> DataFrame:
    """Number rows from 1 in the given order, which must leave no ties.

    ``sums`` maps new columns to columns whose sum up to and including the row they hold.
    """
    sums = sums or {}
    rows = in_ranges(df, order, "_range")
    totals = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = totals.select("_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in totals.columns[1:]])
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(before, "_range").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(within)).cast("int").alias(rank),
        *[(F.col(f"_{name}") + F.sum(c).over(so_far)).alias(name) for name, c in sums.items()],
    )
