"""Running totals over a whole table, without passing it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.staging import Scratch


def running_totals(
    scratch: Scratch, rows: DataFrame, order_by: list[Column], value: str, total: str = "running_total"
) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each row.

    The rows are range-partitioned by ``order_by`` and written once, so both
    passes see the same partitions: the first sums each partition, the second
    adds the partitions before to a running sum within the partition.  Only one
    row per partition meets in a single task.  Rows equal in ``order_by`` come
    in any order; null values count as zero.
    """
    placed = rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    placed = scratch.write(placed, f"ranges-{total}")
    amount = F.coalesce(F.col(value), F.lit(0))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_range")
        .agg(F.sum(amount).alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(total, F.col("_offset") + F.sum(amount).over(within))
        .drop("_range", "_offset")
    )
