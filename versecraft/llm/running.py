"""Running totals over a whole table, or over groups of any size, in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, size: str, order: list[str], group: list[str] | None = None) -> DataFrame:
    """Add what comes before each row: ``before`` (summed size), ``rank`` (rows), and ``total`` of its group.

    Rows are range-partitioned by group and order, so one group may span many
    partitions.  Each partition is summed, the few per-partition totals are
    accumulated, and only then does each partition number its own rows: no task
    ever holds a whole group.  The partitioning is checkpointed, because a
    recomputed range partitioning could draw other borders.

    ``rows`` should be narrow, without texts.  Rows equal in every order column are
    interchangeable and lie in one partition.  Group columns must not be null.
    """
    group = group or []
    parts = (
        rows.repartitionByRange(*group, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        parts.groupBy(*group, "_part")
        .agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
        .select(
            *group,
            "_part",
            F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rank"),
            F.sum("_size").over(Window.partitionBy(*group)).alias("total"),
        )
    )
    within = Window.partitionBy(*group, "_part").orderBy(*order)
    return (
        parts.join(totals, [*group, "_part"])
        .withColumn("before", F.col("_before") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size))
        .withColumn("rank", F.col("_rank") + F.row_number().over(within) - 1)
        .drop("_part", "_before", "_rank")
    )
