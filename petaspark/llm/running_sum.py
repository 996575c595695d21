"""Running sums over groups of any size, without one task for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_sum(rows: DataFrame, group: str, order: Column, value: str, name: str, step: Column) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before, within ``group``, ordered by ``order``.

    ``step`` coarsens ``order``: rows of a lower step come first.  Each step is summed on its own,
    and the steps' totals, far fewer, are then summed along the group.  Null is a group like others.
    """
    steps = Window.partitionBy(group).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_step").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_order", order).withColumn("_step", step)
    before = (rows.groupBy(group, "_step").agg(F.sum(value).alias("_total"))
              .select(F.col(group).alias("_group"), F.col("_step").alias("_at"),
                      F.coalesce(F.sum("_total").over(steps), F.lit(0)).alias("_before")))
    return (rows.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_step") == F.col("_at")))
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_group", "_at", "_before", "_order", "_step"))
