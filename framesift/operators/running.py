"""Running totals in a total order, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesift.session import checkpoint_dir


def running_totals(rows: DataFrame, group: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Adds, for each name of ``totals``, the sum of its column over the group's rows up to and including this one.

    ``group`` names at least one column, and ``order`` decides between any two rows of a group.  Rows are
    range-partitioned by both, so one group may fill any number of partitions: each adds up its own rows, and what
    the partitions before it hold comes from one row per partition and group.
    """
    checkpoint_dir(rows.sparkSession)
    values = {f"_{name}": value for name, value in totals.items()}
    parts = (rows.withColumns(values).repartitionByRange(*group, *order)
             .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*group, "_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = offsets.select(*group, "_part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before{v}") for v in values])
    within = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.join(offsets, [*group, "_part"])
            .withColumns({name: F.col(f"_before_{name}") + F.sum(f"_{name}").over(within) for name in totals})
            .select(*rows.columns, *totals))
