"""Globally ordered running totals, without a single-partition window over the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.sources.workspace import ScratchTables


def with_exclusive_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    scratch: ScratchTables,
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over all preceding rows, sorted by ``order_by``.

    The rows are range-partitioned and materialised so that the boundaries stay stable across retries. Each
    partition computes its own running sum and adds an offset. The offsets, one per shuffle partition, are broadcast.
    """
    partitioned = scratch.store(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    partition_sums = partitioned.groupBy("range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    offsets = partition_sums.withColumns(
        {name: F.sum(name).over(offset_window) - F.col(name) for name in amounts}
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(partition_window) - amount
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumns(totals)
        .drop("range")
    )
