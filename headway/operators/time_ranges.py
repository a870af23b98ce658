"""Rolling sums over time ranges, without a range join or a window over a key's full history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.times import DAY


def add_range_sums(
    series: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    ranges: Mapping[str, tuple[int, int]],
    second: Column | str = "second",
) -> DataFrame:
    """Add ``<range>_<measure>`` columns with the sum from ``second + start`` to ``second + end``, inclusive.

    ``series`` is partitioned by key and day, and rows are replicated into the neighbouring days whose ranges
    include them. Rows may share their ``keys`` and epoch ``second``; at up to about one row per second, the
    length of a day bounds the size of a window partition. Each sum is the difference of two cumulative sums,
    so its cost does not depend on the width of the range.
    """
    second = F.col(second) if isinstance(second, str) else second
    min_offset = min(0, *(start for start, _ in ranges.values()))
    max_offset = max(0, *(end for _, end in ranges.values()))
    partition_days = F.sequence(
        F.floor((second - max_offset) / DAY), F.floor((second - min_offset) / DAY)
    )
    day_window = Window.partitionBy(*keys, "day").orderBy("second")

    def cumulative_sum(measure: str, offset: int) -> Column:
        return F.zeroifnull(
            F.sum(measure).over(
                day_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    range_sums = {
        f"{name}_{measure}": cumulative_sum(measure, end)
        - cumulative_sum(measure, start - 1)
        for name, (start, end) in ranges.items()
        for measure in measures
    }
    # Repartition explicitly: the window's own shuffle would include a computed ``second`` as an extra column.
    return (
        series.withColumn("day", F.explode(partition_days))
        .repartition(*keys, "day")
        .withColumn("second", second)
        .withColumns(range_sums)
        .filter(F.col("day") == F.floor(second / DAY))
        .drop("day")
    )
