"""Sessionization: group each key's events into sessions separated by an inactivity gap.

A *span* has key columns, ``first`` and ``last`` times as integers in any unit, and measures. Each measure
maps to the aggregate function that merges it, such as ``F.sum`` or ``F.max``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Measures = Mapping[str, Callable[[str], Column]]

CELLS_PER_BLOCK = 1_024


def sessionize(
    events: DataFrame, keys: Sequence[str], time: Column, gap: int, measures: Measures
) -> DataFrame:
    """Return one span per session. An event more than ``gap`` after the previous one starts a new session.

    Avoids sorting all of a key's rows in one task. Events in the same cell (a time bucket of width ``gap``)
    always share a session, so they are aggregated before the shuffle. Cells are merged within fixed-size
    blocks, and only sessions at block boundaries are then compared across blocks.
    """
    block_width = gap * CELLS_PER_BLOCK
    cells = (
        events.withColumns({"first": time, "last": time})
        .groupBy(*keys, (time - F.pmod(time, gap)).alias("cell"))
        .agg(*_merge_aggregations(measures))
        .withColumn("block", F.col("cell") - F.pmod("cell", block_width))
    )
    block_sessions = merge_spans(cells, [*keys, "block"], gap, measures)
    at_boundary = (
        F.least(
            F.col("first") - F.col("block"),
            F.col("block") + block_width - F.col("last"),
        )
        <= gap
    )
    boundary_sessions = merge_spans(
        block_sessions.filter(at_boundary), keys, gap, measures
    )
    return (
        block_sessions.filter(~at_boundary).drop("block").unionByName(boundary_sessions)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("first") - prev_max_end > gap)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(*_merge_aggregations(measures))
        .drop("session")
    )


def _merge_aggregations(measures: Measures) -> list[Column]:
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in {"first": F.min, "last": F.max, **measures}.items()
    ]
