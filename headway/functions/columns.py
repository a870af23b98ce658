"""General-purpose column expression helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A filter with more ranges than this would cost more to plan and evaluate than it saves.
MAX_FILTER_RANGES = 48


def quoted_col(name: str) -> Column:
    """Return the column ``name``, quoted so that the name can contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def eval_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Catalyst inlines a projected expression into each filter that references it, but does not inline
    generator output.
    """
    return F.explode(F.array(expr))


def eval_each_once(exprs: Mapping[str, Column]) -> Column:
    """Wrap several expressions like `eval_once`, producing one column per entry in ``exprs``."""
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )


def is_finite(column: Column | str) -> Column:
    """Check whether ``column`` is finite; false for null, NaN and positive or negative infinity."""
    number = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def build_range_filter(
    column: Column, ranges: Iterable[tuple], literal: Callable[[object], Column] = F.lit
) -> Column:
    """Build a filter for Parquet predicate pushdown that covers every ``(position, lower, upper)`` range.

    Ranges at adjacent integer positions are merged, as are the closest ranges when there are more than
    `MAX_FILTER_RANGES`, so the filter may also match values outside the given ranges.
    """
    ranges = sorted(ranges)
    gaps = sorted(
        (current[0] - previous[0], index)
        for index, (previous, current) in enumerate(pairwise(ranges), 1)
    )
    splits = sorted(
        {
            0,
            len(ranges),
            *(index for gap, index in gaps[1 - MAX_FILTER_RANGES :] if gap > 1),
        }
    )
    predicates = (
        column.between(literal(ranges[start][1]), literal(ranges[end - 1][2]))
        for start, end in pairwise(splits)
    )
    return reduce(or_, predicates, F.lit(False))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the names of the ``checks`` that evaluate to false or null, in ascending order."""
    names = [F.when(checks[name], "").otherwise(name) for name in sorted(checks)]
    return F.array_remove(F.array(*names), "")
