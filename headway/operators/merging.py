"""Join, upsert and deduplication helpers with null-safe key matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import all_of


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, which appear once in the result."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``df`` to a ``summary`` with one row per key, allowing Spark's skew join optimization.

    Adaptive execution splits a skewed join only if both sides are shuffled for it and nothing downstream
    relies on its partitioning. A plain join would reuse the partitioning of the summary's aggregate and
    leave a hot key in one task. Null-safe keys hash differently, which meets both conditions.
    """
    return join_null_safe(df, summary, keys)


def apply_upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``changes`` upserted, replacing all existing rows for each changed key."""
    return join_null_safe(target, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")
