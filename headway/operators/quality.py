"""Data quality suites: lists of rules evaluated together in a single pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import all_of, is_finite
from headway.functions.times import parse_date, parse_hour
from headway.schemas import MAX_DELAY_MINUTES, MIN_DELAY_MINUTES, ROUTE_KEY


@dataclass(frozen=True, eq=False)
class Rule:
    """An expectation on ``columns``. It fails without counting rows if any of the columns is missing.

    ``broken`` flags violations among the rows selected by ``applies`` (all rows by default).
    A ``unique`` rule instead counts every row whose values in ``columns`` are duplicated.
    """

    name: str
    columns: tuple[str, ...]
    broken: Column | None = None
    applies: Column | None = None
    unique: bool = False

    def fits(self, df: DataFrame) -> bool:
        """Whether ``rows`` has the columns of this rule."""
        return set(self.columns) <= set(df.columns)


def column_exists(column: str) -> Rule:
    """Expect the table to have ``column``."""
    return Rule("column_exists", (column,))


def values_not_null(column: str) -> Rule:
    """Expect ``column`` to contain no nulls."""
    return Rule("values_not_null", (column,), F.col(column).isNull())


def values_between(column: str, min_value: float, max_value: float) -> Rule:
    """Expect the non-null values of ``column`` to lie between the bounds, inclusive."""
    value = F.col(column)
    return Rule(
        "values_between",
        (column,),
        ~value.between(min_value, max_value),
        value.isNotNull(),
    )


def key_unique(*columns: str) -> Rule:
    """Expect ``columns`` to form a unique key, treating nulls as equal."""
    return Rule("key_unique", columns, unique=True)


def silver_rules() -> list[Rule]:
    """Return the data quality rules for silver station events."""
    return [
        column_exists("station"),
        values_between("delay_minutes", MIN_DELAY_MINUTES, MAX_DELAY_MINUTES),
    ]


def route_feature_rules() -> list[Rule]:
    """Return the rules that hourly route features must pass before loading or training."""
    delay_cols = ("avg_delay_seconds", "max_delay_seconds")
    count_cols = ("tu_events", "alerts_count")
    avg_delay, max_delay = map(F.col, delay_cols)
    update_count, alert_count = (F.coalesce(name, F.lit(-1)) for name in count_cols)
    return [
        Rule("date_valid", ("event_date",), parse_date(F.col("event_date")).isNull()),
        Rule("hour_valid", ("event_hour",), parse_hour(F.col("event_hour")).isNull()),
        key_unique(*ROUTE_KEY),
        Rule("delays_not_nan", delay_cols, F.isnan(avg_delay) | F.isnan(max_delay)),
        Rule(
            "max_covers_mean",
            delay_cols,
            is_finite(avg_delay) & is_finite(max_delay) & (max_delay < avg_delay),
        ),
        Rule("counts_valid", count_cols, (update_count < 0) | (alert_count < 0)),
    ]


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one report row per rule, with its row counts, ``success`` and the overall ``suite_success``."""
    counted_rules = {
        index: rule
        for index, rule in enumerate(rules)
        if rule.fits(df) and (rule.unique or rule.broken is not None)
    }
    results = []
    for index, rule in enumerate(rules):
        if index in counted_rules:
            checked = F.zeroifnull(f"checked_{index}")
            unexpected = F.zeroifnull(f"unexpected_{index}")
            success = unexpected == 0
        else:
            checked = unexpected = F.lit(None).cast("long")
            success = F.lit(rule.fits(df))
        results.append(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(", ".join(rule.columns)).alias("column_name"),
                checked.alias("checked_rows"),
                unexpected.alias("unexpected_rows"),
                success.alias("success"),
            )
        )
    suite_success = all_of(result["success"] for result in results).alias(
        "suite_success"
    )
    return _count_violations(df, counted_rules).select(
        F.inline(F.array(*results)), suite_success
    )


def _count_violations(df: DataFrame, rules: dict[int, Rule]) -> DataFrame:
    """Return a single row with ``checked_<index>`` and ``unexpected_<index>`` counts for each rule."""
    counts = {"rows": F.count("*")}
    for index, rule in rules.items():
        duplicate_count = F.when(F.count("*") > 1, F.count("*"))
        counts[f"checked_{index}"] = (
            F.count("*") if rule.applies is None else F.count_if(rule.applies)
        )
        counts[f"unexpected_{index}"] = (
            duplicate_count if rule.unique else F.count_if(rule.broken)
        )
    aggregates = [count.alias(name) for name, count in counts.items()]
    unique_keys = {rule.columns for rule in rules.values() if rule.unique}
    if not unique_keys:
        return df.agg(*aggregates)
    if len(unique_keys) > 1:
        raise ValueError("A suite can check only one unique key")
    return (
        df.groupBy(*unique_keys.pop())
        .agg(*aggregates)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by row-level rules into valid rows and invalid rows tagged with their first ``broken_rule``."""
    violations = [
        F.when(
            rule.broken if rule.applies is None else rule.applies & rule.broken,
            rule.name,
        )
        for rule in rules
        if rule.broken is not None
    ]
    broken_rule = F.coalesce(*violations, F.lit(None).cast("string"))
    return df.filter(broken_rule.isNull()), df.filter(
        broken_rule.isNotNull()
    ).withColumn("broken_rule", broken_rule)
