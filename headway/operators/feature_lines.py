"""Parse the lines of exported CSV files into typed route features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import all_of, eval_once
from headway.functions.csv_fields import (
    field_text,
    parse_decimal,
    parse_integer,
    split_fields,
)
from headway.schemas import ROUTE_FEATURES

LINE_KEY = ("file_id", "line_no")
LABEL = "avg_delay_seconds"

# Columns required in every header. The label is optional because scoring-only files do not need it.
REQUIRED_COLUMNS = tuple(name for name in ROUTE_FEATURES.names if name != LABEL)

_NUMERIC_PARSERS = {
    "event_hour": parse_integer,
    "avg_delay_seconds": parse_decimal,
    "max_delay_seconds": parse_decimal,
    "tu_events": parse_integer,
    "alerts_count": parse_integer,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into its raw ``fields``, the seven typed features and a ``good`` validity flag.

    A line is valid if its field count matches the header and every numeric field is well formed or missing.
    Invalid lines get null features. ``hour_text`` preserves the raw hour string for use as a key.
    Without ``places`` (the column positions), the seven features are assumed to be in schema order.
    If ``line_no`` is null, a header is treated as an invalid line.
    """
    if "places" not in lines.columns:
        positions = (
            F.lit(position).alias(name)
            for position, name in enumerate(ROUTE_FEATURES.names, 1)
        )
        lines = lines.withColumns(
            {"places": F.struct(*positions), "width": F.lit(len(ROUTE_FEATURES))}
        )
    raw_cols = {name: _get_field_text(lines, name) for name in ROUTE_FEATURES.names}
    typed_cols = {
        name: (
            _NUMERIC_PARSERS[name](F.col(name))
            if name in _NUMERIC_PARSERS
            else F.col(name)
        )
        for name in raw_cols
    }
    has_valid_numbers = all_of(
        F.col(name).isNull() | F.col("typed")[name].isNotNull()
        for name in _NUMERIC_PARSERS
    )
    return (
        lines.filter(F.col("line_no").isNull() | (F.col("line_no") > 1))
        .withColumn("fields", eval_once(split_fields(F.col("line_text"))))
        .withColumns(raw_cols)
        .withColumn(
            "typed",
            eval_once(
                F.struct(*(value.alias(name) for name, value in typed_cols.items()))
            ),
        )
        .withColumn(
            "good",
            F.array_size("fields").eqNullSafe(F.col("width")) & has_valid_numbers,
        )
        .select(
            *LINE_KEY,
            "line_text",
            "fields",
            "places",
            "good",
            F.col("event_hour").alias("hour_text"),
            *(
                F.when(F.col("good"), F.col("typed")[name]).alias(name)
                for name in raw_cols
            ),
        )
    )


def select_valid_lines(lines: DataFrame) -> DataFrame:
    """Select the line key and typed features of each valid line, followed by any extra CSV columns as strings."""
    valid_lines = parse_lines(lines).filter("good")
    known_cols = [*LINE_KEY, *ROUTE_FEATURES.names]
    extra_cols = [
        name
        for name in valid_lines.schema["places"].dataType.names
        if name.lower() not in known_cols
    ]
    return valid_lines.select(
        *known_cols,
        *(_get_field_text(valid_lines, name).alias(name) for name in extra_cols),
    )


def _get_field_text(lines: DataFrame, name: str) -> Column:
    """Return the text of column ``name`` from ``fields``, or null if the value or the column is missing."""
    if name not in lines.schema["places"].dataType.names:
        return F.lit(None).cast("string")
    return field_text(F.get("fields", (F.col("places")[name] - 1).cast("int")))
