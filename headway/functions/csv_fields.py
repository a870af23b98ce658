"""Strict CSV field parsing, for lines whose exact field count and formatting matter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.columns import is_finite, full_match

# Strings that represent a missing value in CSV exports.
NULL_VALUES = ("", "NA", "NaN")

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving their quotes; null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        F.array_join(raw_fields, ",") == line, raw_fields
    )


def field_text(field: Column) -> Column:
    """Unquote ``field`` without trimming it; null if the value is missing."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_missing = field.isin(
        *NULL_VALUES, *(f'"{null_value}"' for null_value in NULL_VALUES)
    )
    return (
        F.when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer; null unless it contains only an optional sign and digits."""
    return F.when(full_match(text, "[+-]?[0-9]+"), text).try_cast("long")


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double; null unless it is in decimal or scientific notation."""
    is_well_formed = full_match(
        text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
    )
    number = text.try_cast("double")
    return F.when(is_well_formed & is_finite(number), number)
