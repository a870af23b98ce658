"""Type-aware parsing of JSON messages with a single ``from_json`` call.

With a string schema, ``from_json`` returns the same result for ``5`` and ``"5"``, and it ignores trailing
content after the first value. Two preprocessing steps work around this:

* A space is inserted after every quote that delimits a string. After a closing quote it has no effect; after
  an opening quote it is a type marker, so a *token* (a field's raw text) is a string if it starts with a space.
* The message is wrapped in an array that ends with an unmarked sentinel key, which no message can contain.
  The sentinel is only reached if the message is exactly one JSON value.

Numbers with a fraction or an exponent are parsed as doubles. When the exact value matters, a third step
converts them to strings with a separate marker, which preserves their digits.

VariantType also preserves types, but it rejects duplicate keys; here a duplicate key takes its last value.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from headway.functions.columns import full_match, eval_once
from headway.schemas import TEXT, record

_MARK, _NUMBER_MARK = " ", "#"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# The two escape sequences that make string delimiters ambiguous, paired with their Unicode equivalents.
_ESCAPES = (("\\\\", "\\u005c"), ('\\"', "\\u0022"))

# From the end of the previous match, skip strings, integers and punctuation, then capture the next numeric value
# with a fraction or an exponent.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"]*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def parse_json_body(
    messages: DataFrame,
    fields: Iterable[str] | None = None,
    exact_numbers: bool = False,
) -> DataFrame:
    """Parse ``value`` into a ``body`` column, which is null unless the bytes are exactly one UTF-8 JSON object.

    ``body`` contains the given ``fields`` for `get_json_field`, or by default all fields for `get_json_entries`.
    `parse_json_long` requires ``exact_numbers``, which also makes `text_value` preserve number formatting.
    """
    schema = (
        MapType(TEXT, TEXT)
        if fields is None
        else record(**{_MARK + name: TEXT for name in fields}, end=TEXT)
    )
    text = F.col("value").cast("string")
    normalized = F.when(text.contains('\\"'), _replace_all(text, *_ESCAPES)).otherwise(
        text
    )
    marked = _replace_all(F.try_validate_utf8(normalized), ('"', '"' + _MARK))
    if exact_numbers:
        marked = F.regexp_replace(
            marked, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARK}$2"'
        )
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":""}]}'))
    parsed = F.from_json(
        wrapped, record(items=ArrayType(schema), broken=TEXT), _STRICT_JSON_OPTIONS
    )
    is_valid = F.col("body.broken").isNull() & F.get("body.items", 1)["end"].isNotNull()
    return messages.withColumn("body", eval_once(parsed)).withColumn(
        "body", eval_once(F.when(is_valid, F.get("body.items", 0)))
    )


def get_json_field(name: str) -> Column:
    """Return the token for the field ``name`` in ``body``; null if the field is missing or null."""
    return F.col("body")[_MARK + name]


def get_json_entries() -> Column:
    """Return ``body`` as an array of ``(name, token)`` structs, keeping the last value for duplicate keys."""
    entries = F.map_entries("body")
    keys = F.map_keys("body")
    last_per_key = F.filter(
        entries,
        lambda entry, index: index
        == F.size(keys) - F.array_position(F.reverse(keys), entry["key"]),
    )
    deduplicated = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), entries
    ).otherwise(last_per_key)
    return F.transform(
        deduplicated,
        lambda entry: F.struct(
            parse_json_string(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type: ``null``, ``string``, ``object``, ``array``, ``boolean`` or ``number``."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_MARK), "string")
        .when(is_object(token), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_object(token: Column) -> Column:
    """Check whether the token is a JSON object."""
    return token.startswith("{")


def parse_json_string(token: Column) -> Column:
    """Return the value of a JSON string; null for any other type."""
    return F.when(token.startswith(_MARK), F.substr(token, F.lit(2)))


def text_value(token: Column) -> Column:
    """Return the value of a JSON string, or any other value serialized as compact JSON."""
    inverse_escapes = [(new, old) for old, new in reversed(_ESCAPES)]
    unquoted = F.regexp_replace(
        _replace_all(token, *_ESCAPES),
        f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*+)"',
        "$1",
    )
    return F.coalesce(
        parse_json_string(token),
        _replace_all(unquoted, ('"' + _MARK, '"'), *inverse_escapes),
    )


def int_value(token: Column) -> Column:
    """Parse a JSON integer that fits in 32 bits; null for anything else, such as ``5.0`` or ``"5"``."""
    return F.when(~token.startswith(_MARK), token).try_cast("int")


def number_value(token: Column) -> Column:
    """Parse a JSON number as a double; null for any other type."""
    # A number that overflows a double is returned as a quoted "Infinity" with no marker.
    return F.when(
        ~token.startswith(_MARK), F.btrim(token, F.lit('"' + _NUMBER_MARK))
    ).try_cast("double")


def parse_json_long(token: Column) -> Column:
    """Parse a 64-bit integer written like ``120``, ``120.0``, ``1.2e2`` or ``"120"``; null for anything else."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(token, r"(-?)([0-9]++)\.?([0-9]*+)[eE]?(.*+)", group)
        for group in range(1, 5)
    )
    digits = F.rtrim(F.concat(int_part, fraction), F.lit("0"))
    num_zeros = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
        + F.length(int_part)
        - F.length(digits)
    )
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), num_zeros.try_cast("int")))
    from_decimal = F.when(digits == "", "0").when(num_zeros.between(0, 18), expanded)
    from_plain = F.when(
        full_match(token, rf"{_MARK}?[+-]?[0-9]+(?:\.0+)?"),
        F.substring_index(token, ".", 1),
    )
    return from_plain.when(token.startswith(_NUMBER_MARK), from_decimal).try_cast(
        "long"
    )
