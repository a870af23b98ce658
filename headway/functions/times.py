"""UTC calendar arithmetic on epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.columns import full_match

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
INSTANT_PATTERN = f"{DATE_PATTERN}T{HOUR_PATTERN}:[0-5][0-9]:[0-5][0-9](?:Z|[+-]{HOUR_PATTERN}:[0-5][0-9])"


def from_epoch(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a timestamp, truncating fractions toward zero; null outside years 1 to 9999."""
    in_range = (seconds > FIRST_SECOND - 1) & (seconds < LAST_SECOND + 1)
    return F.timestamp_seconds(F.when(in_range, seconds).cast("long"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(timestamp), DAY) / HOUR).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / HOUR) * HOUR)


def timestamp_at_hour(date: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on the UTC ``date``."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY + hour * HOUR)


def format_instant(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC with second precision, like ``2025-11-01T08:02:01+00:00``."""
    utc = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc.cast("string"), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` timestamp followed by ``Z`` or a UTC offset; null for any other text."""
    local_time = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    abs_offset = (
        F.substring(text, 21, 2).try_cast("int") * HOUR
        + F.substring(text, 24, 2).try_cast("int") * MINUTE
    )
    zone = F.substring(text, 20, 6)
    offset = (
        F.when(zone.isin("+00:00", "Z"), 0)
        .when(zone.startswith("+"), abs_offset)
        .otherwise(-abs_offset)
    )
    return F.when(
        full_match(text, INSTANT_PATTERN),
        F.timestamp_seconds(F.unix_seconds(local_time) - offset),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; null for any other text."""
    return F.when(full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Parse a two-digit hour from ``00`` to ``23``; null for any other text."""
    return F.when(full_match(text, HOUR_PATTERN), text.try_cast("int"))
