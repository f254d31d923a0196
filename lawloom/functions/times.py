"""Strict parsing and arithmetic for timezone-naive UTC timestamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column

_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_EPOCH = datetime(1970, 1, 1)
_MAX_LONG = 2**63 - 1


def timestamp_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime, or from a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[.ffffff][Z|±HH:mm]]`` and convert to UTC. Other input returns null."""
    text = as_column(text)
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > len("yyyy-MM-dd")) & sign.isin("+", "-")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.make_dt_interval(mins=F.when(sign == "-", -minutes).otherwise(minutes))
    local_time = F.left(text, F.length(text) - len("+HH:mm")).try_cast("timestamp_ntz")
    utc_time = F.when(has_offset, local_time - offset).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_time)


def parse_law_date(text: ColumnLike) -> Column:
    """Parse ``yyyyMMdd`` or the date part of an ISO timestamp, ignoring its offset. Other input returns null."""
    text = as_column(text)
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    date_str = F.when(text.rlike(_COMPACT_DATE_PATTERN), iso_date).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.substring_index(text, "T", 1)
    )
    return date_str.try_cast("date")


def format_iso_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp as an ISO string that round-trips through :func:`parse_iso_timestamp`."""
    return F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))


def format_compact_date(day: ColumnLike) -> Column:
    """Format a date or ISO date string as ``yyyyMMdd``."""
    return F.replace(as_column(day).cast("string"), F.lit("-"))


def decimal_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in seconds, as a double."""
    return decimal_seconds_between(start, end).cast("double")


def epoch_hour(timestamp: ColumnLike) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.floor(
        decimal_seconds_between(timestamp_literal(_EPOCH), timestamp) / 3600
    ).cast("long")


def descending_time_key(timestamp: ColumnLike) -> Column:
    """Build a key that, sorted ascending, puts the latest timestamps or dates first and nulls last."""
    seconds_to_epoch = decimal_seconds_between(
        as_column(timestamp).cast("timestamp_ntz"), timestamp_literal(_EPOCH)
    )
    return F.coalesce((seconds_to_epoch * 1_000_000).cast("long"), F.lit(_MAX_LONG))
