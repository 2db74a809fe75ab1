"""Date and time SQL expressions. Timestamps are ``timestamp_ntz`` in UTC, independent of the session time zone."""

from millpond.functions.sql import literal

# YYYY-MM-DDTHH:MM:SS.fZ with one to six fractional-second digits.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z\z"


def try_parse_timestamp(text: str) -> str:
    """Parse a timestamp string, yielding null for an unexpected format or an invalid date."""
    return f"IF({text} RLIKE {literal(_TIME_PATTERN)}, try_cast(btrim({text}, 'Z') AS timestamp_ntz), NULL)"


def day_label(timestamp: str) -> str:
    """Format a timestamp as YYYY-MM-DD."""
    return f"CAST(CAST({timestamp} AS date) AS string)"


def month_label(timestamp: str) -> str:
    """Format a timestamp as YYYY-MM."""
    return f"left({day_label(timestamp)}, 7)"


def partition_month(timestamp: str) -> str:
    """Format a timestamp as YYYY-MM-1 for a table's ``month`` column. The day is not zero-padded."""
    return f"concat({month_label(timestamp)}, '-1')"


def month_end(timestamp: str) -> str:
    """Return the last microsecond of the timestamp's month."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day(last_day({timestamp})), 23, 59, 59.999999)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"CAST(CAST({end} - {start} AS decimal(19, 6)) * 1000000 AS bigint)"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)
