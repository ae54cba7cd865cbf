"""Date and timestamp parsing. Results are independent of the session time zone, and malformed input never raises."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from assayline.errors import RuleError

_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()


def _build_month_patterns(months: Sequence[int]) -> dict[str, str]:
    names = [_MONTHS[month - 1] for month in months]
    return {
        "m": "|".join(f"0?{month}" if month < 10 else str(month) for month in months),
        "b": f"(?i:{'|'.join(name[:3] for name in names)})",
        "B": f"(?i:{'|'.join(names)})",
    }


# Regex for each strptime directive, limited to values that are valid in every year and month.
_DIRECTIVE_PATTERNS = {
    "Y": "(?!0000)[0-9]{4}",
    "y": "[0-9]{2}",
    **_build_month_patterns(range(1, 13)),
    "d": "0?[1-9]|1[0-9]|2[0-8]",
    "j": "0{0,2}[1-9]|0?[1-9][0-9]|[12][0-9]{2}|3[0-5][0-9]|36[0-5]",
    "a": f"(?i:{'|'.join(name[:3] for name in _WEEKDAYS)})",
    "A": f"(?i:{'|'.join(_WEEKDAYS)})",
    "H": "[01]?[0-9]|2[0-3]",
    "I": "0?[1-9]|1[0-2]",
    "p": "(?i:am|pm)",
    "M": "[0-5]?[0-9]",
    "S": "[0-5]?[0-9]",
    "f": "[0-9]{1,6}",
    "z": "Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9]",
    "Z": "(?i:utc|gmt)",
}

# Calendar cases, in order: days that are always valid, the 29th and 30th outside February, the 31st, and leap days.
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_CALENDAR_CASES = [
    {},
    {"d": "29|30", **_build_month_patterns([1, *range(3, 13)])},
    {"d": "31", **_build_month_patterns([1, 3, 5, 7, 8, 10, 12])},
    {
        "d": "29",
        "j": "366",
        "Y": f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00",
        "y": f"00|{_MULTIPLE_OF_FOUR}",
    },
]

# Formats accepted when a rule specifies none. Lookaheads require two digits where a single digit would be ambiguous.
_COMMON_FORMATS = {
    "%Y-%m-%d": "",
    "%Y/%m/%d": "",
    "%m/%d/%Y": "",
    "%d/%m/%Y": "",
    "%Y%m%d": r"(?=\d{8})",
    "%d %b %Y": "",
    "%Y-%m-%dT%H:%M:%S": r"(?=[\d-]++T\d\d:\d\d:\d\d)",
    "%Y-%m-%d %H:%M:%S": r"(?=[\d-]++ \d\d:\d\d:\d\d)",
}

_ISO_MINUTE = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_UTC = rf"{_ISO_MINUTE}(:\d\d(\.\d+)?Z?)?\z"
_ISO_ZONED = rf"{_ISO_MINUTE}(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    offset = dt.utcoffset()
    return dt if offset is None else dt.replace(tzinfo=None) - offset


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal, the representation used by all logs."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def zoned_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    elapsed = timestamp_ntz - timestamp_literal(datetime(1970, 1, 1))
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def iso_time(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC ``timestamp_ntz``, or null if invalid. Assumes UTC when there is no offset."""
    is_utc = text.rlike(_ISO_UTC)
    has_offset = text.rlike(_ISO_ZONED)
    # Seconds are optional in ISO 8601, but Spark requires them before an offset.
    with_seconds = F.regexp_replace(text, r"^(.{16})(?=[Z+-])", "$1:00")
    return F.when(is_utc, text.try_cast("timestamp_ntz")).when(
        has_offset, zoned_to_utc_ntz(with_seconds.try_cast("timestamp"))
    )


def to_utc_ntz(value: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp of any type to a UTC ``timestamp_ntz``."""
    return (
        zoned_to_utc_ntz(value)
        if data_type == TimestampType()
        else value.try_cast("timestamp_ntz")
    )


def to_utc_date(value: Column, data_type: DataType) -> Column:
    """Cast a date or timestamp to a date, using UTC for time-zone-aware timestamps."""
    return (zoned_to_utc_ntz(value) if data_type == TimestampType() else value).cast(
        "date"
    )


def matches_date_format(text: Column, date_format: str) -> Column:
    """Check whether ``text`` fully matches a strptime-style format and is a valid Gregorian date."""
    return text.rlike(rf"\A(?:{_date_format_to_regex(date_format)})\z")


def is_common_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in one of the common formats, ignoring surrounding spaces."""
    patterns = (
        f"{lookahead}(?:{_date_format_to_regex(date_format)})"
        for date_format, lookahead in _COMMON_FORMATS.items()
    )
    return text.rlike(rf"\A *+(?:{'|'.join(patterns)}) *+\z")


def _date_format_to_regex(date_format: str) -> str:
    """Build a regex that matches valid dates in ``date_format``, with one alternative per calendar case."""
    tokens = re.findall(r"(?s)%.?|.", date_format)
    directives = [
        token[1:] for token in tokens if token.startswith("%") and token != "%%"
    ]
    if len(set(directives)) < len(directives) or not set(directives) <= set(
        _DIRECTIVE_PATTERNS
    ):
        raise RuleError(f"the format {date_format!r} has an unknown or repeated code")

    def build_regex(patterns: dict[str, str]) -> str:
        return "".join(
            (
                f"(?:{patterns[token[1:]]})"
                if token[1:] in directives
                else rf"\x{{{ord(token[0]):x}}}"
            )
            for token in tokens
        )

    return "|".join(
        dict.fromkeys(
            build_regex(_DIRECTIVE_PATTERNS | case) for case in _CALENDAR_CASES
        )
    )
