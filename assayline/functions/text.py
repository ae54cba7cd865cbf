"""String formatting of values for reconciliation and logging, and lenient comparison of the formatted strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assayline.functions.dates import zoned_to_utc_ntz
from assayline.functions.json_text import plain_decimal, reformat_scientific

NULL_TEXT = "None"

# Strings treated as null after lowercasing and trimming.
NULL_LIKE = ("nan", "none", "null", "")

# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is the ideographic space, U+3000.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_NESTED_TYPES = (ArrayType, MapType, StructType)


def format_as_text(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a non-null string, independently of other rows.

    Nulls become ``None``, booleans ``True`` or ``False``, doubles ``10000000.0`` and timestamps
    ``2024-01-02 03:04:05.120000``. Nested values are serialized to JSON in stored order.
    """
    if isinstance(data_type, BooleanType):
        text = F.when(value, "True").when(~value, "False")
    elif isinstance(data_type, (DoubleType, FloatType)):
        text = float_text(value.cast("string"))
    elif isinstance(data_type, TimestampNTZType):
        text = time_text(value.cast("string"))
    elif isinstance(data_type, TimestampType):
        text = time_text(zoned_to_utc_ntz(value).cast("string"))
    elif isinstance(data_type, BinaryType):
        text = F.lower(F.hex(value))
    elif isinstance(data_type, _NESTED_TYPES):
        text = reformat_scientific(
            F.to_json(value, {"ignoreNullFields": "false"}), float_text
        )
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def parse_from_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null unless it round-trips exactly through :func:`format_as_text`."""
    if isinstance(data_type, _NESTED_TYPES):
        value = F.from_json(text, data_type)
    elif isinstance(data_type, BinaryType):
        value = F.unhex(text)
    elif isinstance(data_type, TimestampType):
        value = F.concat(text, F.lit("Z")).try_cast(data_type)
    else:
        value = text.try_cast(data_type)
    return F.when(format_as_text(value, data_type) == text, value)


def float_text(spelled: Column) -> Column:
    """Convert a Spark-formatted double to a plain decimal. Magnitudes < 1e-4 or >= 1e16 keep scientific notation."""
    return (
        F.when(
            spelled.contains("E") & spelled.rlike(r"E(-4|[7-9]|1[0-5])$"),
            F.regexp_replace(plain_decimal(spelled), r"^-?\d+$", "$0.0"),
        )
        .when(spelled == "NaN", "nan")
        .when(spelled == "Infinity", "inf")
        .when(spelled == "-Infinity", "-inf")
        .otherwise(spelled)
    )


def time_text(spelled: Column) -> Column:
    """Pad the fractional seconds of a Spark-formatted timestamp, if present, to six digits."""
    return F.when(spelled.contains("."), F.rpad(spelled, 26, "0")).otherwise(spelled)


def normalize_text(text: Column) -> Column:
    """Lowercase ``text`` and trim surrounding whitespace."""
    return F.btrim(F.lower(text), F.lit(WHITESPACE))


def is_null_like(text: Column) -> Column:
    return normalize_text(text).isin(*NULL_LIKE)


def canonicalize_text(text: Column) -> Column:
    """Return the canonical form of ``text`` for comparison. Null-like values become the empty string."""
    normalized = normalize_text(text)
    return F.when(normalized.isin(*NULL_LIKE), "").otherwise(normalized)


def values_equivalent(left: Column, right: Column) -> Column:
    """Check whether two strings are equal ignoring case and surrounding whitespace, or are both null-like."""
    return (left == right) | (canonicalize_text(left) == canonicalize_text(right))
