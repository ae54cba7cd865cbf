"""Typed column wrappers for checks, and exact comparisons between columns and rule literals."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from assayline.errors import RuleError
from assayline.functions.dates import to_utc_date
from assayline.functions.expressions import all_of, column_named
from assayline.functions.text import format_as_text

NUMBER = "number"
TEXT = "text"
BOOLEAN = "boolean"

_TYPE_NAMES = {
    IntegralType: "int64",
    FloatType: "float64",
    DoubleType: "float64",
    DecimalType: "decimal",
    BooleanType: "bool",
    StringType: "str",
}
_FAMILIES = {
    "int64": NUMBER,
    "float64": NUMBER,
    "decimal": NUMBER,
    "bool": BOOLEAN,
    "str": TEXT,
}
_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True, eq=False)
class Field:
    """A column expression and its data type, which determines what it can be compared with.

    ``holds_days`` marks a field of calendar dates, which has low cardinality regardless of row count.
    """

    name: str
    value: Column
    data_type: DataType
    holds_days: bool = False

    @property
    def type_name(self) -> str:
        return next(
            (
                name
                for dtype, name in _TYPE_NAMES.items()
                if isinstance(self.data_type, dtype)
            ),
            "other",
        )

    @property
    def family(self) -> str:
        """The type family. Values from different families are never equal and cannot be ordered."""
        return _FAMILIES.get(self.type_name) or self.data_type.simpleString()

    def require(self, *families: str) -> "Field":
        if self.family not in families:
            raise RuleError(
                f"{self.name} holds {self.family}, but the check needs {' or '.join(families)}"
            )
        return self

    def require_equality(self) -> "Field":
        if not _supports_equality(self.data_type):
            raise RuleError(
                f"the values of {self.name} cannot be compared with each other"
            )
        return self

    def as_text(self) -> Column:
        return format_as_text(self.value, self.data_type)

    def same_as(self, other: "Field") -> Column:
        """Compare two fields using null-safe equality."""
        if self.family != other.family:
            return self.value.isNull() & other.value.isNull()
        return self.require_equality().value.eqNullSafe(other.value)

    def is_in(self, constants: Iterable) -> Column:
        """Test membership by value. Nulls and constants from another type family never match."""
        comparable = [
            constant
            for constant in constants
            if get_type_family(constant) == self.family
        ]
        if self.type_name == "float64":
            comparable = [float(to_decimal(constant)) + 0.0 for constant in comparable]
        elif self.family == NUMBER:
            unscaled_values = [self._steps(constant) for constant in comparable]
            comparable = [
                self._literal(int(x))
                for x in unscaled_values
                if x.denominator == 1 and self._can_hold(x)
            ]
        return self.value.isin(comparable) if comparable else F.lit(False)

    def at_least(self, bound, strict: bool) -> Column:
        if self.type_name not in ("int64", "decimal"):
            return (
                self.value > _normalize_constant(bound)
                if strict
                else self.value >= _normalize_constant(bound)
            )
        min_unscaled = (
            math.floor(self._steps(bound)) + 1
            if strict
            else math.ceil(self._steps(bound))
        )
        return (
            self.value >= self._literal(min_unscaled)
            if self._can_hold(min_unscaled)
            else F.lit(min_unscaled < 0)
        )

    def at_most(self, bound, strict: bool) -> Column:
        return ~self.at_least(bound, not strict)

    # Integer and decimal comparisons use unscaled values (value * 10**scale) so constants never round or overflow.

    def _steps(self, number) -> Fraction:
        return Fraction(to_decimal(number)) * 10 ** getattr(self.data_type, "scale", 0)

    def _can_hold(self, unscaled) -> bool:
        if isinstance(self.data_type, DecimalType):
            return abs(unscaled) < 10**self.data_type.precision
        return -(2**63) <= unscaled < 2**63

    def _literal(self, unscaled: int) -> Column:
        if isinstance(self.data_type, DecimalType):
            return F.lit(f"{unscaled}E-{self.data_type.scale}").cast(self.data_type)
        return F.lit(unscaled)


@dataclass(frozen=True)
class Bounds:
    """Lower and upper bounds for one type family. ``None`` leaves that side unbounded."""

    family: str
    low: object = None
    high: object = None
    strict_low: object = False
    strict_high: object = False

    def __post_init__(self):
        parse_bool(self.strict_low)
        parse_bool(self.strict_high)
        for bound in (self.low, self.high):
            if bound is not None and get_type_family(bound) != self.family:
                raise RuleError(
                    f"the bound {bound!r} cannot be compared with {self.family}"
                )

    def hold(self, value: Column, data_type: DataType) -> Column:
        """Test whether ``value`` is within the bounds. Nulls evaluate to false."""
        field = Field("value", value, data_type)
        conditions = [value.isNotNull()]
        if self.low is not None:
            conditions.append(field.at_least(self.low, parse_bool(self.strict_low)))
        if self.high is not None:
            conditions.append(field.at_most(self.high, parse_bool(self.strict_high)))
        return all_of(conditions)


class CheckedTable:
    """A DataFrame wrapper with case-insensitive column lookup and normalized values.

    NaN becomes null, and dates and timestamps become ``YYYY-MM-DD`` strings. Fields are expressions over ``frame``,
    which holds the normalized columns alongside the originals, so each value is converted once for all checks.
    ``order_by`` names the sort column for checks that depend on row order.
    """

    def __init__(self, df: DataFrame, order_by: str | None = None):
        self.names = [name.upper() for name in df.columns]
        self._order_by = order_by
        self._declared = dict(zip(self.names, df.schema.fields, strict=True))
        self._fields: dict[str, Field] = {}
        normalized = {}
        for index, (name, schema_field) in enumerate(self._declared.items()):
            value = column_named(schema_field.name)
            data_type = schema_field.dataType
            alias = f"_checked_{index}"
            is_temporal = isinstance(data_type, _TIME_TYPES)
            if is_temporal:
                normalized[alias], data_type = (
                    to_utc_date(value, data_type).cast("string"),
                    StringType(),
                )
            elif isinstance(data_type, (FloatType, DoubleType)):
                # Adding zero normalizes -0.0 to 0.0.
                normalized[alias], data_type = (
                    F.when(~F.isnan(value), value + 0.0),
                    DoubleType(),
                )
            self._fields[name] = Field(
                name,
                F.col(alias) if alias in normalized else value,
                data_type,
                is_temporal,
            )
        self.frame = df.withColumns(normalized)

    def field(self, name: object) -> Field:
        if not isinstance(name, str) or name.upper() not in self._fields:
            raise RuleError(f"unknown column {name!r}")
        return self._fields[name.upper()]

    def fields(self, names: object) -> list[Field]:
        return [self.field(name) for name in parse_list(names, allow_empty=False)]

    def order(self) -> Column:
        """Return the sort column, preserving full timestamp precision."""
        if self._order_by is None:
            raise RuleError(
                "the check depends on row order, but no order column was given"
            )
        field = self.field(self._order_by).require_equality()
        schema_field = self._declared[field.name]
        return (
            column_named(schema_field.name)
            if isinstance(schema_field.dataType, _TIME_TYPES)
            else field.value
        )


def get_type_family(constant: object) -> str | None:
    if isinstance(constant, bool):
        return BOOLEAN
    if isinstance(constant, (int, float, Decimal)):
        return NUMBER if to_decimal(constant).is_finite() else None
    return TEXT if isinstance(constant, str) else None


def to_decimal(number: int | float | Decimal) -> Decimal:
    """Convert a number to ``Decimal`` via its string representation, so 0.1 stays exactly 0.1."""
    return Decimal(str(number))


def as_number(argument: object) -> float:
    if get_type_family(argument) != NUMBER:
        raise RuleError(f"expected a number, got {argument!r}")
    return float(to_decimal(argument))


def parse_list(argument: object, allow_empty: bool = True) -> list:
    if not isinstance(argument, (list, tuple)) or not (argument or allow_empty):
        raise RuleError(
            f"expected a list{'' if allow_empty else ' that is not empty'}, got {argument!r}"
        )
    return list(argument)


def parse_string_list(argument: object) -> list[str]:
    if not all(isinstance(item, str) for item in parse_list(argument)):
        raise RuleError(f"expected text, got {argument!r}")
    return list(argument)


def parse_bool(argument: object, default: bool = False) -> bool:
    if argument is not None and not isinstance(argument, bool):
        raise RuleError(f"expected true or false, got {argument!r}")
    return default if argument is None else argument


def _normalize_constant(constant):
    return as_number(constant) if get_type_family(constant) == NUMBER else constant


def _supports_equality(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
