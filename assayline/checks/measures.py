"""Measures that define what each check computes. Checks with the same kind of measure share one table scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.checks.fields import Field
from assayline.functions.expressions import all_of, sum_or_zero


@dataclass(frozen=True, eq=False)
class Outcome:
    """A check result as aggregate expressions. ``details`` holds additional diagnostic counts."""

    success: Column
    missing_count: Column | None = None
    unexpected_count: Column | None = None
    observed: Column | None = None
    details: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def of_rows(cls, missing_count: Column, unexpected_count: Column) -> "Outcome":
        """Build the outcome of a row-level check, which succeeds only if no rows fail."""
        return cls(unexpected_count == 0, missing_count, unexpected_count)


@dataclass(frozen=True, eq=False)
class RowCondition:
    """A row-level predicate. ``needs`` holds table-level aggregates that the predicate reads as columns.

    Rows where all fields are null are skipped unless ``judges_nulls`` is set.
    """

    fields: Sequence[Field]
    passes: Column
    judges_nulls: bool = False
    needs: Mapping[str, Column] = field(default_factory=dict)

    @cached_property
    def skipped(self) -> Column:
        return (
            F.lit(False)
            if self.judges_nulls
            else all_of(f.value.isNull() for f in self.fields)
        )

    @property
    def fails(self) -> Column:
        return ~self.skipped & ~F.coalesce(self.passes, F.lit(False))

    @property
    def outcome(self) -> Outcome:
        return Outcome.of_rows(F.count_if(self.skipped), F.count_if(self.fails))


@dataclass(frozen=True, eq=False)
class Aggregate:
    """A statistic computed in a single scan. ``holds_text`` is set when its aggregation buffer holds a string."""

    outcome: Outcome
    holds_text: bool = False


@dataclass(frozen=True, eq=False)
class SchemaResult(Aggregate):
    """A check result that depends only on the schema."""


@dataclass(frozen=True, eq=False)
class ValueCountRow:
    """A row of value counts. ``present`` flags non-null values of the checked columns and ``absent`` flags nulls."""

    field: Field
    frequency: Column
    present: Column
    absent: Column

    def rows_where(self, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, self.frequency))


@dataclass(frozen=True, eq=False)
class Frequencies:
    """A measure based on the frequency of each value or combination of values."""

    fields: Sequence[Field]
    judge: Callable[[ValueCountRow], Outcome]


@dataclass(frozen=True, eq=False)
class Uniqueness(Frequencies):
    """A frequency measure that fails every row with a duplicated value."""


@dataclass(frozen=True, eq=False)
class Modes(Frequencies):
    """A frequency measure whose rows include column-level summary statistics; see ``ValueCounts.with_summary``."""


@dataclass(frozen=True, eq=False, kw_only=True)
class TextCondition(RowCondition):
    """An expensive predicate that searches or parses one field's text. ``test`` builds it for a given string column."""

    test: Callable[[Column], Column]

    @classmethod
    def of(
        cls, input_field: Field, predicate: Callable[[Column], Column]
    ) -> "TextCondition":
        return cls([input_field], predicate(input_field.as_text()), test=predicate)

    def once_per_value(self) -> Frequencies:
        """Return an equivalent measure that evaluates each distinct value once, weighted by its row count."""

        def build_outcome(values: ValueCountRow) -> Outcome:
            is_invalid = values.present & ~F.coalesce(
                self.test(values.field.as_text()), F.lit(False)
            )
            return Outcome.of_rows(
                values.rows_where(values.absent), values.rows_where(is_invalid)
            )

        return Frequencies(self.fields, build_outcome)


@dataclass(frozen=True, eq=False)
class Ranks:
    """A measure based on the values at given indexes in sorted order. ``judge`` returns ``(success, observed)``."""

    field: Field
    positions: Sequence[Callable[[Column], Column]]
    judge: Callable[[list[Column]], tuple[Column, Column]]


@dataclass(frozen=True, eq=False)
class Monotonic:
    """A comparison of each row with the previous row when sorted by ``order``."""

    field: Field
    order: Column
    descending: bool
    strictly: bool


Measure = RowCondition | Aggregate | Frequencies | Ranks | Monotonic
