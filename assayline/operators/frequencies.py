"""Compute exact value counts for multiple columns in a single scan and shuffle."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.checks.fields import Field
from assayline.checks.measures import ValueCountRow
from assayline.functions.expressions import any_of, column_named
from assayline.operators.lookup import LookupTable


class ValueCounts:
    """Value frequencies for multiple subjects, where a subject is a single field or a combination of fields.

    Each input row is unpivoted to one narrow row per subject, indexed by ``slot``. Values keep their types, and
    subjects share the value columns. Map-side aggregation limits a hot value to one shuffled row per task.
    ``frame`` contains the ``by`` columns, ``slot``, the value columns and ``frequency``.
    """

    def __init__(
        self, df: DataFrame, subjects: Iterable[Sequence[Field]], by: Sequence[str] = ()
    ):
        self.by = list(by)
        self.subjects = list(dict.fromkeys(map(tuple, subjects)))
        self._holders: dict[tuple, str] = {}
        self._places = [self._place(subject) for subject in self.subjects]

        null_cols = {
            name: F.lit(None).cast(data_type).alias(name)
            for (data_type, _), name in self._holders.items()
        }
        structs = []
        for slot, (subject, col_names) in enumerate(
            zip(self.subjects, self._places, strict=True)
        ):
            value_cols = null_cols | {
                name: field.value.alias(name)
                for field, name in zip(subject, col_names, strict=True)
            }
            structs.append(F.struct(F.lit(slot).alias("slot"), *value_cols.values()))
        group_cols = [column_named(name) for name in by]
        unpivoted_df = df.select(*group_cols, F.inline(F.array(*structs)))
        self.frame = unpivoted_df.groupBy(*group_cols, "slot", *null_cols).agg(
            F.count("*").alias("frequency")
        )

    @property
    def has_value(self) -> Column:
        return any_of(F.col(name).isNotNull() for name in self._holders.values())

    def value_as(self, family: str, data_type: str) -> Column:
        """Cast a single-field subject's value to ``data_type``, or return null if it is not in the type ``family``."""
        value_fields = [
            Field(name, F.col(name), col_type)
            for (col_type, _), name in self._holders.items()
        ]
        values = [field.value for field in value_fields if field.family == family] or [
            F.lit(None)
        ]
        return F.coalesce(*(value.cast(data_type) for value in values))

    def of(self, subject: Sequence[Field]) -> ValueCountRow:
        """Return expressions that select one subject's rows from ``frame``."""
        slot = self.subjects.index(tuple(subject))
        is_subject = F.col("slot") == slot
        col_names = self._places[slot]
        has_value = any_of(F.col(name).isNotNull() for name in col_names)
        first_field = Field(subject[0].name, F.col(col_names[0]), subject[0].data_type)
        return ValueCountRow(
            first_field,
            F.col("frequency"),
            present=is_subject & has_value,
            absent=is_subject & ~has_value,
        )

    def with_summary(self) -> DataFrame:
        """Return ``frame`` with each subject's ``top_frequency`` and ``mode_count``, the number of values tied for it."""
        keys = [*self.by, "slot"]
        group_cols = [column_named(name) for name in keys]
        frequency = F.when(self.has_value, F.col("frequency")).alias("frequency")
        histogram_df = self.frame.groupBy(*group_cols, frequency).agg(
            F.count_if(self.has_value).alias("value_count")
        )
        summary_df = histogram_df.groupBy(*group_cols).agg(
            F.max("frequency").alias("top_frequency"),
            F.max_by("value_count", "frequency").alias("mode_count"),
        )
        if self.by:
            return LookupTable(summary_df, keys).join(self.frame)
        # Without grouping columns, the summary has one row per subject and is safe to broadcast.
        return self.frame.join(F.broadcast(summary_df), "slot")

    def _place(self, subject: Sequence[Field]) -> list[str]:
        """Assign each field in the subject a distinct value column of its type, and return the column names."""
        type_counts = Counter()
        col_names = []
        for field in subject:
            type_counts[field.data_type] += 1
            col_key = (field.data_type, type_counts[field.data_type])
            col_names.append(
                self._holders.setdefault(col_key, f"_value_{len(self._holders)}")
            )
        return col_names


def unpivot_numeric_fields(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` to long format: the ``by`` columns, ``slot`` (index in ``fields``) and ``number`` (value)."""
    structs = [
        F.struct(F.lit(slot).alias("slot"), field.value.cast("double").alias("number"))
        for slot, field in enumerate(fields)
    ]
    return df.select(*map(column_named, by), F.inline(F.array(*structs)))
