"""Column profiling, using the same statistics that the checks observe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.checks.fields import NUMBER, TEXT, CheckedTable
from assayline.operators.frequencies import ValueCounts
from assayline.sources.tables import create_literal_df


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, declared type and the type used by the checks. Reads only the schema."""
    table = CheckedTable(df)
    rows = [
        (
            name,
            position,
            schema_field.dataType.simpleString(),
            table.field(name).type_name,
        )
        for position, (name, schema_field) in enumerate(
            zip(table.names, df.schema, strict=True)
        )
    ]
    return create_literal_df(
        df.sparkSession,
        rows,
        "column_name string, position int, declared string, checked string",
    )


def normalize_for_checks(df: DataFrame) -> DataFrame:
    """Normalize values as the checks do: NaN becomes null, and dates and timestamps become date strings."""
    table = CheckedTable(df)
    return table.frame.select(
        *(table.field(name).value.alias(name) for name in df.columns)
    )


def profile_columns(df: DataFrame, rules_df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact statistics for every column in one scan, and count the stored rules that reference each."""
    table = CheckedTable(df)
    counts = ValueCounts(table.frame, ([field] for field in table.fields(table.names)))
    number = counts.value_as(NUMBER, "double")
    text = counts.value_as(TEXT, "string")
    frequency = F.col("frequency")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency))

    stats_df = counts.frame.groupBy(F.col("slot").alias("position")).agg(
        count_rows_where(~counts.has_value).alias("null_count"),
        count_rows_where(counts.has_value).alias("value_count"),
        F.count_if(counts.has_value).alias("distinct_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        (F.sum(number * frequency) / count_rows_where(counts.has_value)).alias("mean"),
        F.min(text).alias("min_text"),
        F.max(text).alias("max_text"),
        F.max(F.length(text)).alias("max_length"),
    )
    table_rules_df = rules_df.filter(F.col("table_name") == table_name.upper())
    rule_counts_df = table_rules_df.groupBy(
        F.upper("column_name").alias("column_name")
    ).agg(F.count("*").alias("rule_count"))
    return (
        describe_columns(df)
        .join(stats_df, "position", "left")
        .join(rule_counts_df, "column_name", "left")
        .select("column_name", *stats_df.columns, "rule_count")
        .fillna(0, ["null_count", "value_count", "distinct_count", "rule_count"])
    )


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each distinct non-null value of ``columns`` as a string, with its ``frequency``."""
    table = CheckedTable(df)
    counts = ValueCounts(table.frame, ([field] for field in table.fields(columns)))
    return counts.frame.filter(counts.has_value).select(
        *_name_and_value_columns(counts), "frequency"
    )


def most_common_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per mode of each column, including all ties.

    An empty or all-null column yields one row with a null value and zero counts.
    """
    # An all-null row does not affect value counts, but ensures every column appears even if the table is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    table = CheckedTable(df.unionByName(null_row_df, allowMissingColumns=True))
    counts = ValueCounts(table.frame, ([field] for field in table.fields(columns)))
    is_mode = counts.has_value & (F.col("frequency") == F.col("top_frequency"))
    modes_df = counts.with_summary().filter(is_mode | F.col("top_frequency").isNull())
    count_cols = [
        F.coalesce(name, F.lit(0)) for name in ("top_frequency", "mode_count")
    ]
    return modes_df.select(*_name_and_value_columns(counts), *count_cols).toDF(
        "column_name", "value", "frequency", "mode_count"
    )


def _name_and_value_columns(counts: ValueCounts) -> list[Column]:
    column_counts = [counts.of(subject) for subject in counts.subjects]
    return [
        F.lit([values.field.name for values in column_counts])[F.col("slot")].alias(
            "column_name"
        ),
        F.coalesce(
            *(
                F.when(values.present, values.field.as_text())
                for values in column_counts
            )
        ).alias("value"),
    ]
