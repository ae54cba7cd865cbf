"""Validate a catalog table against its stored rules and log the run."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline import schemas
from assayline.checks.fields import CheckedTable
from assayline.errors import RuleError
from assayline.functions.dates import timestamp_literal
from assayline.functions.expressions import column_named, quote
from assayline.functions.json_text import json_number
from assayline.operators import run_records
from assayline.operators.evaluate import evaluate_measures
from assayline.operators.rules import Rule, lint, load_rules
from assayline.sources.catalog import ExistingTable, TableLog, open_log, qualified_name
from assayline.sources.tables import create_literal_df

logger = logging.getLogger(__name__)

_RAW_SUFFIX = "_validation_raw"
_CLEAN_SUFFIX = "_validation_clean"


@dataclass(frozen=True)
class ValidationReport:
    """The output table names and results of a validation run.

    ``rules`` contains each rule's ``outcome``, plus the ``reason`` if it was skipped.
    """

    raw_table: str
    clean_table: str
    skipped: dict[Rule, str]
    rules: DataFrame

    @property
    def passed(self) -> bool:
        return self.rules.filter(F.col("outcome") == "failed").isEmpty()

    @property
    def message(self) -> str:
        summary = f"The run is stored in {self.raw_table}, and its results in {self.clean_table}."
        return "\n".join(
            [
                summary,
                *(
                    f"Skipped rule {rule.rule_id}: {reason}"
                    for rule, reason in self.skipped.items()
                ),
            ]
        )


class RuleSuite:
    """A table's stored rules, bound to its columns. Invalid rules are recorded in ``skipped`` without failing the run.

    Duplicate rules are evaluated once and reported under each of their IDs.
    """

    def __init__(
        self,
        df: DataFrame,
        rules_df: DataFrame,
        table_name: str,
        order_by: str | None = None,
    ):
        self._table = CheckedTable(df, order_by)
        self.skipped: dict[Rule, str] = {}
        self._measures = {}
        for rule in load_rules(rules_df, table_name):
            try:
                self._measures[rule] = rule.check().bind(self._table)
            except RuleError as error:
                self.skipped[rule] = str(error)

    def evaluate(self, by: Sequence[str] = ()) -> DataFrame:
        """Return results for the whole table or per group, with each rule's ID (``check_id``), name and ``kwargs``."""
        measures = {rule.rule_id: measure for rule, measure in self._measures.items()}
        results_df = evaluate_measures(self._table, measures, by)
        rows = [
            (
                rule.rule_id,
                rule.copies,
                rule.expectation,
                rule.column_name,
                json.dumps(rule.check().kwargs()),
            )
            for rule in self._measures
        ]
        schema_ddl = "check_id int, _copies int, expectation string, column_name string, kwargs string"
        rule_metadata_df = create_literal_df(results_df.sparkSession, rows, schema_ddl)
        return _explode_duplicate_rules(
            results_df.join(F.broadcast(rule_metadata_df), "check_id"), "check_id"
        )


class TableValidation:
    """Validates ``database.schema.table`` against its rules and writes its raw and clean logs.

    The rules and logs are stored in ``database.log_schema`` as ``<schema>_expectations``,
    ``<schema>_<table>_validation_raw`` and ``<schema>_<table>_validation_clean``. ``logs`` overrides the two log table
    names, for example to reuse existing tables. ``order_by`` is the sort column for monotonicity checks.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        schema: str,
        table: str,
        order_by: str | None = None,
        log_schema: str = "validation",
        logs: tuple[str, str] | None = None,
    ):
        self.spark = spark
        self.table = table
        self.order_by = order_by
        self.target = qualified_name(database, schema, table)
        self.rule_table = _rule_table_name(database, schema, log_schema)
        namespace = qualified_name(database, log_schema)
        raw_table, clean_table = logs or (
            f"{schema}_{table}{_RAW_SUFFIX}",
            f"{schema}_{table}{_CLEAN_SUFFIX}",
        )
        self.raw = open_log(spark, namespace, raw_table, schemas.RAW_RUNS)
        self.clean = open_log(spark, namespace, clean_table, schemas.CLEAN_RESULTS)

    def run(self, run_time: datetime) -> ValidationReport:
        """Validate the table and log the results.

        Rerunning with the same ``run_time`` completes any missing writes without creating duplicates.
        """
        skipped_rules = self.record(run_time)
        record_df = self.raw.read(_get_raw_batch(self.raw, run_time)).withColumn(
            "table_name", F.lit(self.table.upper())
        )
        results_df = run_records.results(run_records.runs(record_df))
        self.clean.append(_get_clean_batch(self.clean, run_time), results_df)
        outcomes_df = _build_evaluated_rows(results_df).unionByName(
            _build_skipped_rows(self.spark, skipped_rules), allowMissingColumns=True
        )
        report = ValidationReport(
            self.raw.name, self.clean.name, skipped_rules, outcomes_df
        )
        logger.info("%s", report.message)
        return report

    def record(self, run_time: datetime) -> dict[Rule, str]:
        """Evaluate the rules, append the raw record and return the skipped rules. This is the first step of a run."""
        suite = RuleSuite(
            self.spark.table(self.target),
            self.spark.table(self.rule_table),
            self.table,
            self.order_by,
        )
        batch = _get_raw_batch(self.raw, run_time)
        if not self.raw.has(batch):
            self.raw.append(
                batch, run_records.build_run_record(suite.evaluate(), run_time)
            )
        return suite.skipped


def validate_table(
    spark: SparkSession,
    database: str,
    schema: str,
    table: str,
    run_time: datetime,
    order_by: str | None = None,
    log_schema: str = "validation",
    logs: tuple[str, str] | None = None,
) -> ValidationReport:
    """Validate ``database.schema.table`` and append the run to its raw and clean logs; see :class:`TableValidation`."""
    return TableValidation(
        spark, database, schema, table, order_by, log_schema, logs
    ).run(run_time)


def validate_groups(
    spark: SparkSession,
    database: str,
    schema: str,
    table: str,
    by: str,
    run_time: datetime,
    order_by: str | None = None,
    log_schema: str = "validation",
) -> ValidationReport:
    """Group rows on the ``by`` column, then validate and log each group separately, including the null group.

    The logs use the same names as in :func:`validate_table` with a ``_by_<column>`` suffix, and have the grouping
    column first. The report has one row per group and rule, with the group's row count in ``element_count``.
    """
    df = spark.table(qualified_name(database, schema, table))
    namespace = qualified_name(database, log_schema)
    group_schema = df.select(quote(by)).schema
    raw_log, clean_log = (
        open_log(
            spark,
            namespace,
            f"{schema}_{table}{suffix}_by_{by}",
            f"{group_schema.toNullable().toDDL()}, {schema_ddl}",
        )
        for suffix, schema_ddl in [
            (_RAW_SUFFIX, schemas.RAW_RUNS),
            (_CLEAN_SUFFIX, schemas.CLEAN_RESULTS),
        ]
    )
    suite = RuleSuite(
        df, spark.table(_rule_table_name(database, schema, log_schema)), table, order_by
    )
    batch = _get_raw_batch(raw_log, run_time)
    if not raw_log.has(batch):
        raw_log.append(
            batch,
            run_records.build_run_record(suite.evaluate([by]), run_time, [quote(by)]),
        )
    # Flattening preserves the table_name column, so use it to pass the group key through.
    records_df = raw_log.read(batch).withColumn(
        "table_name", column_named(by).cast("string")
    )
    results_df = run_records.results(run_records.runs(records_df))
    group_key = F.col("table_name").cast(group_schema[0].dataType).alias(by)
    clean_log.append(
        _get_clean_batch(clean_log, run_time),
        results_df.select(group_key, *run_records.CLEAN_COLUMNS),
    )

    group_counts_df = df.groupBy(quote(by)).agg(F.count("*").alias("element_count"))
    skipped_rules_col = (
        _build_skipped_rows(spark, suite.skipped)
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    skipped_df = group_counts_df.withColumn("_rules", skipped_rules_col).select(
        quote(by), "element_count", F.inline("_rules")
    )
    evaluated_df = _build_evaluated_rows(
        results_df, group_key, "result.result.element_count"
    )
    return ValidationReport(
        raw_log.name,
        clean_log.name,
        suite.skipped,
        evaluated_df.unionByName(skipped_df, True),
    )


def lint_stored_rules(
    spark: SparkSession, database: str, schema: str, log_schema: str = "validation"
) -> DataFrame:
    """Lint a schema's stored rules against its current tables, and return each rule with its ``problem``, if any."""
    catalog_tables = spark.catalog.listTables(qualified_name(database, schema))
    table_names = [table.name for table in catalog_tables if not table.isTemporary]
    columns_by_table = {
        name: spark.table(qualified_name(database, schema, name)).columns
        for name in table_names
    }
    return lint(
        spark.table(_rule_table_name(database, schema, log_schema)), columns_by_table
    )


def union_raw_logs(
    spark: SparkSession, database: str, log_schema: str = "validation"
) -> DataFrame:
    """Union the raw logs of all validated tables into the schema expected by the history reports.

    ``table_name`` is the upper-cased ``<schema>_<table>``.
    """
    combined_df = create_literal_df(spark, [], schemas.COMBINED_RAW_RUNS)
    for log in spark.catalog.listTables(
        qualified_name(database, log_schema), f"*{_RAW_SUFFIX}"
    ):
        table_name = F.lit(log.name.removesuffix(_RAW_SUFFIX).upper()).alias(
            "table_name"
        )
        combined_df = combined_df.unionByName(
            spark.table(qualified_name(database, log_schema, log.name)).select(
                table_name, "*"
            )
        )
    return combined_df


def _rule_table_name(database: str, schema: str, log_schema: str) -> str:
    return qualified_name(database, log_schema, f"{schema}_expectations")


def _get_raw_batch(log: TableLog | ExistingTable, run_time: datetime) -> str:
    return log.batch_of(
        run_records.parse_run_time(F.col("run_id")) == timestamp_literal(run_time),
        run_time,
    )


def _get_clean_batch(log: TableLog | ExistingTable, run_time: datetime) -> str:
    return log.batch_of(F.col("runtime") == timestamp_literal(run_time), run_time)


def _build_evaluated_rows(
    results_df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    return results_df.select(
        *passthrough_columns,
        "result.meta.rule_id",
        F.col("expectation_type").alias("expectation"),
        "result.meta.column_name",
        F.when(F.col("success_status"), "passed").otherwise("failed").alias("outcome"),
        "result.result.unexpected_count",
        F.nullif(F.col("observed_value"), F.lit("null")).alias("observed_value"),
        json_number(F.col("result.result.observed_value")).alias("observed_number"),
    )


def _build_skipped_rows(
    spark: SparkSession, skipped_rules: dict[Rule, str]
) -> DataFrame:
    rows = [
        (rule.rule_id, rule.copies, rule.expectation, rule.column_name, reason)
        for rule, reason in skipped_rules.items()
    ]
    schema_ddl = "rule_id int, _copies int, expectation string, column_name string, reason string"
    return _explode_duplicate_rules(
        create_literal_df(spark, rows, schema_ddl), "rule_id"
    ).withColumn("outcome", F.lit("skipped"))


def _explode_duplicate_rules(rules_df: DataFrame, id_column: str) -> DataFrame:
    ids = F.sequence(F.col(id_column), F.col(id_column) + F.col("_copies") - 1)
    return rules_df.withColumn(id_column, F.explode(ids)).drop("_copies")
