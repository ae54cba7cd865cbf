"""The scheduled jobs as commands. Each exits with 1 if it found a failed or broken rule, or could not reconcile."""

import argparse
from collections.abc import Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.plans import alerting, setup
from assayline.plans.flattening import flatten_run
from assayline.plans.reconciliation import Reconciler, ReconcileReport
from assayline.plans.validation import lint_stored_rules, validate_table
from assayline.session import build_session
from assayline.sources.catalog import ExistingTable, TableLog, open_log
from assayline.sources.exports import read_connector, read_json_lines
from assayline.sources.tables import spread


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return 0 if options.command(build_session(), options) else 1


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate a table against its stored rules, and log the run."""
    report = validate_table(
        spark,
        options.database,
        options.schema,
        options.table,
        options.run_time,
        options.order_by,
        options.log_schema,
    )
    print(report.message)
    return report.passed


def _lint(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the stored rules of a schema that no validation would evaluate."""
    rules = lint_stored_rules(
        spark, options.database, options.schema, options.log_schema
    )
    is_sound = True
    for rule in (
        rules.dropna(subset=["problem"])
        .orderBy("table_name", "rule_id")
        .toLocalIterator()
    ):
        print(
            f"{rule.table_name} rule {rule.rule_id}, {rule.expectation} on {rule.column_name}: {rule.problem}"
        )
        is_sound = False
    return is_sound


def _flatten(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append the results of one run of a raw log to a clean log."""
    clean = open_log(
        spark, options.namespace, options.clean_table, schemas.CLEAN_RESULTS
    )
    print(
        f"{flatten_run(spark.table(options.raw_table), clean, options.run)} rows were appended to {clean.name}."
    )
    return True


def _init(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create the difference log and the mapping table, and load the mappings."""
    mappings = spark.read.csv(
        options.mappings,
        schemas.MAPPINGS,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    tables = setup.init_tables(spark, options.namespace, mappings, options.replace)
    print(f"{tables.differences.name} and {tables.mappings.name} are ready.")
    return True


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare collections with their copies, and log the differences."""
    return _print_reports(
        _build_reconciler(spark, options).run_all(options.calls, options.run_time)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Put a collection on the daily alert schedule."""
    alerting.watch(
        _open_evaluations_log(spark, options), options.collection, options.since
    )
    return True


def _alert(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write an alert for each collection that logged differences in a window."""
    log = setup.open_tables(spark, options.namespace).differences.read_since(
        options.start
    )
    outbox = _open_alerts_log(spark, options)
    raised = alerting.raise_alerts(
        log, outbox, options.start, options.end, options.recipient, options.collection
    )
    print(f"{raised.count()} alerts for this window are in {outbox.name}.")
    return True


def _daily(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reconcile, then alert on every watched collection."""
    reconciler = _build_reconciler(spark, options)
    evaluations = _open_evaluations_log(spark, options)
    outbox = _open_alerts_log(spark, options)
    day = alerting.run_day(
        options.day,
        reconciler,
        options.calls,
        evaluations,
        outbox,
        options.recipient,
        options.zone,
    )
    return _print_reports(day.reconciliations)


def _build_reconciler(spark: SparkSession, options: argparse.Namespace) -> Reconciler:
    def read_collection(name: str) -> DataFrame:
        if options.exports:
            return spread(read_json_lines(spark, f"{options.exports}/{name}"))
        settings = {
            key: value.replace("{collection}", name) for key, value in options.option
        }
        return read_connector(spark, options.format, **settings)

    tables = setup.open_tables(spark, options.namespace)
    return Reconciler(
        tables.mappings.read(), tables.differences, read_collection, spark.table
    )


def _open_evaluations_log(
    spark: SparkSession, options: argparse.Namespace
) -> TableLog | ExistingTable:
    return open_log(
        spark, options.namespace, "alert_evaluations", schemas.ALERT_EVALUATIONS
    )


def _open_alerts_log(
    spark: SparkSession, options: argparse.Namespace
) -> TableLog | ExistingTable:
    return open_log(spark, options.namespace, "alerts", schemas.ALERTS)


def _print_reports(reports: list[ReconcileReport]) -> bool:
    for report in reports:
        print(report.message)
    return not any(report.error for report in reports)


def _pair(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError("expected two parts joined by =")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assayline", description=__doc__)
    commands = parser.add_subparsers(required=True)
    moment = datetime.fromisoformat

    def add(command, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        for name in positionals:
            added.add_argument(name)
        return added

    validate = add(_validate, "database", "schema", "table")
    validate.add_argument(
        "--order-by", help="the column along which values must rise or fall"
    )

    lint = add(_lint, "database", "schema")

    flatten = add(_flatten, "raw_table", "namespace", "clean_table")
    flatten.add_argument("--run", choices=["latest", "first"], default="latest")

    init = add(_init, "namespace")
    init.add_argument(
        "mappings",
        help="a CSV file with the header collection_name,source_column,target_column",
    )
    init.add_argument("--replace", action="store_true", help="start both tables afresh")

    reconcile = add(_reconcile, "namespace")

    watch = add(_watch, "namespace", "collection")
    watch.add_argument("--since", type=moment, default=datetime.now(UTC))

    alert = add(_alert, "namespace")
    alert.add_argument("start", type=moment)
    alert.add_argument("end", type=moment)
    alert.add_argument("--collection", help="alert on this one only")

    daily = add(_daily, "namespace")
    daily.add_argument("day", type=date.fromisoformat)
    daily.add_argument(
        "--zone", type=ZoneInfo, default=UTC, help="the time zone of the schedule"
    )

    for command in (validate, lint):
        command.add_argument(
            "--log-schema",
            default="validation",
            help="the schema that holds the rules and the logs",
        )
    for command in (validate, reconcile):
        command.add_argument(
            "--run-time",
            type=moment,
            default=datetime.now(UTC),
            help="repeat it to resume a run",
        )
    for command in (reconcile, daily):
        command.add_argument("calls", type=_pair, nargs="+", metavar="COLLECTION=TABLE")
        origin = command.add_mutually_exclusive_group(required=True)
        origin.add_argument(
            "--exports", help="a folder with a subfolder of JSON lines per collection"
        )
        origin.add_argument(
            "--format", help="a Spark data source that holds the collections"
        )
        about = "a setting of that source, in which {collection} stands for the collection's name"
        command.add_argument(
            "--option",
            type=_pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help=about,
        )
    for command in (alert, daily):
        command.add_argument("--recipient", required=True)
    return parser
