"""Table access and settings shared by the built-in queries."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from assayline import schemas
from assayline.checks import Check
from assayline.operators.compare import Comparison
from assayline.operators.evaluate import evaluate
from assayline.operators.mappings import ColumnMapping, load_mapping
from assayline.plans.reconciliation import Reconciler
from assayline.session import make_unique_path, run_concurrently
from assayline.sources.catalog import create_namespace
from assayline.sources.exports import select_collection_lines
from assayline.sources.folders import Folder
from assayline.sources.logs import Log
from assayline.sources.tables import read_table, spread, table_path

RUN_TIME = datetime(2024, 4, 1, 9)
RECIPIENT = "alerts@example.com"

# Collections replicated to a warehouse table of the same name.
COPIED_COLLECTIONS = ("vouchers", "taxonomies")

CHANNELS = ["web", "app", "store", "phone"]

# Row-level redemption checks, followed by the cross-row uniqueness check.
REDEMPTION_CHECKS = {
    "amount_in_range": Check("expect_column_values_to_be_between", "amount", 0, 1000),
    "channel_in_set": Check("expect_column_values_to_be_in_set", "channel", CHANNELS),
    "user_present": Check("expect_column_values_to_not_be_null", "user_id"),
}
UNIQUE_ID_CHECK = {
    "id_unique": Check("expect_column_values_to_be_unique", "redemption_id")
}

_FIXED_SCHEMAS = {
    "alert_evaluations": schemas.ALERT_EVALUATIONS,
    "collection_docs": schemas.EXPORT,
    "column_mappings": schemas.MAPPINGS,
    "difference_log": schemas.DIFFERENCES,
    "expectation_rules": schemas.RULES,
    "validation_raw": schemas.COMBINED_RAW_RUNS,
}


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, _FIXED_SCHEMAS.get(name))

    def raw_runs(self) -> DataFrame:
        return spread(self.table("validation_raw"))

    def lines(self, collection: str) -> DataFrame:
        return spread(
            select_collection_lines(self.table("collection_docs"), collection)
        )

    def mapping(self, collection: str) -> ColumnMapping:
        return load_mapping(
            self.table("column_mappings"), collection, self.table(collection).columns
        )

    def comparison(self, collection: str) -> Comparison:
        return Comparison.of(
            self.lines(collection), self.table(collection), self.mapping(collection)
        )

    def run_checks(
        self, suites: Mapping[str, Sequence[Check]], order_by: str | None = None
    ) -> DataFrame:
        """Evaluate each table's checks. Check IDs start at 1 and increase in input order across all tables."""
        check_ids = count(1)
        return union_all(
            evaluate(
                self.table(name),
                {next(check_ids): check for check in checks},
                order_by=order_by,
            )
            for name, checks in suites.items()
        )

    def for_each_collection(
        self, build_report: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Run ``build_report`` concurrently for each replicated collection and union the results."""
        return union_all(
            run_concurrently(
                self.spark, [partial(build_report, name) for name in COPIED_COLLECTIONS]
            )
        )

    def new_reconciler(self) -> Reconciler:
        """Create a reconciler with its own empty difference log."""
        log = self.new_log("differences", schemas.DIFFERENCES)
        return Reconciler(self.table("column_mappings"), log, self.lines, self.table)

    def new_log(self, prefix: str, schema: str) -> Log:
        return Log(self.spark, make_unique_path(self.spark, prefix), schema)

    def new_namespace(self) -> str:
        """Create an empty namespace in the current catalog and return its name."""
        name = f"quality_{uuid.uuid4().hex[:12]}"
        create_namespace(self.spark, name, make_unique_path(self.spark, "namespace"))
        return name

    def namespace_with_rules(self, tables: Sequence[str]) -> str:
        """Register the tables and their rules as external tables in a new namespace that can also hold their logs."""
        schema = self.new_namespace()
        for name, source_table in [
            (f"{schema}_expectations", "expectation_rules"),
            *zip(tables, tables, strict=True),
        ]:
            location = Folder(self.spark, table_path(self.folder, source_table)).uri()
            self.spark.catalog.createTable(f"{schema}.{name}", location, "parquet")
        return schema


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
