"""Integration tests for typed document sources and externally created log tables."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from assayline import Reconciler, schemas, validate_table
from assayline.cli import main
from assayline.operators.documents import extract_document_fields
from assayline.plans.setup import init_tables
from assayline.session import settings
from assayline.sources.catalog import open_log
from assayline.sources.exports import read_connector
from tests.support import assert_rows, lines, table

NOW = datetime(2024, 4, 1, 9)


def test_typed_source_matches_its_copy_and_prunes_unmapped_fields(
    spark, namespace, tmp_path, capsys
):
    schema = "_id int, at timestamp_ntz, paid decimal(6,2), owner struct<seen: timestamp, note: string>, other string"
    source_df = table(
        spark,
        schema,
        [(1, datetime(2024, 1, 2, 3, 4, 5), Decimal("1.50"), {"seen": NOW}, "x")],
    )
    source_df.write.parquet(str(tmp_path / "sales"))
    source_df.selectExpr(
        "_id AS object_id", "at", "paid", "owner.seen"
    ).write.saveAsTable(f"{namespace}.copy")
    fields = {"at": "AT", "paid": "PAID", "owner.seen": "SEEN"}
    init_tables(
        spark,
        namespace,
        table(spark, schemas.MAPPINGS, [("sales", *pair) for pair in fields.items()]),
    )

    source_args = ["--format", "parquet", "--option", f"path={tmp_path}/{{collection}}"]
    assert main(["reconcile", namespace, f"sales={namespace}.copy", *source_args]) == 0
    assert "agree" in capsys.readouterr().out
    extract_document_fields(
        read_connector(spark, "parquet", path=str(tmp_path / "sales")), list(fields)
    ).explain("formatted")
    read_schema = "struct<_id:int,at:timestamp_ntz,paid:decimal(6,2),owner:struct<seen:timestamp>>"
    assert f"ReadSchema: {read_schema}" in capsys.readouterr().out


def test_validation_appends_to_existing_tables_idempotently(spark, namespace):
    raw_table, clean_table = (
        f"{namespace}.{namespace}_numbers_validation_{suffix}"
        for suffix in ("raw", "clean")
    )
    spark.sql(
        f"CREATE TABLE {raw_table} (RunId variant, RunStatus boolean, RunValidation variant) USING parquet"
    )
    spark.sql(
        f"CREATE TABLE {clean_table} (remark string, {schemas.CLEAN_RESULTS}) USING orc"
    )
    spark.sql(
        f"INSERT INTO {clean_table} VALUES ('old', 'e', timestamp_ntz'2020-01-01', '{{}}', 'null', true)"
    )
    spark.range(3).write.saveAsTable(f"{namespace}.numbers")
    rule = (
        "NUMBERS",
        "NONE",
        "expect_table_row_count_to_equal",
        '{"expectedValues": {"value": 3}}',
    )
    table(spark, schemas.RULES, [rule] * 2).write.saveAsTable(
        f"{namespace}.{namespace}_expectations"
    )

    for run_time in (NOW, NOW, NOW.replace(day=2)):
        assert validate_table(
            spark, "spark_catalog", namespace, "numbers", run_time, log_schema=namespace
        ).passed
    assert spark.table(raw_table).filter("RunStatus").count() == 2
    assert_rows(
        spark.table(clean_table).select("remark", "observed_value"),
        [("old", "null")] + [(None, "3")] * 4,
    )


def test_reconciliation_completes_partial_write_to_existing_table(spark, namespace):
    schema = "id string, theirs string, ours string, name string, seen timestamp, source string"
    spark.sql(
        f"CREATE TABLE {namespace}.log ({schema}) USING parquet PARTITIONED BY (source)"
    )
    existing_row = ("a", "1", "0", "N", NOW.replace(tzinfo=UTC), "c")
    table(spark, schema, [existing_row]).write.insertInto(f"{namespace}.log")
    reconciler = Reconciler(
        table(spark, schemas.MAPPINGS, [("c", "n", "N")]),
        open_log(spark, namespace, "log", schemas.DIFFERENCES),
        lambda _: lines(spark, ['{"_id":"a","n":1}', '{"_id":"b","n":2}', "{"]),
        lambda _: table(spark, "object_id string, n int", [("a", 0), ("b", 0)]),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        reports = [reconciler.run("c", "copy", NOW) for _ in range(2)]
    assert [
        (report.difference_count, report.unreadable_lines) for report in reports
    ] == [(2, 1)] * 2
    assert_rows(
        reconciler.log.read(),
        [("a", "1", "0", "N", NOW, "c"), ("b", "2", "0", "N", NOW, "c")],
    )


def test_open_log_rejects_table_with_missing_columns(spark, namespace):
    spark.range(1).write.saveAsTable(f"{namespace}.other")
    with pytest.raises(ValueError, match="lacks the columns"):
        open_log(spark, namespace, "other", schemas.DIFFERENCES)
