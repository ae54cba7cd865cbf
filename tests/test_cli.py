from assayline import schemas
from assayline.cli import main
from tests.support import assert_rows, table


def test_end_to_end_from_init_to_alert(spark, namespace, tmp_path, capsys):
    (tmp_path / "mappings.csv").write_text(
        "collection_name,source_column,target_column\nvouchers,qty,QUANTITY\n"
    )
    (tmp_path / "exports" / "vouchers").mkdir(parents=True)
    (tmp_path / "exports" / "vouchers" / "part.jsonl").write_text(
        '{"_id":"k","qty":1}\n'
    )
    table(spark, "object_id string, quantity int", [("k", 2)]).write.saveAsTable(
        f"{namespace}.copy"
    )
    exports = ["--exports", str(tmp_path / "exports")]
    recipient = ["--recipient", "team@example.com"]

    assert main(["init", namespace, str(tmp_path / "mappings.csv")]) == 0
    assert main(["watch", namespace, "vouchers", "--since", "2024-03-31"]) == 0
    assert (
        main(
            [
                "daily",
                namespace,
                "2024-04-01",
                f"vouchers={namespace}.copy",
                *exports,
                *recipient,
            ]
        )
        == 0
    )
    assert_rows(
        spark.table(f"{namespace}.alerts").select("source", "difference_count"),
        [("vouchers", 1)],
    )

    assert main(["alert", namespace, "2024-05-01", "2024-05-02", *recipient]) == 0
    assert main(["reconcile", namespace, f"drafts={namespace}.copy", *exports]) == 1
    assert "no column mappings" in capsys.readouterr().out


def test_validate_exit_code_reflects_result(spark, namespace):
    rules = [
        (name, "N", "expect_column_values_to_not_be_null", "{}")
        for name in ("GOOD", "BAD")
    ]
    table(spark, schemas.RULES, rules).write.saveAsTable(
        f"{namespace}.{namespace}_expectations"
    )
    for name, value, exit_code in [("good", 1, 0), ("bad", None, 1)]:
        table(spark, "n int", [(value,)]).write.saveAsTable(f"{namespace}.{name}")
        assert (
            main(
                [
                    "validate",
                    "spark_catalog",
                    namespace,
                    name,
                    "--log-schema",
                    namespace,
                ]
            )
            == exit_code
        )
    assert (
        main(
            [
                "flatten",
                f"{namespace}.{namespace}_bad_validation_raw",
                namespace,
                "again",
            ]
        )
        == 0
    )
    clean_df = spark.table(f"{namespace}.{namespace}_bad_validation_clean")
    assert_rows(spark.table(f"{namespace}.again"), clean_df.collect())


def test_lint_reports_inapplicable_rules(spark, namespace, capsys):
    rules = [
        (name, "ID", "expect_column_values_to_be_unique", "{}")
        for name in ("USERS", "users")
    ]
    table(spark, schemas.RULES, rules).write.saveAsTable(
        f"{namespace}.{namespace}_expectations"
    )
    spark.range(1).write.saveAsTable(f"{namespace}.users")
    assert main(["lint", "spark_catalog", namespace, "--log-schema", namespace]) == 1
    assert (
        capsys.readouterr().out
        == "users rule 1, expect_column_values_to_be_unique on ID: unknown_table\n"
    )
