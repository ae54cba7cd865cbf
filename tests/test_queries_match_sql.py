"""Check that every built-in query with reference SQL returns the same result as that SQL."""

import inspect
import pkgutil
import random
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayline import queries
from assayline.errors import EmptySourceError, ReconcileError
from tests.support import assert_rows, connect_duckdb

CONFIG_TABLES = {"column_mappings", "expectation_rules"}
NULLABLE_TABLES = {"redemptions", "app_users", "vouchers", "taxonomies"}
TABLES_WITHOUT_DUPLICATES = {"alert_evaluations"}
EMPTY_EXPORT_ERRORS = {
    "reconcile_collection": EmptySourceError,
    "reconcile_incremental": EmptySourceError,
    "daily_reconcile_and_alert": ReconcileError,
}


def queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name.endswith("_sql") and module_info.name != "shared_sql":
            statements = vars(import_module(f"{queries.__name__}.{module_info.name}"))
            module = import_module(
                f"{queries.__name__}.{module_info.name.removesuffix('_sql')}"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and name.upper() in statements
                ):
                    yield pytest.param(function, statements[name.upper()], id=name)


def rewrite_tables(source_dir: str, output_dir: Path, transform) -> str:
    for path in Path(source_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in CONFIG_TABLES else transform(path.stem, table),
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def rough_tables(small_tables, tmp_path_factory) -> str:
    """Copy the small tables, injecting duplicates (heavily skewed to one row) and random nulls where allowed."""
    rng = random.Random(7)

    def inject_duplicates_and_nulls(name: str, table: pa.Table) -> pa.Table:
        if name not in TABLES_WITHOUT_DUPLICATES:
            duplicate_indices = rng.choices(range(len(table)), k=len(table) // 10) + [
                0
            ] * (len(table) // 2)
            table = pa.concat_tables(
                [table, table.take(pa.array(duplicate_indices, pa.int64()))]
            )
        if name not in NULLABLE_TABLES:
            return table
        records = table.to_pylist()
        with_nulls = [
            {key: None if rng.random() < 0.03 else value for key, value in row.items()}
            for row in records
        ]
        return pa.Table.from_pylist(with_nulls, table.schema)

    return rewrite_tables(
        small_tables, tmp_path_factory.mktemp("rough"), inject_duplicates_and_nulls
    )


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory) -> str:
    return rewrite_tables(
        small_tables,
        tmp_path_factory.mktemp("empty"),
        lambda _, table: table.slice(0, 0),
    )


@pytest.fixture(scope="module", params=["rough_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(request, spark, folder):
    """Map each selected query to a future of its columns and rows.

    Queries run concurrently because each one is too small to saturate the cores.
    """

    def run_query(query):
        result_df = query(spark, folder)
        return result_df.columns, result_df.collect()

    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query) for query in dict.fromkeys(selected)
        }


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(folder, empty_tables, answers, query, sql):
    if folder == empty_tables and query.__name__ in EMPTY_EXPORT_ERRORS:
        with pytest.raises(
            EMPTY_EXPORT_ERRORS[query.__name__], match="holds no document"
        ):
            answers[query].result()
        return
    columns, rows = answers[query].result()
    expected = connect_duckdb(folder).execute(sql)
    assert columns == [column[0] for column in expected.description]
    assert_rows(rows, expected.fetchall())
