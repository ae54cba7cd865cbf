from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assayline import Log, init_tables, schemas
from assayline.session import get_checkpoint_dir
from assayline.sources.logs import KeyedLog, make_batch_name, make_unique_batch_name
from tests.support import assert_rows, table


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    log = Log(spark, str(tmp_path), "id long")
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("stop")
    )
    failing_df = spark.range(100, numPartitions=4).withColumn("id", fail_on_last_row)
    with pytest.raises(PySparkException):
        log.append("first", failing_df)
    assert log.read().isEmpty()
    assert [log.append("first", spark.range(size)) for size in (3, 5)] == [3, 3]


def test_read_returns_point_in_time_snapshot(spark, tmp_path):
    log = Log(spark, str(tmp_path), "id long")
    log.append("first", spark.range(1))
    snapshot_df = log.read()
    log.append("second", spark.range(2))
    assert_rows(
        snapshot_df.agg(F.count("*")).union(log.read().agg(F.count("*"))), [(1,), (3,)]
    )


def test_log_supports_special_characters_in_path(spark, tmp_path):
    log = Log(spark, str(tmp_path / "é, 100% odd"), "id long")
    assert log.batches() == []
    for name in ("b", "a,c"):
        log.append(name, spark.range(1))
    assert (log.batches(), log.read().count()) == (["a,c", "b"], 2)


def test_batch_names_do_not_collide_for_similar_labels():
    names = {
        make_batch_name(datetime(2024, 1, 1), label).lower()
        for label in ("a b", "a_b", "A_b", "a/b")
    }
    assert len(names) == 4
    assert not any("/" in name for name in names)


def test_keyed_log_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = "key string, n int"
    keyed_log = KeyedLog(spark, str(tmp_path), schema, ["key"])
    keyed_log.upsert(0, table(spark, schema, [("a", 1), ("b", 1), (None, 1)]))
    keyed_log.upsert(1, table(spark, schema, [("a", None), (None, 2)]))
    keyed_log.compact()
    keyed_log.upsert(1, table(spark, schema, [("a", 9)]))
    keyed_log.upsert(10, table(spark, schema, [("b", 3)]))
    assert_rows(keyed_log.read(), [("a", None), ("b", 3), (None, 2)])
    assert not any("/000000000000/" in path for path in keyed_log.read().inputFiles())


def test_keyed_log_compacts_automatically(spark, tmp_path):
    keyed_log = KeyedLog(spark, str(tmp_path), "key int, n int", ["key"])
    for version in range(18):
        keyed_log.upsert(
            version,
            table(spark, "key int, n int", [(version % 2, version)]).coalesce(1),
        )
    assert_rows(keyed_log.read(), [(0, 16), (1, 17)])
    assert len({path.rpartition("/")[0] for path in keyed_log.read().inputFiles()}) == 2


def test_read_since_skips_batches_from_earlier_runs(spark, tmp_path):
    log = Log(spark, str(tmp_path), "id long")
    names = [
        *(make_batch_name(datetime(2999, 1, day), "c") for day in (1, 2, 3)),
        make_unique_batch_name(),
        "0-imported",
    ]
    for index, name in enumerate(names):
        log.append(name, spark.range(index, index + 1))
    assert_rows(log.read_since(datetime(2999, 1, 2)), [(1,), (2,), (3,), (4,)])


def test_init_tables_replaces_only_on_request_and_preserves_data_files(
    spark, namespace
):
    mappings_df = table(
        spark, schemas.MAPPINGS, [("c", "a", "A"), ("c", "a", "A"), (None, None, None)]
    )
    original_tables = init_tables(spark, namespace, mappings_df)
    existing_df = table(
        spark, schemas.DIFFERENCES, [("k", "a", "b", "A", datetime(2024, 1, 1), "c")]
    )
    original_tables.differences.append("earlier", existing_df)

    def get_row_counts():
        return [
            spark.table(f"{namespace}.{name}").count()
            for name in ("differences", "mappings")
        ]

    init_tables(spark, namespace, mappings_df)
    assert get_row_counts() == [1, 3]
    init_tables(spark, namespace, mappings_df, replace=True)
    assert get_row_counts() == [0, 3]
    assert original_tables.differences.read().count() == 1


def test_init_tables_does_not_replace_non_log_table(spark, namespace):
    spark.range(2).write.saveAsTable(f"{namespace}.differences")
    with pytest.raises(ValueError, match="not a log table"):
        init_tables(spark, namespace, table(spark, schemas.MAPPINGS, []), replace=True)
    assert spark.table(f"{namespace}.differences").count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
