from datetime import datetime
from functools import partial
from unittest.mock import patch

import pytest

from assayline import Check, Log, RuleError, schemas
from assayline.streaming import appending, current
from tests.support import assert_rows, table
from tests.test_run_logs import record, result

MONDAY = datetime(2024, 1, 1, 9)
TUESDAY = datetime(2024, 1, 2, 9)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that runs a streaming job after each input batch.

    The first attempt fails after writing but before checkpointing, which forces Spark to replay every batch.
    """
    original_append = Log.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped before the checkpoint was written")

    def run_batches(schema: str, batches: list[list], job):
        input_log = Log(spark, str(tmp_path / "inbox"), schema)
        paths = str(tmp_path / "output"), str(tmp_path / "checkpoint")
        for batch_id, rows in enumerate(batches):
            input_log.append(str(batch_id), table(spark, schema, rows))
            with monkeypatch.context() as patcher, pytest.raises(
                Exception, match="stopped before"
            ):
                patcher.setattr(Log, "append", append_then_fail)
                job(input_log.stream(), *paths)
            output_log = job(input_log.stream(), *paths)
        return output_log.read()

    return run_batches


def test_late_rows_update_alert_without_duplicating_it(deliver):
    difference = ("k", "a", "b", "CODE", MONDAY, "vouchers")
    job = partial(current.update_alerts, recipient="team@example.com")
    (alert,) = deliver(
        schemas.DIFFERENCES, [[difference] * 2, [difference]], job
    ).collect()
    assert alert.difference_count == 3
    assert " 3 " in alert.body


def test_out_of_order_row_does_not_overwrite_newer_values(deliver):
    new = ("k", "new", "b", "CODE", TUESDAY, "s")
    old = ("k", "old", "z", "CODE", MONDAY, "s")
    register_df = deliver(
        schemas.DIFFERENCES, [[new], [old, new]], current.update_cell_register
    )
    assert_rows(register_df, [("s", "k", "CODE", MONDAY, TUESDAY, 2, "new", "b")])


def test_redelivered_run_is_flattened_once(spark, deliver):
    def run_job(stream_df, output_dir, checkpoint_dir):
        history = Log(spark, output_dir, schemas.RESULT_HISTORY)
        appending.flatten_run_stream(stream_df, history, checkpoint_dir)
        return history

    new = record("2024-02-01T00:00:00Z", [result(True)] * 2)
    old = record("2024-01-01T00:00:00Z", [result(False)])
    history_df = deliver(schemas.COMBINED_RAW_RUNS, [[new], [new, old]], run_job)
    assert_rows(
        history_df.select("result_index", "success_status"),
        [(0, True), (1, True), (0, False)],
    )


def test_differences_are_deduplicated_across_batches(spark, deliver):
    targets = {"c": table(spark, "object_id string, n int", [("k", 0)])}

    def run_job(stream_df, output_dir, checkpoint_dir):
        log = Log(spark, output_dir, schemas.DIFFERENCES)
        mappings_df = table(spark, schemas.MAPPINGS, [("c", "n", "N")])
        appending.reconcile_document_stream(
            stream_df, log, checkpoint_dir, targets, mappings_df, MONDAY
        )
        return log

    first = ("c", '{"_id":"k","n":1}')
    second = ("c", '{"_id":"k","n":"x","n":"true"}')
    log_df = deliver(
        schemas.EXPORT, [[first], [first, second, ("other", first[1])]], run_job
    )
    assert_rows(
        log_df,
        [("k", "1", "0", "N", MONDAY, "c"), ("k", "true", "0", "N", MONDAY, "c")],
    )


def test_target_is_prepared_once_across_micro_batches(spark, tmp_path):
    input_log = Log(spark, str(tmp_path / "inbox"), schemas.EXPORT)
    log = Log(spark, str(tmp_path / "log"), schemas.DIFFERENCES)
    for key in "ab":
        input_log.append(
            key,
            table(spark, schemas.EXPORT, [("c", f'{{"_id":"{key}","n":1}}')]).coalesce(
                1
            ),
        )
    targets = {"c": table(spark, "object_id string, n int", [("a", 0), ("b", 0)])}
    mappings_df = table(spark, schemas.MAPPINGS, [("c", "n", "N")])
    with patch.object(
        appending, "prepare_copy", wraps=appending.prepare_copy
    ) as prepare_spy:
        appending.reconcile_document_stream(
            input_log.stream(1),
            log,
            str(tmp_path / "checkpoint"),
            targets,
            mappings_df,
            MONDAY,
        )
    assert (prepare_spy.call_count, len(log.batches())) == (1, 2)


def test_output_table_rejects_mismatched_checkpoint(spark, tmp_path):
    input_log = Log(spark, str(tmp_path / "inbox"), schemas.DIFFERENCES)
    input_log.append(
        "0", table(spark, schemas.DIFFERENCES, [("k", "a", "b", "CODE", MONDAY, "s")])
    )
    current.update_cell_register(
        input_log.stream(), str(tmp_path / "register"), str(tmp_path / "first")
    )
    with pytest.raises(ValueError, match="not the checkpoint"):
        current.update_cell_register(
            input_log.stream(), str(tmp_path / "register"), str(tmp_path / "second")
        )


def test_streaming_rejects_checks_that_require_full_dataset(spark, tmp_path):
    stream_df = Log(
        spark, str(tmp_path / "inbox"), "id long, at timestamp_ntz"
    ).stream()
    checks = {"id": Check("expect_column_values_to_be_unique", "id")}
    with pytest.raises(RuleError):
        current.update_daily_results(stream_df, "unused", "unused", checks, "at")
