"""Tests for secret detection and redaction. All credentials in this file are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from assayline.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
    redact,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import table

FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ſecret",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "\U0001f39f",
    "\ufeff",
    "AKIA",
    "x.y",
]
FRAGMENTS += ["token=", "0123456789abcdef", "0123456789abcdef", "ABCDEF123456"]


@pytest.fixture(scope="module")
def model(corpus):
    return fit_randomness_model(
        generate_training_samples(corpus.filter("doc_id % 2 = 0"), sample_size=200)
    )


def redact_spans(text: str | None, spans: list) -> str | None:
    secret_offsets = {offset for _, start, end in spans for offset in range(start, end)}
    parts = (
        (
            c
            if i not in secret_offsets
            else "" if i - 1 in secret_offsets else "[REDACTED]"
        )
        for i, c in enumerate(text or "")
    )
    return text and "".join(parts)


@pytest.mark.parametrize("values_only", [False, True])
def test_pattern_matching_and_redaction_use_code_point_offsets(
    spark, model, values_only
):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(10, 300)),
    ]
    rows += [(300 + n, "é token=abcdefgh " * n) for n in (127, 128, 129, 20_000)]
    scanned_df = find_secrets(
        documents(spark, rows, ["secrets", "result"]), model, values_only=values_only
    )
    result_rows = scanned_df.withColumn(
        "safe", redact(F.col("text"), F.col("secrets"))
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        pattern_matches = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_matches == brute_force.find_base_secrets(row.text, values_only)
        assert row.safe == redact_spans(row.text, row.secrets)
    assert {span.kind for row in result_rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }


def test_randomness_model_detects_keys_missed_by_patterns(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(50)
    ]
    result_rows = find_secrets(
        documents(spark, enumerate(f"use {key} here" for key in keys)), model
    ).collect()
    assert sum(
        ("random", 4, 32) in map(tuple, row.secrets) for row in result_rows
    ) >= 0.95 * len(keys)


def test_false_positive_rate_is_low_on_held_out_prose_and_identifiers(corpus, model):
    held_out_df = corpus.filter("doc_id % 2 = 1")
    assert (
        find_secrets(held_out_df, model)
        .filter("array_contains(secrets.kind, 'random')")
        .isEmpty()
    )
    identifiers_df = generate_training_samples(held_out_df, sample_size=50).filter(
        "NOT is_secret AND length(sample) >= 20"
    )
    false_positive_rate_df = find_secrets(
        identifiers_df.select(F.col("sample").alias("text")), model
    ).agg(F.avg(F.size("secrets")))
    assert false_positive_rate_df.first()[0] < 0.01


def test_scan_plan_has_no_python_udfs_or_shuffles(corpus, model, capsys):
    find_secrets(corpus, model).explain()
    assert not {"ArrowEvalPython", "BatchEvalPython", "MapInArrow", "Exchange"} & set(
        capsys.readouterr().out.split()
    )


def test_handles_empty_and_null_training_data(spark):
    unusable_samples_df = table(
        spark,
        "sample string, is_secret boolean",
        [(None, True), ("abc", None), ("", False), ("é", True)],
    )
    assert set(fit_randomness_model(unusable_samples_df).log_ratios) == {0.0}
    empty_df = documents(spark, [])
    assert find_secrets(
        empty_df,
        fit_randomness_model(generate_training_samples(empty_df, keys_per_encoding=10)),
    ).isEmpty()
