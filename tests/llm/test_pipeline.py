import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from assayline.llm import queries
from assayline.sources.scratch import store
from assayline.sources.tables import read_table, table_path
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import assert_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "row",
    "kept",
    "secrets",
    "matches",
    "contaminated",
    "key",
    "ids",
    "result",
    "quality_score",
]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    # Synthetic test data: junk text, a benchmark item and a password.
    clean_texts = {n: generate_text(n, 120) for n in range(60)}
    benchmark_item = generate_text("item", 30)
    dirty_texts = {
        **{100 + n: generate_text(-n, 80).replace(" ", "### ") for n in range(1, 9)},
        110: clean_texts[0],
        111: clean_texts[1].replace("the", "a", 1),
        112: f"{generate_text('host', 60)} {benchmark_item}",
        113: f"{generate_text('login', 90)} password = hunter2hunter2 {generate_text('rest', 30)}",
    }
    rows = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    tables = {
        "documents": table(spark, DOCUMENTS_SCHEMA, rows),
        "benchmark": table(spark, "item_id long, text string", [(1, benchmark_item)]),
        "labels": table(spark, "doc_id long, quality int, toxic int", []),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))

    expected_texts = clean_texts | {
        113: dirty_texts[113].replace("hunter2hunter2", "[REDACTED]")
    }
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "text", "ids"
    )
    assert_rows(
        result_df,
        [
            (doc_id, text, tokenizer.encode(text).ids)
            for doc_id, text in expected_texts.items()
        ],
    )


def test_redaction_updates_n_chars_only_for_modified_rows(spark, small_tables):
    # Synthetic test data: an access token.
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "token: abcdefgh12345 é", None, None, 22), (2, "plain", None, None, None)],
    )
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, small_tables)
    assert_rows(
        redacted_df.select("text", "n_chars"),
        [("token: [REDACTED] é", 19), ("plain", None)],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, small_tables, name, stage):
    rows = [*EDGE_CASE_ROWS, (9, edited(generate_text("repeated row", 60), 1, 1))]
    docs = documents(spark, rows, CONFLICTING_COLUMNS)
    result_df = store(stage(spark, docs, small_tables))
    doc_ids = [row.doc_id for row in result_df.select("doc_id").collect()]
    if name == "quality_classifier":
        assert {5, 6, -7, None} <= set(doc_ids) - {1, 2, 3} == set(doc_ids)
    else:
        assert len(doc_ids) == (8 if name == "near_duplicates" else len(rows))
    if name != "bpe_encoding":
        assert result_df.dtypes == docs.dtypes
        assert result_df.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), small_tables).isEmpty()


def test_query_digests_match_reference_results(spark, small_tables, tokenizer):
    docs = [
        tuple(row)
        for row in read_table(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    repeats = brute_force.repeats(docs, 100).items()
    assert_rows(
        queries.repeated_passages(spark, small_tables),
        [
            (
                doc_id,
                sizes[doc_id],
                sizes[doc_id] - len(retained),
                len(spans),
                sha256(retained),
            )
            for doc_id, (spans, retained) in repeats
        ],
    )

    encoded = [
        (doc_id, text, np.array(tokenizer.encode(text).ids, "<u4"))
        for doc_id, text in docs
    ]
    assert_rows(
        queries.bpe_round_trip(spark, small_tables).drop("shared_bytes"),
        [
            (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
            for doc_id, text, ids in encoded
        ],
    )

    serialized_spans = {
        doc_id: ",".join(
            ":".join(map(str, span)) for span in brute_force.find_base_secrets(text)
        )
        for doc_id, text in docs
    }
    assert_rows(
        queries.secret_spans(spark, small_tables).select(
            "doc_id", "n_assign", "base_sha256"
        ),
        [
            (doc_id, len(re.findall("assign", spans)), sha256(spans.encode()))
            for doc_id, spans in serialized_spans.items()
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.bpe_round_trip,
        queries.duplicate_classes,
        queries.language_model_scores,
    ],
)
def test_results_are_recomputed_after_shuffle_output_loss(
    spark, small_tables, as_if_large, query
):
    result_df = query(spark, small_tables)
    original_rows = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert original_rows
    assert_rows(result_df, original_rows)
