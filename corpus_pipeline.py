"""Turn raw documents into token IDs: filter by quality, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes ``(spark, docs, folder)``, where the folder contains ``labels.parquet`` and
``benchmark.parquet``, and fits any models it needs on its own input. All stages but the last preserve the input
columns, regardless of their names, and leave nulls unchanged. Empty input produces empty output. Long texts are
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.bpe import encode_documents
from assayline.llm.decontamination import find_contamination
from assayline.llm.frames import limit_arrow_batch_size
from assayline.llm.near_duplicates import drop_near_duplicates
from assayline.llm.quality_classifier import fit_quality_classifier, learn_blocked_words
from assayline.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
    redact,
)
from assayline.llm.vocabulary import Vocabulary
from assayline.sources.scratch import store
from assayline.sources.tables import read_table, spread


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts the classifier rejects: low-quality, abusive, null or empty. Duplicate rows get the same result."""
    limit_arrow_batch_size(spark)
    docs = spread(docs)
    blocked_words = learn_blocked_words(docs, read_table(spark, folder, "labels"))
    return (
        fit_quality_classifier(docs)
        .classify(_pack_row_as_struct(docs), blocked_words=blocked_words)
        .filter("kept")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row per cluster of exact and near duplicates, choosing the smallest ID."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(spread(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents containing a benchmark item, keeping null and empty texts. Duplicate rows get the same result."""
    limit_arrow_batch_size(spark)
    checked_df = find_contamination(
        _pack_row_as_struct(spread(docs)), read_table(spark, folder, "benchmark")
    )
    return checked_df.filter(~F.col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    docs = spread(docs)
    scanned_df = find_secrets(
        _pack_row_as_struct(docs),
        fit_randomness_model(generate_training_samples(docs)),
        values_only=True,
    )
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE ``ids``, token count and decoded ``text``. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    tokenized_df = encode_documents(spread(docs), Vocabulary(), decode=True)
    return tokenized_df.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs


def _pack_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so input columns cannot collide with an operator's output."""
    return docs.select("text", F.struct("*").alias("row"))
