"""Queries that run the operators with default parameters on tables stored in one folder as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Where an operator returns full texts or token ids, its query returns their digests
instead, so that results can be compared across runs.
"""

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.bpe import decode_documents, encode_documents
from assayline.llm.decontamination import find_contamination
from assayline.llm.frames import limit_arrow_batch_size
from assayline.llm.lm_scoring import score_documents
from assayline.llm.near_duplicates import cluster_near_duplicates
from assayline.llm.quality_classifier import fit_quality_classifier, learn_blocked_words
from assayline.llm.quality_rules import fit_line_labeller, build_labelled_passages
from assayline.llm.repeats import remove_duplicate_substrings
from assayline.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from assayline.llm.token_counts import UnigramModel, count_tokens
from assayline.llm.vocabulary import Vocabulary
from assayline.llm.warc import write_archive
from assayline.sources.scratch import create_scratch_folder
from assayline.sources.tables import read_table, spread


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return removal statistics per document."""
    return remove_duplicate_substrings(_read_corpus(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a weakly supervised quality classifier and flag whether it is kept."""
    docs = _read_corpus(spark, folder)
    blocked_words = learn_blocked_words(docs, read_table(spark, folder, "labels"))
    classified_df = fit_quality_classifier(docs).classify(
        docs, blocked_words=blocked_words
    )
    return classified_df.select("doc_id", "kept", "quality_score", "abusive")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with BPE, and return digests of the token ids and the decoded text."""
    vocabulary = Vocabulary()
    return decode_documents(
        encode_documents(_read_corpus(spark, folder), vocabulary), vocabulary
    ).select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts per kind and a digest of the regex matches."""
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        _array_size(filter_by_kind("random")).alias("n_random"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and return the records read back from it."""
    limit_arrow_batch_size(spark)
    path = (create_scratch_folder(spark, "archive") / "pages").path
    records_df = write_archive(
        spread(read_table(spark, folder, "pages")), path, datetime.now(UTC)
    ).records()
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def content_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule metrics, its content share, and whether it is kept."""
    docs = _read_corpus(spark, folder)
    labeller = fit_line_labeller(
        build_labelled_passages(docs, read_table(spark, folder, "labels"))
    )
    boilerplate_count = _array_size(F.array_remove("is_content", True))
    return (
        labeller.apply(docs)
        .withColumn("n_boilerplate_lines", boilerplate_count)
        .drop("text", "is_content")
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the cluster's representative."""
    return cluster_near_duplicates(_read_corpus(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    return find_contamination(
        _read_corpus(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        _array_size(F.col("matches")).alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias(
            "best_similarity"
        ),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under a unigram model."""
    return count_tokens(
        _read_corpus(spark, folder), UnigramModel.from_ranks(Vocabulary())
    ).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under language models trained with 20% of the corpus held out."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(_read_corpus(spark, folder), is_held_out, Vocabulary())


def _read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spread(read_table(spark, folder, "documents").select("doc_id", "text"))


def _array_size(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list of token ids, encoded as little-endian 32-bit integers."""
    digests = [
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    ]
    return pa.array(digests, pa.string())
