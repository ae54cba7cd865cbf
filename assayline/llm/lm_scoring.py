"""Document likelihood scoring with two language models trained on the corpus.

The baseline is a word unigram model whose counts are stored in a table. A bounded number of the most frequent words
is broadcast and the rest are joined, which avoids hot join keys. The main model is a causal self-attention network
over subword ids. After a warm-up on a bounded sample, each task trains a replica on all the training texts in its
partition, and Spark averages the parameters (Zinkevich et al., 2010).
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import sum_or_zero
from assayline.llm.arrays import TextBlock, Words, batch_by_size, offsets
from assayline.llm.attention import AttentionModel, WindowConfig
from assayline.llm.frames import (
    BATCH_BYTES,
    with_text_annotations,
    doc_id,
    bottom_k_by_hash,
    map_batches,
    iter_rows,
    text_bytes,
)
from assayline.llm.optimizer import Adam
from assayline.llm.vocabulary import Vocabulary
from assayline.sources.scratch import store

# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
_EOS_TOKEN = b""
_TOKENS_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "n_tokens long, common_known long, common_gain double, rare_words array<binary>, ids binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Warm-up samples one ``warm_up_tokens`` passage from each of up to ``warm_up_texts`` texts."""

    warm_up_texts: int = 4000
    warm_up_tokens: int = 256
    warm_up_rate: float = 0.02
    epochs: int = 1
    rate: float = 0.003


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    window_config: WindowConfig = WindowConfig(),
    training: TrainingConfig = TrainingConfig(),
    common_words: int = 1 << 18,
) -> DataFrame:
    """Train on all rows where ``held_out`` is false or null, then score every row.

    Texts are lower-cased (ASCII only), split on ASCII whitespace and terminated with an EOS token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` from the unigram model with add-0.5 smoothing, and ``score`` from the attention
    model, which predicts ``n_subwords`` ids. Only ``score`` depends on the partitioning, and only slightly.

    Null and empty texts contain just the EOS token, and long texts are not truncated. Ids do not affect scoring and
    may be null; duplicate rows are counted each time. With no training rows, ``base_score`` is 0 and the attention
    model is uniform. Other columns are ignored, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    partial_counts = map_batches(
        texts.select("held_out", text_bytes()),
        _count_words,
        "word binary, learned long, uses long",
    )
    word_counts = store(
        partial_counts.groupBy("word").agg(
            F.sum("learned").alias("learned"), F.sum("uses").alias("uses")
        )
    )
    train_counts = word_counts.filter(F.col("learned") > 0).drop("uses")
    train_tokens, distinct_words = train_counts.agg(
        sum_or_zero("learned"), F.count("*")
    ).first()

    subwords = sc.broadcast(vocabulary)
    common = sc.broadcast(_get_top_words(word_counts, common_words, subwords))
    encoded = with_text_annotations(
        texts, partial(_encode_texts, subwords, common), _ENCODED_SCHEMA, BATCH_BYTES
    )
    encoded = store(
        encoded.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    train_texts = encoded.filter(~F.col("held_out")).select("ids")
    model = _train(
        train_texts,
        _count_subwords(train_texts, len(vocabulary)),
        window_config,
        training,
    )
    passthrough = encoded.drop("ids", "rare_words")
    scored = map_batches(
        encoded.select(*passthrough.columns, "ids"),
        partial(_score_batches, sc.broadcast(model)),
        f"{passthrough.schema.toDDL()}, score double, n_subwords long",
    )

    rare_stats = (
        encoded.select("row", F.explode("rare_words").alias("word"))
        .join(train_counts, "word")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(2 * F.col("learned") + 1)).alias("rare_gain"),
    )
    # A word's log probability is the out-of-vocabulary (OOV) log probability plus a gain based only on its count.
    oov_log_prob = math.log10(0.5 / (train_tokens + 0.5 * (distinct_words + 1)))
    return (
        scored.join(rare_stats, "row", "left").fillna(0, ["rare_known", "rare_gain"])
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common_known") + F.col("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("n_tokens") * oov_log_prob + F.col("common_gain") + F.col("rare_gain")
        ).alias("base_score"),
        "score",
        "n_subwords",
    )


def _tokenize(texts: list[bytes]) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the tokens (including EOS), the distinct tokens, and each token's index into the distinct tokens."""
    block = TextBlock([text.lower() for text in texts])
    words, ends = block.words(), block.bounds[1:] - 1
    tokens = block.spans(
        np.insert(words.starts, words.bounds[1:], ends),
        np.insert(words.ends, words.bounds[1:], ends),
    )
    return tokens, *tokens.distinct()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for rows in batch_by_size(
        iter_rows(batches), 2 * BATCH_BYTES, lambda row: len(row[1])
    ):
        held_out, texts = zip(*rows, strict=True)
        tokens, distinct_tokens, codes = _tokenize(texts)
        train_codes = codes[~np.repeat(held_out, tokens.counts)]
        yield [
            distinct_tokens,
            np.bincount(train_codes, minlength=len(distinct_tokens)),
            np.bincount(codes),
        ]


def _get_top_words(
    word_counts: DataFrame, max_words: int, subwords: Broadcast
) -> pa.Table:
    """Return up to ``max_words`` most frequent words with training counts and subword ids, using a histogram cutoff."""
    frequency_bin = F.floor(F.log2("uses") * 8)
    min_bin = math.inf
    total_words = 0
    for bin_id, bin_size in sorted(
        word_counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        total_words += bin_size
        min_bin = bin_id if total_words <= max_words else min_bin

    def add_subword_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*batch.columns, _encode_subwords(subwords.value, batch["word"])]
            for batch in batches
        )

    top_words = word_counts.filter(frequency_bin >= min_bin).select("word", "learned")
    return (
        map_batches(top_words, add_subword_ids, "word binary, learned long, ids binary")
        .toArrow()
        .combine_chunks()
    )


def _encode_subwords(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's subword ids serialized as bytes. The EOS token encodes to empty bytes."""
    ids, bounds = vocabulary.encode_words(words.to_pylist())
    ids = ids.astype(np.min_scalar_type(len(vocabulary)))
    buffers = [
        None,
        pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pc.if_else(
        pc.equal(words, _EOS_TOKEN),
        b"",
        pa.Array.from_buffers(pa.binary(), len(words), buffers),
    )


def _encode_texts(subwords: Broadcast, common: Broadcast, texts: list[bytes]) -> list:
    """Return each text's token count, baseline statistics for common words, rare words and subword ids."""
    tokens, distinct_tokens, codes = _tokenize(texts)
    entries = common.value.drop_columns("word").take(
        pc.index_in(distinct_tokens, common.value["word"])
    )
    train_counts = entries["learned"].fill_null(-1).to_numpy()
    gains = np.log10(2 * np.maximum(train_counts, 0) + 1)
    is_rare = (train_counts < 0)[codes]
    rare_words = pa.ListArray.from_arrays(
        offsets(tokens.per_text(is_rare)), distinct_tokens.take(codes[is_rare])
    )

    rare_word_ids = _encode_subwords(
        subwords.value, distinct_tokens.filter(train_counts < 0)
    )
    ids_per_word = pc.replace_with_mask(
        entries["ids"].combine_chunks(), train_counts < 0, rare_word_ids
    )
    ids_per_text = pc.binary_join(
        pa.ListArray.from_arrays(tokens.bounds, ids_per_word.take(codes)), b""
    )
    return [
        tokens.counts,
        tokens.per_text((train_counts > 0)[codes]),
        tokens.per_text(gains[codes]),
        rare_words,
        ids_per_text,
    ]


def _count_subwords(texts: DataFrame, eos_id: int) -> np.ndarray:
    """Count the occurrences of each subword id in the encoded texts. The last element is the EOS count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(eos_id + 1, np.int64)
        for batch in batches:
            ids = np.frombuffer(
                b"".join(batch["ids"].to_pylist()), np.min_scalar_type(eos_id)
            )
            totals += np.bincount(ids, minlength=eos_id + 1)
            totals[eos_id] += len(batch)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    count_table = (
        map_batches(texts, count_partition, "id long, uses long")
        .groupBy("id")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros(eos_id + 1, np.int64)
    counts[count_table[0].to_numpy()] = count_table[1].to_numpy()
    return counts


def _train(
    texts: DataFrame,
    counts: np.ndarray,
    window_config: WindowConfig,
    training: TrainingConfig,
) -> AttentionModel:
    id_dtype = np.min_scalar_type(len(counts) - 1)
    text_hash = F.xxhash64("ids")
    passage_bytes = training.warm_up_tokens * id_dtype.itemsize
    start = (
        F.pmod(text_hash, F.floor(F.length("ids") / passage_bytes) + 1) * passage_bytes
    )
    passages = texts.select(
        text_hash.alias("draw"),
        F.substring("ids", start.cast("int") + 1, passage_bytes).alias("ids"),
    )
    sampled_rows = bottom_k_by_hash(passages, "draw", training.warm_up_texts).collect()
    sample = [np.frombuffer(row.ids, id_dtype) for row in sampled_rows]
    model = AttentionModel(counts, window_config, sample)
    if sample:
        model.train(
            sample,
            Adam(model.parameters, training.warm_up_rate),
            np.random.default_rng(0),
        )

    for epoch in range(training.epochs if sample else 0):
        train_replica = partial(
            _train_partition,
            texts.sparkSession.sparkContext.broadcast(model),
            training.rate,
            epoch,
        )
        replica_params = map_batches(
            texts, train_replica, "place long, weighted double, tokens long"
        )
        mean_params = (
            replica_params.groupBy("place")
            .agg(F.sum("weighted") / F.sum("tokens"))
            .toArrow()
        )
        model.parameters[mean_params[0].to_numpy()] = mean_params[1].to_numpy()
    return model


def _train_partition(
    shipped: Broadcast, rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Train a copy of the broadcast model for one pass over a partition and yield its token-weighted parameters."""
    model, n_tokens = copy.deepcopy(shipped.value), 0
    optimizer = Adam(model.parameters, rate)
    rng = np.random.default_rng(seed)
    for block in batch_by_size(
        (ids for (ids,) in iter_rows(batches)), _TOKENS_PER_BATCH, _padded_size
    ):
        texts = _deserialize_ids(model, block)
        model.train(texts, optimizer, rng)
        n_tokens += sum(len(ids) + 1 for ids in texts)
    if n_tokens:
        n_params = len(model.parameters)
        yield [
            np.arange(n_params),
            model.parameters.astype(np.float64) * n_tokens,
            np.full(n_params, n_tokens),
        ]


def _score_batches(
    shipped: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    model = shipped.value
    for batch in batches:
        texts = _deserialize_ids(model, batch["ids"].to_pylist())
        scores = [
            model.log_probabilities(block)
            for block in batch_by_size(texts, _TOKENS_PER_BATCH, _padded_size)
        ]
        yield [
            *batch.columns[:-1],
            np.concatenate(scores) / math.log(10),
            [len(ids) + 1 for ids in texts],
        ]


def _deserialize_ids(
    model: AttentionModel, serialized_ids: list[bytes]
) -> list[np.ndarray]:
    return [np.frombuffer(ids, np.min_scalar_type(model.end)) for ids in serialized_ids]


def _padded_size(ids: bytes | np.ndarray) -> int:
    """Estimate a text's size with padding, since even the shortest text occupies a full window."""
    return len(ids) + 64
