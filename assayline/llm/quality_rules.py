"""Document quality filtering with fixed rules and boilerplate detection.

Two fixed rules reject very short and very repetitive texts. A conditional random field (CRF) labels each line as
content or boilerplate from its features and its neighbours' labels, and the rest are filtered by their content share.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.expressions import let
from assayline.llm.arrays import TextBlock, byte_class, offsets, segment_sums
from assayline.llm.crf import BinaryChainCRF, fit_crf
from assayline.llm.frames import with_text_annotations, sample_labelled_texts
from assayline.llm.surface import SYMBOL, compute_surface_measures, extract_terms

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_NON_SPACE_CHAR_START = byte_class(
    lambda byte: not byte.isspace() and byte[0] & 0xC0 != 0x80
)
_SHARE_STEPS = np.array([0.02, 0.1, 0.3, 0.7])
_WORD_STEPS = np.array([1, 3, 8, 20])
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, is_content array<boolean>"
)


@dataclass(frozen=True)
class LineLabeller:
    chain: BinaryChainCRF

    def apply(self, docs: DataFrame, min_content_share: float = 0.5) -> DataFrame:
        """Add or replace the following columns, splitting words on ASCII whitespace and lines on line feeds:

        - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
          (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in the text's repeated 8-grams);
        - ``base_failed``: fewer than 20 words, or more than 30 percent repeated words;
        - ``is_content`` (one label per non-blank line) and ``content_share`` (the fraction of words in content lines);
        - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

        Null and empty texts have zero counts and are not kept; long texts are not truncated. Label ties resolve to
        content. Nulls in other columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
        """

        def annotate_batch(texts: list[bytes]) -> list:
            block = TextBlock(texts)
            lines = _LineFeatures(texts)
            words = block.words()
            repeat_counts = words.per_text(words.in_repeated_windows(REPEAT_WINDOW))
            base_failed = (words.counts < MIN_WORDS) | (
                100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
            )
            labels = self.chain.viterbi(lines.features, np.diff(lines.bounds))
            content_share = segment_sums(
                lines.words * labels, lines.bounds
            ) / np.maximum(words.counts, 1)
            return [
                words.counts,
                block.count(_NON_SPACE_CHAR_START),
                block.count(SYMBOL),
                segment_sums(lines.seen_before, lines.bounds),
                repeat_counts,
                base_failed,
                ~base_failed & (content_share >= min_content_share),
                content_share,
                pa.ListArray.from_arrays(lines.bounds, labels),
            ]

        return with_text_annotations(docs, annotate_batch, _RESULT_SCHEMA)


def fit_line_labeller(examples: DataFrame, max_examples: int = 5000) -> LineLabeller:
    """Fit the CRF on up to ``max_examples`` short passages (``text``, and one ``is_content`` label per non-blank line).

    Passages with null labels or the wrong number of labels are skipped. If none remain, the model labels every line
    as content.
    """

    def extract_features(texts: list[bytes]) -> list:
        lines = _LineFeatures(texts)
        return [
            [
                matrix.tobytes()
                for matrix in np.split(lines.features, lines.bounds[1:-1])
            ]
        ]

    sample_df = (
        examples.select("text", "is_content")
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    feature_rows = (
        with_text_annotations(sample_df, extract_features, "features binary")
        .select("features", "is_content")
        .collect()
    )
    n_features = _LineFeatures([b"word"]).features.shape[1]
    valid_rows = sorted(
        row
        for row in feature_rows
        if row[1] and None not in row[1] and len(row[0]) == n_features * len(row[1])
    )
    features = np.frombuffer(
        b"".join(row.features for row in valid_rows), bool
    ).reshape(-1, n_features)
    labels = np.fromiter(
        chain.from_iterable(row.is_content for row in valid_rows), np.int64
    )
    sequence_lengths = np.array([len(row.is_content) for row in valid_rows], np.int64)
    return LineLabeller(fit_crf(features.astype(np.float64), labels, sequence_lengths))


def build_labelled_passages(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000, run_lines: int = 8
) -> DataFrame:
    """Build line-level training data for :func:`fit_line_labeller` from document labels (``doc_id``, ``quality``).

    Takes an excerpt of up to ``run_lines`` lines from each of up to ``sample_size`` labelled documents. Lines inherit
    their document's label. Up to three excerpts are concatenated into each passage so that the model also sees
    transitions between content and boilerplate.
    """
    text_hash = F.xxhash64("text")

    def sample_excerpt(lines: Column) -> Column:
        length = F.pmod(F.hash(text_hash), F.lit(run_lines)) + 1
        return F.slice(
            lines,
            F.pmod(text_hash, F.greatest(F.size(lines) - length + 1, F.lit(1))) + 1,
            length,
        )

    excerpt = let(
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        sample_excerpt,
    )
    excerpts_df = sample_labelled_texts(docs, labels, "quality", sample_size).select(
        text_hash.alias("draw"), excerpt.alias("lines"), "label"
    )
    excerpts_df = excerpts_df.withColumn(
        "is_content", F.array_repeat(F.col("label") == 1, F.size("lines"))
    )
    # The unpartitioned window is safe because the sample size is bounded.
    by_passage = excerpts_df.withColumn(
        "passage", F.floor(F.row_number().over(Window.orderBy("draw")) / 3)
    ).groupBy("passage")
    passages_df = by_passage.agg(
        F.sort_array(F.collect_list(F.struct("draw", "lines", "is_content"))).alias(
            "runs"
        )
    )
    return passages_df.select(
        F.array_join(F.flatten("runs.lines"), "\n").alias("text"),
        F.flatten("runs.is_content").alias("is_content"),
    )


class _LineFeatures:
    """Boolean features for a batch of texts, with one row per non-blank line."""

    def __init__(self, texts: list[bytes]):
        lines_per_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        lines = list(chain.from_iterable(lines_per_text))
        self.bounds = offsets([len(text_lines) for text_lines in lines_per_text])
        self.seen_before = np.fromiter(
            chain.from_iterable(map(_flag_duplicate_lines, lines_per_text)), bool
        )
        measures = compute_surface_measures(lines, extract_terms(lines))
        self.words = measures.pop("words")
        ratio_features = [ratio[:, None] > _SHARE_STEPS for ratio in measures.values()]
        bias = np.ones(len(lines), bool)
        self.features = np.column_stack(
            [bias, self.seen_before, self.words[:, None] > _WORD_STEPS, *ratio_features]
        )


def _flag_duplicate_lines(lines: list[bytes]) -> list[bool]:
    first_index_by_line = {}
    return [
        first_index_by_line.setdefault(line, index) < index
        for index, line in enumerate(lines)
    ]
