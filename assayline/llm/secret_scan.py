"""Secret detection and redaction using only built-in Spark functions.

Three regexes match secrets with known formats. Any other long run of key characters is scored by two character-level
Markov models, one for random strings and one for ordinary identifiers, and is flagged if it is much more likely under
the first. The scan is a single expression per row and requires no shuffle.
"""

import json
import math
import string
from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import let
from assayline.llm.frames import sample_texts, text_or_empty, expand_struct

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Regexes for the base kinds. The second capture group of _ASSIGNMENT is the assigned value.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX = "[0-9a-f]{32,}"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_SCAN_BLOCK = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus ordinary identifiers."""

    log_ratios: list[float]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for a token of two or more key characters."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        total = F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )
        return total / (F.length(token) - 1)


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit the model from character transition counts in ``samples`` (``sample``, ``is_secret``).

    Nulls and characters outside the key alphabet are ignored. A class with no samples gets a uniform distribution.
    """
    alphabet_size = len(_ALPHABET)
    tokens_df = samples.select(
        F.col("is_secret").cast("boolean"),
        F.explode(
            F.regexp_extract_all("sample", F.lit(f"{_KEY_CHARACTER}{{2,}}"), 0)
        ).alias("token"),
    )
    transitions_df = tokens_df.dropna().select(
        "is_secret", F.explode(_transition_indices(F.col("token"))).alias("cell")
    )
    counts = {label: [smoothing] * alphabet_size**2 for label in (False, True)}
    for is_secret, index, count in (
        transitions_df.groupBy("is_secret", "cell").count().collect()
    ):
        counts[is_secret][index] += count

    def to_log_probs(class_counts: list[float]) -> list[float]:
        row_totals = [
            sum(class_counts[start : start + alphabet_size])
            for start in range(0, alphabet_size**2, alphabet_size)
        ]
        return [
            math.log(count / row_totals[index // alphabet_size])
            for index, count in enumerate(class_counts)
        ]

    return RandomnessModel(
        [
            a - b
            for a, b in zip(
                to_log_probs(counts[True]), to_log_probs(counts[False]), strict=True
            )
        ]
    )


def generate_training_samples(
    docs: DataFrame, sample_size: int = 500, keys_per_encoding: int = 2000
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Negative samples are plain numbers and identifiers in common naming styles, each built from three consecutive
    words in up to ``sample_size`` documents. Positive samples are hash digests in common key encodings.
    """
    word_pattern = f"(?<!{_KEY_CHARACTER})[A-Za-z]+(?!{_KEY_CHARACTER})"

    def build_identifiers(words: Column) -> Column:
        starts = F.when(
            F.size(words) > 0, F.sequence(F.lit(1), F.size(words), F.lit(3))
        )
        return F.transform(
            starts,
            lambda start: _generate_identifier(
                F.array(*(F.get(words, start + k) for k in (-1, 0, 1))), start
            ),
        )

    words = F.regexp_extract_all(text_or_empty(), F.lit(word_pattern), 0)
    identifiers_df = sample_texts(docs, sample_size).select(
        F.explode(let(words, build_identifiers)).alias("sample")
    )

    seeds_df = docs.sparkSession.range(keys_per_encoding, numPartitions=1)
    numbers_df = seeds_df.select(
        F.abs(F.shiftright(F.xxhash64("id"), 1)).cast("string")
    )
    digest = F.sha2(F.col("id").cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        digest.substr(1, 32),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base62),
        F.lower(base62),
    ]
    secrets_df = seeds_df.select(F.explode(F.array(*encodings)), F.lit(True))
    return (
        identifiers_df.union(numbers_df)
        .withColumn("is_secret", F.lit(False))
        .union(secrets_df)
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_score: float = 0.5,
    values_only: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: spans (``kind``, ``start``, ``end``) in code points, sorted by start and kind.

    The kinds are ``assign``, a password, secret, token or API key assigned a value of eight or more characters;
    ``access``, a cloud access key id; ``hex``, 32 or more hex digits; and ``random``, a run of ``min_length`` or more
    key characters that scores above ``min_score`` nats per character and does not duplicate a span of another kind.
    Spans of the same kind never overlap; spans of different kinds may. An assignment's span starts at its keyword, or
    at its value if ``values_only`` is set.

    Null and empty texts have no secrets, and long texts are not truncated. Only ``text`` is used, so nulls in other
    columns and duplicate rows are preserved. Empty input returns an empty DataFrame.
    """
    text = text_or_empty()

    def get_assignment_length(match: Column) -> Column:
        value_length = F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
        return F.when(
            value_length >= _MIN_VALUE_LENGTH,
            value_length if values_only else F.length(match),
        )

    def get_random_token_length(match: Column) -> Column:
        return F.when(model.score(match) > min_score, F.length(match))

    detectors = [
        (_ASSIGNMENT, get_assignment_length),
        (_ACCESS_KEY, F.length),
        (_HEX, F.length),
        (
            f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{max(min_length, 2)},}}",
            get_random_token_length,
        ),
    ]
    spans = F.concat(
        *(_find_spans(text, rank, *detector) for rank, detector in enumerate(detectors))
    )
    return expand_struct(
        docs, F.struct(_deduplicate_and_sort_spans(spans).alias("secrets"))
    )


def redact(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each contiguous range of ``text`` covered by ``secrets`` (from :func:`find_secrets`) with ``marker``."""

    # UTF-32 uses four bytes per code point, so a substring can be sliced without scanning the text before it.
    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(BOM_UTF32_BE), utf32.substr(start * 4 + 1, (end - start) * 4)
                ),
                "UTF-32",
            )

        def redact_span(span: Column, index: Column) -> Column:
            starts_new_range = (index == 0) | (span["start"] > max_ends[index])
            return F.when(
                starts_new_range,
                F.concat(slice_text(max_ends[index], span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, redact_span), ""), tail)

    running_max_ends = _prefix_scan(secrets["end"], F.greatest)
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def _find_spans(
    text: Column, rank: int, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return a span over the last ``get_secret_length(match)`` characters of each match, skipping null lengths.

    Spark does not return match offsets, so they are computed as a cumulative sum of the match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _add,
        )

        def build_span(match: Column, end: Column) -> Column:
            return F.struct(
                (end - get_secret_length(match)).alias("start"),
                end.alias("end"),
                F.lit(rank).alias("rank"),
            )

        spans = F.zip_with(matches, F.slice(ends, 2, F.size(matches)), build_span)
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda s: s["start"].isNotNull())
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _deduplicate_and_sort_spans(raw_spans: Column) -> Column:
    """Drop ``random`` spans that duplicate another span, sort by start and rank, and map ranks to kind names."""

    def drop_duplicates(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = F.get(spans, index - 1)
            is_duplicate = previous["start"].eqNullSafe(span["start"]) & previous[
                "end"
            ].eqNullSafe(span["end"])
            return (span["rank"] < len(BASE_KINDS)) | ~is_duplicate

        return F.filter(spans, should_keep)

    def select_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    distinct_spans = let(F.sort_array(raw_spans), drop_duplicates)
    sorted_spans = F.sort_array(
        F.transform(
            distinct_spans,
            lambda span: F.struct(*select_fields(span, "start", "rank", "end")),
        )
    )
    kinds = F.lit(list(KINDS))
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"), *select_fields(span, "start", "end")
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the running sum or maximum of a non-empty integer array, with a leading zero.

    Appending to an array copies it, so long arrays are scanned in blocks, followed by a scan of the block totals.
    """

    def scan(values: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(
                acc,
                F.array(combine(F.element_at(acc, -1), F.coalesce(value, F.lit(0)))),
            )

        return F.aggregate(values, F.array(F.lit(0)), accumulate)

    def scan_in_blocks(values: Column) -> Column:
        def scan_block(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + _SCAN_BLOCK - 1, F.size(values))
            )
            return scan(F.transform(indices, lambda index: F.get(values, index)))

        def merge_blocks(blocks: Column, prefixes: Column) -> Column:
            def get_value(index: Column) -> Column:
                block_index = (index / _SCAN_BLOCK).cast("int")
                return combine(
                    prefixes[block_index], blocks[block_index][index % _SCAN_BLOCK]
                )

            return F.transform(F.sequence(F.lit(0), F.size(values)), get_value)

        def scan_block_totals(blocks: Column) -> Column:
            return scan(F.transform(blocks, lambda block: F.element_at(block, -1)))

        scanned_blocks = F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_SCAN_BLOCK)), scan_block
        )
        return let(
            scanned_blocks,
            lambda blocks: let(
                scan_block_totals(blocks),
                lambda prefixes: merge_blocks(blocks, prefixes),
            ),
        )

    return let(numbers, scan_in_blocks)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _transition_indices(token: Column) -> Column:
    """Return each character bigram's index in the flattened transition matrix, whose rows are the first character."""

    def encode_bigrams(codes: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(codes) - 1)
        return F.transform(
            positions,
            lambda position: codes[position - 1] * len(_ALPHABET) + codes[position],
        )

    return let(
        F.transform(
            F.split(token, ""),
            lambda character: F.instr(F.lit(_ALPHABET), character) - 1,
        ),
        encode_bigrams,
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    phrase = F.lower(F.array_join(words, " "))
    snake_case = F.translate(phrase, " ", "_")
    pascal_case = F.translate(F.initcap(phrase), " ", "")
    number = F.pmod(F.hash(phrase), F.pow(10, seed % 4 + 1).cast("int")).cast("string")
    styles = [
        snake_case,
        pascal_case,
        F.upper(snake_case),
        F.translate(phrase, " ", ""),
        F.translate(F.initcap(phrase), " ", "_"),
        F.concat(pascal_case, number),
        F.concat_ws("_", snake_case, number),
        F.concat_ws("-", number, F.translate(phrase, " ", "-"), number),
        F.concat_ws("/", number, F.translate(phrase, " ", "/"), number),
    ]
    return F.array(*styles)[F.pmod(F.hash(phrase, seed), F.lit(len(styles)))]
