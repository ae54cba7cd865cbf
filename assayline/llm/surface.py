"""Surface features of documents or lines that distinguish prose from lists, markup, all-caps text and repetition."""

from collections.abc import Iterable
from functools import cache

import numpy as np

from assayline.llm.arrays import (
    TextBlock,
    Words,
    byte_class,
    flags,
    mix64,
    cumulative_counts,
    segment_sums,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

SYMBOL = byte_class(lambda byte: byte in b"#*$%&|<>")
LETTER_OR_DIGIT = byte_class(lambda byte: byte.isalnum() or not byte.isascii())

_CAPITAL = byte_class(bytes.isupper)
_DIGIT = byte_class(bytes.isdigit)
_EXCLAMATION = byte_class(lambda byte: byte == b"!")
_NOT_LINE_BREAK = byte_class(lambda byte: byte not in b"\r\n")
_SENTENCE_END = byte_class(lambda byte: byte in b".!?\"')" or not byte.isascii())
_NOT_PROSE = byte_class(
    lambda byte: byte.isascii()
    and not byte.isalpha()
    and byte not in b" \t\r\n.,;:?'\"()-"
)


def hash_terms(words: Iterable[str]) -> np.ndarray:
    """Hash words the same way as :func:`extract_terms`."""
    return extract_terms([word.encode() for word in words]).hashes


def extract_terms(texts: list[bytes]) -> Words:
    """Tokenize texts into runs of letters and digits, lowercasing ASCII letters only."""
    return TextBlock([text.lower() for text in texts]).words(LETTER_OR_DIGIT)


def compute_surface_measures(texts: list[bytes], terms: Words) -> dict[str, np.ndarray]:
    """Return each text's word count (``words``) and ratios in [0, 1]. ``terms`` must be ``extract_terms(texts)``."""
    block = TextBlock(texts)
    words = block.words()
    lines = block.words(_NOT_LINE_BREAK)

    def byte_ratio(class_table: bytes) -> np.ndarray:
        return block.count(class_table) / np.maximum(block.sizes, 1)

    def span_ratio(spans: Words, mask: np.ndarray) -> np.ndarray:
        return spans.per_text(mask) / np.maximum(spans.counts, 1)

    def hash_with_text_id(spans: Words) -> np.ndarray:
        return spans.hashes ^ mix64(spans.owners)

    non_prose_counts = segment_sums(
        flags(block.raw, _NOT_PROSE), np.append(words.starts, len(block.raw))
    )
    return {
        "words": words.counts,
        "symbols": byte_ratio(SYMBOL),
        "capitals": byte_ratio(_CAPITAL),
        "digits": byte_ratio(_DIGIT),
        "exclamations": byte_ratio(_EXCLAMATION),
        "letters": byte_ratio(LETTER_OR_DIGIT),
        "plain_words": span_ratio(words, non_prose_counts == 0),
        "stop_words": span_ratio(terms, isin_hashes(terms.hashes, _stop_word_hashes())),
        "stutter": span_ratio(
            words, np.diff(hash_with_text_id(words), prepend=np.uint64(0)) == 0
        ),
        "repeated_phrases": span_ratio(words, words.in_repeated_windows(4)),
        "repeated_lines": span_ratio(
            lines, cumulative_counts(hash_with_text_id(lines)) > 0
        ),
        "finished_lines": span_ratio(
            lines, flags(block.raw, _SENTENCE_END)[lines.ends - 1]
        ),
    }


def isin_hashes(hashes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, optimised for many hashes with few matches by prefiltering on their leading bits."""
    shift = 64 - min(len(members).bit_length() + 6, 24)
    prefix_table = np.zeros(1 << (64 - shift), bool)
    prefix_table[members >> shift] = True
    found = prefix_table[(hashes >> shift).view(np.int64)]
    sorted_members = np.sort(members)
    found[found] = (
        sorted_members.take(np.searchsorted(sorted_members, hashes[found]), mode="clip")
        == hashes[found]
    )
    return found


@cache
def _stop_word_hashes() -> np.ndarray:
    return hash_terms(STOP_WORDS)
