"""Load a pretrained byte-level BPE vocabulary for use on executors. This module does not train tokenizers."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from assayline.llm.arrays import byte_class, flags, offsets, find_true_runs

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_WHITESPACE_BYTE = byte_class(lambda byte: any(byte in space for space in _SPACES))

# The regex lookahead overflows tiktoken's stack on whitespace runs much longer than this.
_LONG_RUN = 100_000


class Vocabulary:
    """Vocabulary of a plain byte-level BPE ``tokenizer.json``, loaded from TOKENIZER_DIR by default.

    The file is read at construction time, so executors do not need a copy.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        config = json.loads(self._definition)
        _validate_byte_level_bpe(config)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _unicode_to_bytes()
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token_id: token.encode() for token, token_id in self.special.items()}
        self.tokens = [tokens[token_id] for token_id in range(len(tokens))]

    def __len__(self) -> int:
        return len(self.tokens)

    def __getstate__(self) -> dict:
        return {
            name: self.__dict__[name] for name in ("_definition", "special", "tokens")
        }

    def ranks(self) -> dict[bytes, int]:
        """Map non-special tokens to their ids, which follow merge order."""
        special_ids = set(self.special.values())
        return {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if token_id not in special_ids
        }

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Special tokens that appear in the text map to their own ids."""
        if len(text) > _LONG_RUN:
            starts, ends = find_true_runs(flags(text, _WHITESPACE_BYTE))
            if (ends - starts > _LONG_RUN).any():
                return np.array(
                    self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                    np.int32,
                )
        return self._encoder.encode_to_numpy(
            text.decode(), allowed_special="all", disallowed_special=()
        ).view(np.int32)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each space-free word as one pre-token with a leading space. Return token ids and per-word offsets."""
        text = b" ".join([b"", *words]).decode(errors="replace")
        ids = self._word_encoder.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )
        return ids, np.append(np.flatnonzero(self._opens_with_space[ids]), len(ids))

    def decode(self, ids: np.ndarray) -> bytes:
        sizes, bounds, content = self._spellings
        lengths = sizes[ids]
        ends = np.cumsum(lengths)
        shifts = np.repeat(bounds[1:][ids] - ends, lengths)
        return content[shifts + np.arange(len(shifts))].tobytes()

    def firm_boundaries(self, ids: np.ndarray) -> np.ndarray:
        """Return indices in ``ids`` where whitespace follows non-whitespace. These boundaries hold in any context."""
        return (
            np.flatnonzero(
                self._opens_with_space[ids[1:]] & self._closes_without_space[ids[:-1]]
            )
            + 1
        )

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        ranks = self.ranks()
        return tiktoken.Encoding(
            "texts",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _word_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words", pat_str=" [^ ]*", mergeable_ranks=self.ranks(), special_tokens={}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(token) for token in self.tokens])
        return sizes, offsets(sizes), np.frombuffer(b"".join(self.tokens), np.uint8)

    @cached_property
    def _opens_with_space(self) -> np.ndarray:
        return np.array([token[:1].isspace() for token in self.tokens])

    @cached_property
    def _closes_without_space(self) -> np.ndarray:
        last_bytes = {space[-1] for space in _SPACES}
        return np.array([token[-1] not in last_bytes for token in self.tokens])


def _unicode_to_bytes() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 onwards) back to the unprintable bytes they represent."""
    unprintable = [
        value for value in range(256) if value == 0x20 or not chr(value).isprintable()
    ]
    return dict(enumerate(unprintable, 0x100))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normalisation, prefixes or stripping"
        )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
