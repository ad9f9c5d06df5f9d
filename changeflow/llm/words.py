"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changeflow.llm.arrays import lengths_to_offsets, hash_spans
from changeflow.llm.tasks import to_binary_array, flatten_bytes

# Separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` spans ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: pa.BinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def encoded(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        dict_array = self.tokens.dictionary_encode()
        return dict_array.dictionary, dict_array.indices.to_numpy().astype(np.int64)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Split texts into non-empty words on any byte in ``separators``, optionally lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    is_word_byte = np.frombuffer(
        content.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    word_bytes = content.translate(
        bytes(range(256)).lower() if fold_case else None, separators
    )
    return Words(
        to_binary_array(word_bytes, lengths_to_offsets(lengths)),
        np.searchsorted(starts, offsets),
    )


def hash_words(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    data, offsets = flatten_bytes(tokens)
    return hash_spans(data, offsets[:-1], np.diff(offsets))
