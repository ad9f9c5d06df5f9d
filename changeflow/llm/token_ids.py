"""Encode batches of texts as token ids, using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
import os
import string
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changeflow.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from changeflow.llm.tasks import to_binary_array, flatten_bytes
from changeflow.llm.words import Words, split_words

# A tokenizer pipeline that drops whitespace and splits at both ends of each run of letters.
_WORD_WISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_WISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# This pipeline maps Latin-1 letters independently and never splits a word made only of them.
_PLAIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_MAX_CACHE_BYTES = 160 * 1024 * 1024
_CACHE_ENTRY_BYTES = 130


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    If the definition guarantees that words are tokenised independently, each distinct word is
    tokenised once and cached, which is many times faster. Otherwise, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self._word_wise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_WISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_WISE_SPLITTERS
            and not any(map(str.isspace, reserved_chars))
            and not any(token["content"].isalpha() for token in config["added_tokens"])
        )
        self._spelling = {
            ord(c): self._spelled(c) for c in _PLAIN_LETTERS if self._word_wise
        }
        punctuation = set(string.punctuation) - set(reserved_chars)
        self._is_letter = bytes(
            chr(code) in string.ascii_letters for code in range(256)
        )
        self._is_mark = bytes(chr(code) in punctuation for code in range(256))
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets. Nulls are treated as empty."""
        if not self._word_wise:
            text_list = texts.fill_null("").to_pylist()
            ids = [
                e.ids
                for e in self._tokenizer.encode_batch(
                    text_list, add_special_tokens=False
                )
            ]
            return np.fromiter(chain(*ids), np.uint32), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        words = self._cut_before_marks(split_words(texts, fold_case=False))
        unique_words, codes = words.encoded()
        data, offsets = flatten_bytes(
            pa.array(self._ids_of(unique_words.to_numpy(False)), pa.binary())
        )
        lengths = (np.diff(offsets) >> 2)[codes]
        ids = data.view(np.uint32)[concat_ranges((offsets >> 2)[codes], lengths)]
        return ids, lengths_to_offsets(segment_sums(lengths, words.bounds))

    def _cut_before_marks(self, words: Words) -> Words:
        """Split "word," into "word" and "," to reduce the number of distinct words."""
        data, offsets = flatten_bytes(words.tokens)
        is_letter, is_punctuation = (
            np.frombuffer(data.tobytes().translate(table), bool)
            for table in (self._is_letter, self._is_mark)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return Words(
            to_binary_array(data, split_offsets),
            np.searchsorted(split_offsets, offsets[words.bounds]),
        )

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache_lookups = zip(words, map(self._memo.get, words), strict=True)
        return [
            self._learn(word) if ids is None else ids for word, ids in cache_lookups
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_LETTERS.issuperset(text):
            tokens = self._tokenizer.model.tokenize(text.translate(self._spelling))
            ids = [token.id for token in tokens]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self._memo[word] = array("I", ids).tobytes()
        self._memo_bytes += _CACHE_ENTRY_BYTES + len(word) + len(packed)
        return packed

    def _spelled(self, letter: str) -> str:
        """Return ``letter`` after applying the normalizer and pre-tokenizer."""
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """Return one encoder per worker process, so that its cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)
