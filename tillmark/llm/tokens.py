"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Ids are serialized as binary values of little-endian unsigned 32-bit integers. Spark copies a binary value
in bulk, whereas it would convert an array element by element.
"""

from __future__ import annotations

import os
import string
import struct
from codecs import charmap_decode
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillmark.llm.arrays import to_binary_array, to_bytes_and_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_WORDS = 1_000_000
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these values.
_IS_MULTIBYTE_SPACE_MARKER = np.isin(np.arange(256), (0xC2, 0x9A, 0x80, 0x81))
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(
    {byte: 0x100 + n for n, byte in enumerate(_UNPRINTABLE_BYTES)}
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, shipped to executors with the job, and the end-of-sequence (EOS) token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> Vocabulary:
        """Load the tokenizer file at ``path``, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )


class Encoder:
    """Encodes texts within a single Spark task, producing the same ids as running the tokenizer on each full text.

    In a byte-level vocabulary, no token extends from a non-whitespace character into whitespace. For such
    vocabularies, each distinct word is therefore encoded once and cached, which is several times faster.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._end_id = vocabulary.end_id
        self._by_word = _splits_at_word_boundaries(self._tokenizer)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids of each non-null text, followed by the EOS id. No other special tokens are added."""
        if not self._by_word:
            encoded_texts = [
                _pack_ids([*self._ids(text), self._end_id])
                for text in texts.to_pylist()
            ]
            return pa.array(encoded_texts, pa.large_binary())
        if not 0 < len(self._known) <= _REMEMBERED_WORDS:
            self._known = {"": _pack_ids([self._end_id])}
        words, text_ends = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._known.get, distinct_words))
        encoded_words = [
            ids or self._learn(word)
            for word, ids in zip(distinct_words, cached_ids, strict=True)
        ]
        ids, offsets = to_bytes_and_offsets(
            pa.array(encoded_words, pa.large_binary()).take(dict_encoded.indices)
        )
        return to_binary_array(ids, offsets[np.r_[0, text_ends]])

    def _learn(self, word: str) -> bytes:
        """Encode and cache a word. Alphabetic words skip pre-tokenization and go directly to the BPE merges."""
        if word.removeprefix(" ").isalpha():
            ids = _pack_ids(
                [
                    token.id
                    for token in self._merge(
                        charmap_decode(word.encode(), None, _BYTE_TO_UNICODE)[0]
                    )
                ]
            )
        elif split_index := _find_inner_split(word):
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in (word[:split_index], word[split_index:])
                ]
            )
        else:
            ids = _pack_ids(self._ids(word))
        self._known[word] = ids
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words (with leading whitespace and an empty sentinel after each text) and each text's end index."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[2:] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data[:-1] >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_MARKER[
        data[after_multibyte - 2]
    ]
    is_boundary[offsets[:-1][np.diff(offsets) > 0]] = True
    boundaries = np.flatnonzero(is_boundary)
    cumulative_word_counts = np.searchsorted(boundaries, offsets[1:])
    boundaries = np.r_[
        np.insert(boundaries, cumulative_word_counts, offsets[1:]), len(data)
    ]
    return to_binary_array(data, boundaries).view(
        pa.large_string()
    ), cumulative_word_counts + np.arange(1, len(offsets))


def _find_inner_split(word: str) -> int:
    """Return the index that separates letters from a leading newline or trailing punctuation, or 0 if there is none."""
    if word[0] == "\n":
        return int(word[1:2].isalpha())
    stem = word.rstrip(string.punctuation)
    return len(stem) if stem.removeprefix(" ").isalpha() else 0


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content[0] in string.punctuation and " " not in token.content
            for token in added_tokens
        )
        and not any(token.rstrip or token.single_word for token in added_tokens)
    )
