"""Counting the tokens of a BPE tokenizer without merging the words that are a token as they stand.

Being in the vocabulary is not enough: the merges may take a string apart although it has an id of its own.
So each vocabulary string is encoded once, before any text is read, and only those that come out as one token
are trusted. Tasks count the pre-tokens among them directly, and run the merges on the rest.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillmark.llm.arrays import ColumnArrays, map_batches, slice_text_batches

CONTEXT_TOKENS = 2048

_MAX_CACHED_CHARACTERS = 8_000_000

# Steps that neither look across white space nor make a token of it, as tokenizer files spell them.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class WholeTokenVocabulary:
    """The content of a tokenizer file, and the pre-tokens that are ``proven`` to encode as one token."""

    definition: str
    proven: frozenset[str]

    @classmethod
    def prove(cls, definition: str) -> WholeTokenVocabulary:
        """Try every string of the vocabulary. Raises ``ValueError`` for a tokenizer that cannot be counted exactly."""
        settings = json.loads(definition)
        model = settings["model"]
        if model["type"] != "BPE" or model.get("dropout"):
            raise ValueError("Whole tokens can be proven only for BPE without dropout")
        if any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        if settings["normalizer"] and any(
            token["normalized"] for token in settings["added_tokens"]
        ):
            raise ValueError(
                "Added tokens that are matched after normalising are not supported"
            )
        merge = Tokenizer.from_str(definition).model.tokenize
        strings = {
            entry.removesuffix(model.get("end_of_word_suffix") or "")
            for entry in model["vocab"]
        }
        return cls(
            definition,
            frozenset(string for string in strings if len(merge(string)) == 1),
        )


def count_tokens(
    docs: DataFrame, whole_tokens: WholeTokenVocabulary, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``n_whole`` for every row, without a shuffle.

    ``n_tokens`` is what the tokenizer gives for the whole text with nothing added, cut or padded; a special
    string within the text is one token. ``n_whole`` of them needed no merging. A null or empty text has 0 of
    each. Rows are taken as they come, repeated or without an id, and no other column is read. An empty table
    gives an empty result.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        counter = None
        for texts in slice_text_batches(batches):
            counter = counter or TokenCounter(whole_tokens)
            yield texts["doc_id"], pc.binary_length(texts["text"]), *counter.count(
                texts["text"]
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    counts = map_batches(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long, n_whole long"
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_whole",
    )


class TokenCounter:
    """Counts within one task.

    If the tokenizer drops white space, the stretches between it are independent, and each distinct one is
    normalised and split only once. Any other tokenizer is given whole texts.
    """

    def __init__(self, whole_tokens: WholeTokenVocabulary) -> None:
        tokenizer = Tokenizer.from_str(whole_tokens.definition)
        settings = json.loads(whole_tokens.definition)
        self._proven = whole_tokens.proven
        self._merge = tokenizer.model.tokenize
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        longest_first = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._by_word = _drops_whitespace(settings)
        self._known: dict[str, tuple[int, int]] = {}
        self._known_characters = 0

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of each non-null text, and how many of them are whole pre-tokens."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            stretches, owners = (
                words.flatten(),
                pc.list_parent_indices(words).to_numpy(),
            )
        else:
            stretches, owners = texts, np.arange(len(texts))
        coded = stretches.dictionary_encode()
        recall = self._known.get
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [recall(stretch) or self._learn(stretch) for stretch in distinct],
            np.float64,
        )
        tokens, whole = (
            np.bincount(owners, column[coded.indices.to_numpy()], len(texts))
            for column in counts.T
        )
        return tokens.astype(np.int64), whole.astype(np.int64)

    def _learn(self, stretch: str) -> tuple[int, int]:
        ordinary = self._added.split(stretch)
        whole, merged = len(ordinary) - 1, 0
        for part in ordinary:
            normal = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for pre_token, _ in (
                self._splitter.pre_tokenize_str(normal)
                if self._splitter
                else [(normal, None)]
            ):
                if pre_token in self._proven:
                    whole += 1
                else:
                    merged += len(self._merge(pre_token))
        self._known[stretch] = counts = whole + merged, whole
        self._known_characters += len(stretch)
        if self._known_characters > _MAX_CACHED_CHARACTERS:
            self._known.clear()
            self._known_characters = 0
        return counts


def _drops_whitespace(settings: Mapping[str, Any]) -> bool:
    def steps(part: str, sequence: str) -> list[Mapping[str, Any]]:
        return settings[part].get(sequence, [settings[part]]) if settings[part] else []

    first, *later = steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(step in _WORD_NORMALIZERS for step in steps("normalizer", "normalizers"))
        and first in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in later)
    )
