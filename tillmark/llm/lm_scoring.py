"""Document scoring with a probabilistic suffix tree trained on a corpus.

The root is the add-one smoothed unigram distribution. Below it, an n-gram is kept if it occurs at least three
times, regardless of corpus size. N-grams are counted one depth at a time, and the tree is pruned as DataFrames.

The gains along a chain of states sum to the prediction of the longest state, so a text's score is a sum of one
weight per n-gram. No task loads the full model: each block of texts sends one lookup request per distinct n-gram,
the model's shards respond, and the block aggregates the responses by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import start_offsets, slice_text_batches
from tillmark.llm.corpus import get_document_texts
from tillmark.llm.key_sets import BloomFilter, pair_keys, find_frequent_keys
from tillmark.llm.key_tables import (
    LOOKUP_REQUEST_SCHEMA,
    ShardedLookupTable,
    values_from_responses,
    build_lookup_requests,
)
from tillmark.llm.suffix_tree import fit_gains
from tillmark.llm.word_keys import word_keys
from tillmark.workspace import IntermediateTables, materialize

# Key of the end-of-text token. The value is arbitrary, as long as it looks like a hash.
_END_KEY = 0x2D06800538D394C2
_MIN_COUNT = 3
_TEXT_BYTES_PER_DISTINCT_WORD = 32
_SLICES_PER_COUNT_BATCH = 4
_SLICES_PER_PACK_BATCH = 2
_MIN_BLOCKS_PER_WAVE = 16
_SCORE_COLUMN_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "log_counts": "double",
    "gain": "double",
}


@dataclass(frozen=True)
class SuffixModel:
    """A trained probabilistic suffix tree.

    ``tokens`` is the training token count, ``distinct`` the vocabulary size, and ``states`` the state count per depth.
    ``weights`` maps an n-gram's key to its combined gain as a prediction and as a state, and the bitwise complement
    of a word's key to ``log10(count + 1)``. ``in_tree`` only avoids unnecessary lookups: an n-gram that it rejects
    has no weight.
    """

    tokens: int
    distinct: int
    states: list[int]
    weights: ShardedLookupTable
    in_tree: BloomFilter


def train_suffix_model(docs: DataFrame, max_depth: int = 3) -> SuffixModel:
    """Train a model on all of ``docs``, with contexts of up to ``max_depth`` words.

    Tokens are words, with A-Z lowercased, plus one end-of-text token per document, so an empty text has one token.
    Words and n-grams are identified by 64-bit hashes.
    """
    texts_df = get_document_texts(docs).select("text")
    with IntermediateTables() as intermediates:
        estimated_vocab_size = (
            _total_text_bytes(texts_df) // _TEXT_BYTES_PER_DISTINCT_WORD
        )
        vocab_df = intermediates.store(
            find_frequent_keys(
                texts_df, _extract_token_keys, ["word"], 1, estimated_vocab_size
            ).drop("word")
        )
        num_tokens, vocab_size = vocab_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        ngram_dfs = [vocab_df.filter(F.col("count") >= _MIN_COUNT)]
        while len(ngram_dfs) <= max_depth and not ngram_dfs[-1].isEmpty():
            extract_candidates = partial(
                _extract_candidate_ngrams, len(ngram_dfs), BloomFilter.of(ngram_dfs[-1])
            )
            ngram_dfs.append(
                intermediates.store(
                    find_frequent_keys(
                        texts_df,
                        extract_candidates,
                        ["context", "suffix"],
                        _MIN_COUNT,
                        num_tokens,
                    )
                )
            )
        root_df = ngram_dfs[0].withColumn(
            "chance", (F.col("count") + 1) / (num_tokens + vocab_size + 1)
        )
        gains_df = fit_gains(root_df, ngram_dfs[1:], num_tokens, intermediates)
        state_count_exprs = (
            f"count_if(is_state AND depth = {depth})" for depth in range(len(ngram_dfs))
        )
        _, *state_counts = gains_df.selectExpr(*state_count_exprs).first()
        ngram_weights_df = gains_df.selectExpr(
            "IF(is_state, ~key, key) AS key", "gain AS value"
        )
        weights = ShardedLookupTable.of(
            ngram_weights_df.union(vocab_df.selectExpr("~key", "log10(count + 1)"))
        )
        return SuffixModel(
            num_tokens,
            vocab_size,
            state_counts,
            weights,
            BloomFilter.of(ngram_weights_df),
        )


def score_documents(
    docs: DataFrame, model: SuffixModel, block_bytes: int = 4 << 20, waves: int = 3
) -> DataFrame:
    """Return each document's ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` predicts each token from the longest state that precedes it, and ``base_score`` from the root alone.
    All out-of-vocabulary words count as one symbol, so both are finite even for a model trained on an empty corpus.

    Texts are hash-partitioned by id into blocks of about ``block_bytes``, so a retried task sends the same requests.
    Blocks are scored in up to ``waves`` waves, each of which frees its shuffle files before the next. Every wave
    reads the whole model, so small inputs use fewer waves. Scores do not depend on the block size or wave count.
    """
    texts_df = get_document_texts(docs)
    num_buckets = model.weights.buckets
    num_blocks = _total_text_bytes(texts_df) // block_bytes + 1
    blocked_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    )
    extract_ngrams = partial(_extract_block_ngrams, len(model.states), model.in_tree)
    wave_dfs = []
    waves = min(waves, math.ceil(num_blocks / _MIN_BLOCKS_PER_WAVE))
    for wave in range(waves):
        grouped_texts = blocked_df.filter(F.col("block") % waves == wave).groupBy(
            "block"
        )
        requests_df = grouped_texts.applyInArrow(
            lambda block: _build_block_requests(
                block, extract_ngrams(block), num_buckets
            ),
            LOOKUP_REQUEST_SCHEMA,
        )
        totals_df = grouped_texts.cogroup(
            model.weights.answer(requests_df).groupBy("block")
        ).applyInArrow(
            lambda block, responses: _aggregate_block_scores(
                block, extract_ngrams(block), responses
            ),
            ", ".join(
                f"{name} {data_type}" for name, data_type in _SCORE_COLUMN_TYPES.items()
            ),
        )
        wave_dfs.append(materialize(totals_df))
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.tokens + model.distinct + 1
    )
    score_columns = aliased_columns(
        base_score=base_score, score=base_score + F.col("gain")
    )
    return reduce(DataFrame.union, wave_dfs).select(
        "doc_id", "n_tokens", "n_known", *score_columns
    )


def _total_text_bytes(texts_df: DataFrame) -> int:
    """Return the total text size in bytes, with a per-row overhead so that empty texts also count."""
    return texts_df.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]


def _extract_token_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for slices in batched(slice_text_batches(batches), _SLICES_PER_COUNT_BATCH):
        yield np.concatenate(
            [
                _build_token_sequence(*word_keys(batch["text"]))[0][1:, None]
                for batch in slices
            ]
        )


def _extract_candidate_ngrams(
    depth: int, shorter: BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield the context and suffix keys of candidate n-grams at ``depth``.

    An n-gram can be frequent only if both are in ``shorter``, the filter of frequent n-grams at the previous depth.
    """

    def extract_candidates(batch: pa.RecordBatch) -> np.ndarray:
        ngram_keys, context_lengths = _build_token_sequence(*word_keys(batch["text"]))
        for _ in range(1, depth):
            ngram_keys = pair_keys(np.roll(ngram_keys, 1), ngram_keys)
        maybe_frequent = shorter.may_hold(ngram_keys)
        positions = np.flatnonzero(
            (context_lengths >= depth) & maybe_frequent & np.roll(maybe_frequent, 1)
        )
        return np.column_stack([ngram_keys[positions - 1], ngram_keys[positions]])

    return map(
        np.concatenate,
        batched(
            map(extract_candidates, slice_text_batches(batches)), _SLICES_PER_PACK_BATCH
        ),
    )


@dataclass(frozen=True)
class _BlockNgrams:
    """The lookup ``keys`` for a block's texts, token keys first, with each key's document index in ``owners``."""

    keys: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray


def _extract_block_ngrams(
    depth: int, in_tree: BloomFilter, block: pa.Table
) -> _BlockNgrams:
    word_hashes, word_counts = word_keys(block["text"].combine_chunks())
    ngram_keys, context_lengths = _build_token_sequence(word_hashes, word_counts)
    token_doc_indices = np.r_[
        0, np.repeat(np.arange(len(word_counts)), word_counts + 1)
    ].astype(np.int32)
    keys = [~ngram_keys[1:]]
    doc_indices = [token_doc_indices[1:]]
    positions = np.arange(1, len(ngram_keys))
    for current_depth in range(depth + 1):
        if current_depth:
            ngram_keys = pair_keys(np.roll(ngram_keys, 1), ngram_keys)
        matched_positions = positions[in_tree.may_hold(ngram_keys[positions])]
        keys.append(ngram_keys[matched_positions])
        doc_indices.append(token_doc_indices[matched_positions])
        # A longer n-gram can have a weight only if its context or suffix has one, or if it starts the block.
        is_candidate = np.zeros(len(ngram_keys) + 1, bool)
        is_candidate[1] = is_candidate[matched_positions] = is_candidate[
            matched_positions + 1
        ] = True
        positions = np.flatnonzero(
            is_candidate[:-1] & (context_lengths > current_depth)
        )
    return _BlockNgrams(
        np.concatenate(keys), np.concatenate(doc_indices), word_counts + 1
    )


def _build_block_requests(
    block: pa.Table, ngrams: _BlockNgrams, num_buckets: int
) -> pa.Table:
    return build_lookup_requests(block["block"][0].as_py(), ngrams.keys, num_buckets)


def _aggregate_block_scores(
    block: pa.Table, ngrams: _BlockNgrams, responses: pa.Table
) -> pa.Table:
    log_counts, gains = np.split(
        values_from_responses(ngrams.keys, responses), [ngrams.tokens.sum()]
    )
    doc_offsets = start_offsets(ngrams.tokens)
    known_counts = np.add.reduceat(log_counts > 0, doc_offsets)
    doc_gains = np.zeros(len(block))
    doc_gains += np.bincount(ngrams.owners[len(log_counts) :], gains, len(block))
    return pa.table(
        [
            block["doc_id"],
            ngrams.tokens,
            known_counts,
            np.add.reduceat(log_counts, doc_offsets),
            doc_gains,
        ],
        names=[*_SCORE_COLUMN_TYPES],
    )


def _build_token_sequence(
    word_hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' word keys delimited by end-of-text tokens, and each token's distance from the previous delimiter."""
    keys = np.insert(word_hashes, np.r_[0, np.cumsum(word_counts)], _END_KEY)
    return (
        keys,
        np.arange(len(keys))
        - np.r_[0, np.repeat(start_offsets(word_counts + 1), word_counts + 1)],
    )
