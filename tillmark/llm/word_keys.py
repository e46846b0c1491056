"""Vectorized 64-bit word hashing, computed on raw bytes without allocating a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillmark.llm.arrays import to_bytes_and_offsets, splitmix64

_MAX_FOLDED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word in the non-null texts, in order, and the word count per text.

    Each hash is seeded with the word's length and then mixes in 8-byte blocks. Long words are rare and fall back to xxHash.
    """
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    padded = np.insert(data, np.r_[offsets, [len(data)] * 8], ord(" "))
    is_word_byte = (padded != ord(" ")) & (
        padded - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def mix_block(
        keys: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return splitmix64(
            keys
            ^ (
                uint64_windows[positions]
                & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            )
        )

    keys = mix_block(
        splitmix64(np.arange(_MAX_FOLDED_WORD_BYTES + 1)).take(lengths, mode="clip"),
        starts,
        lengths,
    )
    long_words = np.flatnonzero(lengths > 8)
    for block_offset in range(8, _MAX_FOLDED_WORD_BYTES, 8):
        keys[long_words] = mix_block(
            keys[long_words],
            starts[long_words] + block_offset,
            lengths[long_words] - block_offset,
        )
        long_words = long_words[lengths[long_words] > block_offset + 8]
    keys[long_words] = [
        xxhash.xxh3_64_intdigest(padded[starts[i] :][: lengths[i]]) for i in long_words
    ]
    return keys.view(np.int64), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )
