"""A minimal perfect hash function over 64-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array, and each key that does not collide sets its bit. Colliding keys are
rehashed into a smaller array at the next level until none remain. A key's slot is the rank of its bit
(the number of set bits before it), so ``n`` keys map to slots 0 to ``n - 1``. A lookup probes 1.6 levels
on average, regardless of ``n``.
"""

from __future__ import annotations

import numpy as np

from tillmark.llm.arrays import splitmix64, start_offsets

_WORD_DTYPE = np.dtype("<u8")
_BITS_PER_KEY = 2


class PerfectHash:
    """A minimal perfect hash function stored as one bit array per level.

    ``words`` holds the concatenated bit arrays as 64-bit words, and ``level_words`` the word count of each level.
    """

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_words
        self._words = words
        self._ranks = start_offsets(np.bitwise_count(words).astype(np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            num_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) for level in levels], _WORD_DTYPE),
            np.concatenate([np.empty(0, _WORD_DTYPE), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of ``to_bytes`` from the start of ``data``, ignoring trailing bytes."""
        num_levels = int(np.frombuffer(data, _WORD_DTYPE, 1)[0])
        level_words = np.frombuffer(data, _WORD_DTYPE, num_levels, _WORD_DTYPE.itemsize)
        return cls(
            level_words,
            np.frombuffer(
                data,
                _WORD_DTYPE,
                int(level_words.sum()),
                (1 + num_levels) * _WORD_DTYPE.itemsize,
            ),
        )

    def to_bytes(self) -> bytes:
        return (
            np.array([len(self._level_words)], _WORD_DTYPE).tobytes()
            + self._level_words.tobytes()
            + self._words.tobytes()
        )

    @property
    def byte_size(self) -> int:
        return _WORD_DTYPE.itemsize + self._level_words.nbytes + self._words.nbytes

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Keys outside the original key set map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                word_offset * 64 + _bit_positions(keys[pending], level, num_words * 64),
                64,
            )
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            found = self._words[word_index] & mask != 0
            slots[pending[found]] = (
                self._ranks[word_index]
                + np.bitwise_count(self._words[word_index] & (mask - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(num_bits)).astype(np.int64)
