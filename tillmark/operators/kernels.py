"""NumPy kernels that run inside Spark tasks. Callers must bound the input batch size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

_TILE_SIZE = 1024


def compute_cooccurrence_counts(item_sets: pd.Series) -> Iterator[pd.DataFrame]:
    """Yield the non-zero upper triangle of ``A.T @ A``, where ``A`` has a row per item set and a column per item.

    The product is computed tile by tile, so memory does not grow with the number of items.
    """
    col_indices, items = pd.factorize(np.concatenate(item_sets.to_numpy()), sort=True)
    row_indices = np.repeat(np.arange(len(item_sets)), item_sets.map(len))

    def build_tile(start: int) -> np.ndarray:
        incidence = np.zeros((len(item_sets), min(_TILE_SIZE, len(items) - start)))
        in_tile = (col_indices >= start) & (col_indices < start + _TILE_SIZE)
        incidence[row_indices[in_tile], col_indices[in_tile] - start] = 1
        return incidence

    for row_start in range(0, len(items), _TILE_SIZE):
        transposed = build_tile(row_start).T
        for col_start in range(row_start, len(items), _TILE_SIZE):
            product = np.triu(transposed @ build_tile(col_start), row_start - col_start)
            rows, cols = product.nonzero()
            counts = product[rows, cols].astype("int64")
            yield pd.DataFrame(
                {
                    "item_a": items[row_start + rows],
                    "item_b": items[col_start + cols],
                    "members": counts,
                }
            )
