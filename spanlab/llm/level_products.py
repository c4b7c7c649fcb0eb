"""Compute contingency tables of count levels for all group pairs using one-hot matrix products.

A term's contribution to the divergence between two groups depends only on its count in each group,
called its *level*. Terms are encoded as rows of a binary matrix ``A`` with one column per (group,
level), so ``A.T @ A`` counts the terms at each pair of levels for each pair of groups. The
contribution is computed once per cell, not per term; most terms are rare and share a few levels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spanlab.llm.arrays import run_start_mask

# Blocks have at most BLOCK_TERMS rows, well below float32's exact integer limit of 2**24. A block
# is halved while it averages over BLOCK_LEVELS levels per group, as happens with frequent terms.
BLOCK_TERMS = 2048
BLOCK_LEVELS = 24
# Number of columns per tile in the matrix multiplication.
TILE_COLUMNS = 1024


class OneHotBlock(NamedTuple):
    """``columns[g, t]`` is term ``t``'s one-hot column for group ``g``; other fields are per column."""

    columns: np.ndarray
    groups: np.ndarray
    shares: np.ndarray

    def tiles(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the one-hot matrix as (column offset, dense tile) pairs."""
        for offset in range(0, len(self.groups), TILE_COLUMNS):
            groups = self.groups[offset : offset + TILE_COLUMNS]
            columns = self.columns[groups[0] : groups[-1] + 1] - offset
            in_tile = (columns >= 0) & (columns < len(groups))
            tile = np.zeros((columns.shape[1], len(groups)), np.float32)
            tile[in_tile.nonzero()[1], columns[in_tile]] = 1
            yield offset, tile


def chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return a term's contribution to the chi-square divergence of frequency ``p`` from ``q``."""
    return (p - q) ** 2 // q


def sum_chi_square_terms(
    terms: np.ndarray, groups: np.ndarray, freqs: np.ndarray, default_freqs: np.ndarray
) -> np.ndarray:
    """Sum the chi-square contributions of all terms for each (row, column) pair of groups.

    The first three arrays are sparse (term, group, relative frequency) entries, where the frequency
    identifies the count level. ``terms`` must ascend from 0 without gaps, ideally from rare to
    frequent. A term missing from a group uses that group's value in ``default_freqs``.
    """
    sums = np.zeros((len(default_freqs),) * 2, np.int64)
    bounds = [
        *np.flatnonzero(run_start_mask(terms // BLOCK_TERMS)).tolist(),
        len(terms),
    ]
    for start, end in zip(bounds, bounds[1:]):
        term_indices = terms[start:end] - terms[start]
        levels = np.repeat(default_freqs[:, None], term_indices[-1] + 1, axis=1)
        levels[groups[start:end], term_indices] = freqs[start:end]
        for block in iter_one_hot_blocks(levels):
            for left, right, n_terms in iter_contingency_tables(block):
                contributions = n_terms * chi_square_term(
                    block.shares[left], block.shares[right]
                )
                pair_indices = block.groups[left] * len(sums) + block.groups[right]
                np.add.at(sums.ravel(), pair_indices, contributions)
    return sums


def iter_one_hot_blocks(levels: np.ndarray) -> Iterator[OneHotBlock]:
    """Split a group-by-term frequency matrix into blocks of terms with few distinct levels."""
    keys, columns = np.unique(
        np.arange(len(levels))[:, None] << 32 | levels, return_inverse=True
    )
    if len(keys) <= BLOCK_LEVELS * len(levels):
        yield OneHotBlock(columns.reshape(levels.shape), keys >> 32, keys & 0xFFFFFFFF)
        return
    for half in np.array_split(levels, 2, axis=1):
        yield from iter_one_hot_blocks(half)


def iter_contingency_tables(
    block: OneHotBlock,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nonzero entries of ``A.T @ A`` as (row indices, column indices, term counts)."""
    for left_offset, left_tile in block.tiles():
        for right_offset, right_tile in block.tiles():
            product = left_tile.T @ right_tile
            left, right = product.nonzero()
            yield left + left_offset, right + right_offset, product[left, right].astype(
                np.int64
            )
