"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011)."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np

from spanlab.llm.arrays import (
    lengths_to_offsets,
    get_segment_indices,
    ranges,
    run_start_mask,
)

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32
# Upper bounds and scores sum the same weights in different orders, so they can round differently.
ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """Inverted index built from the entries' concatenated term hashes and their lengths.

    Each entry's BM25 score is normalized by its self-match score, so the same threshold applies
    to short and long entries.
    """

    def __init__(
        self, terms: np.ndarray, lengths: np.ndarray, block_size: int = BLOCK_POSTINGS
    ):
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        entries = get_segment_indices(lengths)[term_order]
        postings = np.flatnonzero(run_start_mask(terms) | run_start_mask(entries))
        term_freqs = np.diff(postings, append=len(terms))
        self.entries = entries[postings]
        self.terms, n_postings = np.unique(terms[postings], return_counts=True)
        self.term_offsets = lengths_to_offsets(n_postings)

        idf = np.log1p((len(lengths) - n_postings + 0.5) / (n_postings + 0.5))
        length_norm = (
            K1 * (1 - B + B * lengths * len(lengths) / max(len(terms), 1))[self.entries]
        )
        weights = (
            np.repeat(idf, n_postings)
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm)
        )
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]

        n_blocks = -(-n_postings // block_size)
        starts = np.repeat(self.term_offsets[:-1], n_blocks) + block_size * ranges(
            0, n_blocks
        )
        self.block_offsets = lengths_to_offsets(n_blocks)
        self.block_maxima = np.maximum.reduceat(self.weights, starts)
        self.block_last_entries = np.maximum.reduceat(self.entries, starts)
        self.term_maxima = np.maximum.reduceat(self.weights, self.term_offsets[:-1])

        # Most query terms are absent; a hash-prefix filter rejects them faster than binary search.
        self._shift = 60 - len(self.terms).bit_length()
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[self.terms >> self._shift] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the hashes that are in the index."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[positions]), len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, terms: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each ``(entry, score)`` that reaches ``threshold`` for these distinct term ids."""
        cursors, threshold = [
            _PostingsCursor(self, term) for term in terms
        ], threshold - ROUNDING_TOLERANCE
        while True:
            cursors.sort(key=attrgetter("entry"))
            upper_bounds = accumulate(cursor.maximum for cursor in cursors)
            candidates = (
                c.entry for c, bound in zip(cursors, upper_bounds) if bound >= threshold
            )
            if (pivot := next(candidates, math.inf)) == math.inf:
                return
            active = [cursor for cursor in cursors if cursor.entry <= pivot]
            block_maxima, last_entries = zip(
                *(cursor.block_at(pivot) for cursor in active)
            )
            if sum(block_maxima) < threshold:
                next_entry = (
                    cursors[len(active)].entry
                    if len(active) < len(cursors)
                    else math.inf
                )
                target = min(min(last_entries) + 1, next_entry)
            elif active[0].entry < pivot:
                target = pivot
            else:
                if (
                    score := math.fsum(self.weights[c.position] for c in active)
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active:
                cursor.advance(target)


class _PostingsCursor:
    """Cursor over one term's postings list. ``entry`` is infinite once the list is exhausted."""

    def __init__(self, index: Bm25Index, term: int):
        self._index = index
        self.maximum = index.term_maxima.item(term)
        self.position, self._end = index.term_offsets[term : term + 2].tolist()
        self._block, self._block_end = index.block_offsets[term : term + 2].tolist()
        self.entry = index.entries.item(self.position)

    def block_at(self, entry: int) -> tuple[float, float]:
        """Seek to the block that would contain ``entry``; return its max weight and last entry."""
        last_entries = self._index.block_last_entries
        self._block = bisect_left(last_entries, entry, self._block, self._block_end)
        if self._block == self._block_end:
            return 0.0, math.inf
        return self._index.block_maxima.item(self._block), last_entries.item(
            self._block
        )

    def advance(self, target: float) -> None:
        entries = self._index.entries
        self.position = bisect_left(entries, target, self.position, self._end)
        self.entry = (
            entries.item(self.position) if self.position < self._end else math.inf
        )
