"""Executor-side shingling, candidate filtering and pair verification for the Jaccard join."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spanlab.llm.arrays import (
    lengths_to_offsets,
    get_segment_indices,
    ranges,
    run_start_mask,
    segment_sums,
)
from spanlab.llm.partenum import PartEnum
from spanlab.llm.words import split_words, hash_ngrams_per_text

# Minimum number of sketch bits per shingle.
SKETCH_BITS = 4

_LINK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


class Shingler:
    """Represents each text as a set of shingles: word n-grams of length ``shingle_words``."""

    def __init__(self, scheme: PartEnum, shingle_words: int):
        if shingle_words < 1:
            raise ValueError(f"shingle_words must be positive, got {shingle_words}")
        self.scheme = scheme
        self.shingle_words = shingle_words

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the text offsets."""
        shingles, offsets = hash_ngrams_per_text(split_words(texts), self.shingle_words)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))

    def digests(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Return the size and 128-bit digest of each shingle set."""
        shingles, offsets = self.sets(texts)
        sets = np.split(shingles, offsets[1:-1])
        return np.diff(offsets), list(map(xxhash.xxh3_128_digest, sets))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets and the text index of each shingle."""
        shingles, offsets = self.sets(texts)
        return shingles, get_segment_indices(np.diff(offsets))

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of all shingle sets and the text index of each signature."""
        return self.scheme.sign(*self.sets(texts))

    def sketches(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
        """Return each set's size and a bitmap sketch in which every shingle toggles one bit.

        The Hamming distance between two sketches is a lower bound on that between their sets.
        Widths are powers of two, so XOR-folding a sketch gives the same set's narrower sketch.
        """
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        widths = 2 ** np.ceil(np.log2(np.maximum(SKETCH_BITS * sizes, 64))).astype(
            np.int64
        )
        starts = lengths_to_offsets(widths)
        text_idx = get_segment_indices(sizes)
        bits = starts[text_idx] + (shingles.view(np.int64) & widths[text_idx] - 1)
        bitmap = np.zeros(starts[-1] // 8, np.uint8)
        np.bitwise_xor.at(bitmap, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        return sizes, list(map(bytes, np.split(bitmap, starts[1:-1] // 8)))

    def screen(self, cell: pa.Table) -> np.ndarray:
        """Return a mask of rows whose ``sketch`` may match a row with another ``component_id``.

        If the rows come from two ``own`` cells, only cross-cell pairs are considered.
        """
        sizes = cell["n_shingles"].to_numpy()
        components = cell["component_id"].to_numpy()
        sketches = [
            np.frombuffer(sketch, np.uint64) for sketch in cell["sketch"].to_pylist()
        ]
        width = min(map(len, sketches))
        folded = np.array(
            [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches]
        ).T
        in_first_cell = cell["own"].to_numpy() == cell["own"][0].as_py()
        left = np.flatnonzero(in_first_cell)
        right = np.flatnonzero(in_first_cell == in_first_cell.all())
        distances = np.zeros((len(left), len(right)), np.int32)
        for words in folded:
            distances += np.bitwise_count(words[left, None] ^ words[right])
        total_sizes = sizes[left, None] + sizes[right]
        distances = np.maximum(distances, np.abs(sizes[left, None] - sizes[right]))
        is_candidate = self.scheme.is_similar(
            (total_sizes - distances) // 2, total_sizes
        )
        is_candidate &= components[left, None] != components[right]
        has_candidate = np.zeros(len(cell), bool)
        has_candidate[left[is_candidate.any(axis=1)]] = has_candidate[
            right[is_candidate.any(axis=0)]
        ] = True
        return has_candidate

    def link(self, cell: pa.Table, all_pairs: bool) -> pa.Table:
        """Return similar pairs of rows that differ in ``component_id``.

        Unless ``all_pairs`` is set, return only the edges needed to merge their components.
        """
        doc_ids = cell["doc_id"].to_pylist()
        components = cell["component_id"].to_numpy().copy()
        shingles, offsets = self.sets(cell["text"])
        shingles = pc.dictionary_encode(shingles).indices.to_numpy()
        sizes = np.diff(offsets)
        doc_freqs = np.bincount(shingles)
        is_shared = doc_freqs[shingles] > 1
        shingles = shingles[is_shared]
        n_shared = segment_sums(is_shared, offsets)
        offsets = lengths_to_offsets(n_shared)
        last_seen_row = np.full(len(doc_freqs), -1)
        edges = []
        for left in np.flatnonzero(n_shared[:-1]).tolist():
            total_sizes = sizes + sizes[left]
            is_candidate = self.scheme.is_similar(
                np.minimum(n_shared, n_shared[left]), total_sizes
            )
            candidates = left + np.flatnonzero(
                (is_candidate & (components != components[left]))[left:]
            )
            if not len(candidates):
                continue
            last_seen_row[shingles[offsets[left] : offsets[left + 1]]] = left
            in_both = (
                last_seen_row[
                    shingles[ranges(offsets[candidates], n_shared[candidates])]
                ]
                == left
            )
            overlaps = segment_sums(in_both, lengths_to_offsets(n_shared[candidates]))
            is_match = self.scheme.is_similar(overlaps, total_sizes[candidates])
            for right, overlap in zip(candidates[is_match], overlaps[is_match]):
                if components[right] != components[left]:
                    if not all_pairs:
                        components[components == components[right]] = components[left]
                    edge = (
                        doc_ids[left],
                        doc_ids[right],
                        overlap / (total_sizes[right] - overlap),
                    )
                    edges.append(dict(zip(_LINK_SCHEMA.names, edge)))
        return pa.Table.from_pylist(edges, _LINK_SCHEMA)
