"""Vectorized word splitting (as byte offsets) and 64-bit hashing for Arrow string columns."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanlab.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
)

SPACE = 0x20
_SINGLE_BYTES = [bytes([value]) for value in range(256)]
# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _SINGLE_BYTES
)
NON_LETTER_TRANSLATION = b"".join(
    b.lower() if b.isalpha() or not b.isascii() else b" " for b in _SINGLE_BYTES
)
PUNCTUATION_TRANSLATION = b"".join(
    b.lower() if b.isalnum() or not b.isascii() else b" " for b in _SINGLE_BYTES
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im ist mit nach nicht sich sie sind über und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous par pas plus pour que qui
    sa se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())


class Words(NamedTuple):
    """Word positions for a batch of texts.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` starts at word ``offsets[t]``.
    ``data`` holds the texts after byte translation, with a space before and after each one.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word, reading it in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            read_uint64_at(self.data, self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunks = read_uint64_at(
            self.data,
            self.starts[word_idx] + chunk_offsets,
            lengths[word_idx] - chunk_offsets,
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            lengths_to_offsets(n_extra_chunks),
        )
        return hashes


def split_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Split each text into words. Null texts produce no words."""
    texts = texts.fill_null("").cast(pa.large_binary())
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    raw_bytes, byte_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(texts, empty, space)
    )
    data = np.frombuffer(
        b"".join([b" ", raw_bytes, b" " * 8]).translate(translation), np.uint8
    )
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, byte_offsets + 1))


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Case-fold all scripts and replace non-ASCII whitespace and punctuation with a space."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\p{L}\p{M}\p{N}]", " ")
    # Sharp s and final sigma do not round-trip through uppercase, so normalize them explicitly.
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(cleaned), "ß", "ss"), "ς", "σ"
    )


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offset. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``n`` is ``data[n:n + 8]`` read as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    return sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position, ignoring text boundaries."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_ngrams].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_ngrams]
    return mix64(hashes)


def hash_ngrams_per_text(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes within each text, and each text's offset into them.

    A text with fewer than ``n`` words is padded to a single n-gram. A text with no words has none.
    """
    counts = words.counts
    padded_counts = np.where(counts > 0, np.maximum(counts, n), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_counts - counts), 0
    )
    n_ngrams = np.maximum(padded_counts - n + 1, 0)
    starts = ranges(lengths_to_offsets(padded_counts)[:-1], n_ngrams)
    return hash_ngrams(padded_hashes, n)[starts], lengths_to_offsets(n_ngrams)
