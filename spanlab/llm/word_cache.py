"""Tokenize a stream of texts with a ``tokenizers`` vocabulary, caching token IDs per word.

Byte-level BPE pre-tokenizes text into runs of letters, digits, symbols and whitespace, and tokens
never cross those boundaries. Texts are split wherever a small set of known characters guarantees a
boundary, and each distinct word is tokenized the first time a task sees it. Splitting is skipped
for other tokenizer types and for texts that contain an added token.

The cache is a direct-mapped hash table with vectorized lookups. A hit requires an exact match with
the word in the slot, so hash collisions cost time but never produce incorrect IDs.
"""

import json
import os
import re
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spanlab.functions.ragged import RaggedArray, read_lists
from spanlab.llm.arrays import mix64, lengths_to_offsets, ranges
from spanlab.llm.words import read_uint64_at, to_utf8_buffer

# The cache is reset when it exceeds this size. Each entry counts as its text plus ENTRY_BYTES of
# overhead, which also limits the load factor to 1/8.
CACHE_BYTES = 2**27
ENTRY_BYTES = 128
SLOT_BITS = 23
# Two-byte Latin and Cyrillic letters, which are classified as letters in every Unicode version.
TWO_BYTE_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)]))
)

_LETTER_RUN_PATTERN = re.compile(f" ?[{ascii_letters}{TWO_BYTE_LETTERS}]*")


def _is_word_boundary(before: bytes, after: bytes) -> bool:
    if before.isalpha():
        return after.isascii() and not after.isalpha()
    if before.isdigit():
        return after.isascii() and not after.isdigit()
    return b"!" <= before <= b"~" and after in b" \t\n\r"


_SINGLE_BYTES = [bytes([value]) for value in range(256)]
# Both lookup tables are indexed by two adjacent bytes read as a little-endian uint16.
_IS_WORD_BOUNDARY = np.array(
    [
        _is_word_boundary(before, after)
        for after in _SINGLE_BYTES
        for before in _SINGLE_BYTES
    ]
)
_IS_TWO_BYTE_LETTER = np.isin(
    np.arange(2**16), np.frombuffer(TWO_BYTE_LETTERS.encode(), "<u2")
)
_IS_BOUNDARY_AFTER_LETTER = _IS_WORD_BOUNDARY[ord("a") :: 256]


def id_type(vocabulary: bytes, *extra_ids: int) -> np.dtype:
    """Return the smallest little-endian dtype that fits the vocabulary's IDs and ``extra_ids``."""
    max_id = max(*Tokenizer.from_buffer(vocabulary).get_vocab().values(), *extra_ids)
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


class CachingTokenizer:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, vocabulary: bytes, kind: np.dtype):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._kind = kind
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_added_word = any(map(_LETTER_RUN_PATTERN.fullmatch, self._added))
        self._may_cut = _is_plain_byte_level(self._tokenizer) and not has_added_word
        if self._may_cut:
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            alphabet = f" {ascii_letters}{TWO_BYTE_LETTERS}"
            self._spelling = {ord(char): pre_tokenize(char)[0][0] for char in alphabet}
            self._merge = self._tokenizer.model.tokenize
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text. Null texts produce no tokens."""
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        entry_indices = self._entries_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[entry_indices]
        lengths = self._offsets[entry_indices + 1] - starts
        return RaggedArray(
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return a flat array of words and the index of each text's first word."""
        data, byte_offsets = to_utf8_buffer(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._may_cut and len(data) > 1:
            byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            is_start[1:-1] = _IS_WORD_BOUNDARY[byte_pairs]
            multibyte_pos = np.flatnonzero(data[:-2] >= 0xC0)
            is_start[multibyte_pos + 2] = (
                _IS_TWO_BYTE_LETTER[byte_pairs[multibyte_pos]]
                & _IS_BOUNDARY_AFTER_LETTER[data[multibyte_pos + 2]]
            )
            raw_bytes = data.tobytes()
            for token in (
                token for token in self._added if token.encode() in raw_bytes
            ):
                for text_idx in np.flatnonzero(
                    pc.match_substring(texts, token).fill_null(False)
                ):
                    is_start[byte_offsets[text_idx] : byte_offsets[text_idx + 1]] = (
                        False
                    )
        is_start[byte_offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = pa.py_buffer(starts), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers)
        return words, np.searchsorted(starts, byte_offsets)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index for each of the distinct ``words``, inserting any misses."""
        if self._n_bytes > CACHE_BYTES:
            self._forget()
        slots = _hash_to_slots(words)
        entry_indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._entries.take(entry_indices), words))
        self._slots[slots[misses]] = entry_indices[misses] = np.arange(
            len(misses)
        ) + len(self._entries)
        self._entries = pa.concat_arrays(
            [self._entries, new_entries := words.take(misses)]
        )
        new_words = new_entries.to_numpy(zero_copy_only=False).tolist()
        self._n_bytes += sum(map(len, new_words)) + ENTRY_BYTES * len(new_words)

        id_list_type = pa.list_(pa.from_numpy_dtype(self._kind))
        ids, offsets = read_lists(
            pa.array(list(map(self._ids_of, new_words)), id_list_type)
        )
        self._offsets = np.append(self._offsets, offsets[1:] + self._offsets[-1])
        self._ids = np.append(self._ids, ids)
        return entry_indices

    def _ids_of(self, word: str) -> list[int]:
        """Return the token IDs of a word.

        A run of letters cannot be split further, so it skips pre-tokenization, the costliest step.
        """
        if self._may_cut and _LETTER_RUN_PATTERN.fullmatch(word):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        """Reset the cache. Free slots point to entry 0, an empty sentinel that matches no word."""
        self._slots = np.zeros(2**SLOT_BITS, np.int32)
        self._entries, self._n_bytes = pa.array([""], pa.large_string()), 0
        self._ids, self._offsets = np.empty(0, self._kind), np.zeros(2, np.int64)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each word to a cache slot by hashing its length and its first and last eight bytes."""
    data, byte_offsets = to_utf8_buffer(words)
    padded = np.pad(data, (0, 8))
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    prefix = read_uint64_at(padded, starts, lengths)
    suffix = read_uint64_at(padded, np.maximum(byte_offsets[1:] - 8, starts), lengths)
    return (
        mix64(mix64(prefix) + suffix + lengths.astype(np.uint64)) >> (64 - SLOT_BITS)
    ).astype(np.intp)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    settings = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return all(settings.get(name) == value for name, value in expected.items())
