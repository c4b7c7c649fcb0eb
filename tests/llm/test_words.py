"""Tests comparing the vectorized text and array helpers with pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlab.llm.arrays import ByteShuffleCodec, split_key_ranges
from spanlab.llm.frames import compute_text_slices
from spanlab.llm.words import normalize_unicode, split_words, hash_ngrams_per_text
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    pairs = set(zip(values, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(values)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_map_one_to_one_to_hashes(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(
        [word for text in texts for word in words_of(text)], words.hashes()
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngrams_do_not_cross_text_boundaries(texts, n):
    expected = [
        [
            tuple(words[start : start + n])
            for start in range(max(len(words) - n, 0) + bool(words))
        ]
        for words in map(words_of, texts)
    ]
    hashes, offsets = hash_ngrams_per_text(split_words(pa.array(texts, pa.string())), n)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_slices_cover_each_text_exactly_once(texts, size):
    slices = compute_text_slices(pa.array(texts, pa.string()), size)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 9))
def test_byte_shuffle_codec_round_trips_integers(values, n_ranges):
    codec = ByteShuffleCodec()
    values = np.array(values, np.int64)
    assert codec.unpack(codec.pack(values)).tolist() == values.tolist()
    keys = np.sort(values.view(np.uint64))
    chunks = [
        codec.pack_sorted(keys[key_range])
        for _, key_range in split_key_ranges(keys, n_ranges)
    ]
    assert [
        key for chunk in chunks for key in codec.unpack_sorted(chunk).tolist()
    ] == keys.tolist()


def test_normalize_unicode_folds_case_and_replaces_punctuation():
    text = "Größe\xa0«λόγος»—Émile"
    normalized = normalize_unicode(pa.array([text, text.upper(), None])).to_pylist()
    assert normalized == ["grösse  λόγοσ  émile"] * 2 + [None]
