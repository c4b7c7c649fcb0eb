"""Tests for packing: tree-based first fit against a linear search, and token IDs against the uncached tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from spanlab.llm import queries, word_cache
from spanlab.llm.first_fit import pack
from spanlab.llm.packing import PackingConfig, pack_documents, pack_sequences
from spanlab.llm.word_cache import CachingTokenizer, id_type
from spanlab.sources.vocabulary_files import read_vocabulary_file
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

BYTE_LEVEL_VOCABULARY = PackingConfig().vocabulary
FRAGMENTS = [*"aZ7 .'\n\t\r\x0b\x1c\x7f\0éß×я中\xa0\u2003²"]
FRAGMENTS += ["'s", "'ll", "  ", "the", "<|endoftext|>"]


@cache
def tokenizers(name: str) -> tuple[Tokenizer, CachingTokenizer]:
    content = read_vocabulary_file(name)
    return Tokenizer.from_buffer(content), CachingTokenizer(content, id_type(content))


def reference_token_ids(
    text: str | None, name: str = BYTE_LEVEL_VOCABULARY
) -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def group_by_sequence(pieces: list, capacity: int = 1024) -> dict[int, list]:
    """Group pieces by sequence ID in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_pack_matches_linear_first_fit_decreasing(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = (
            bin_ for bin_ in bins if sum(piece[2] for piece in bin_) + sizes[item] <= 20
        )
        if (bin_ := next(candidate_bins, None)) is None:
            bins.append(bin_ := [])
        bin_.append((item, 0, sizes[item]))
    assert pack(sizes, 20) == bins


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 70) | st.just(11), max_size=60),
    st.sampled_from([0, 0.05, 0.3]),
)
def test_splitting_items_preserves_all_units_and_bounds_waste(sizes, max_waste):
    bins = pack(sizes, 20, max_waste)
    units = [
        (item, start + n)
        for bin_ in bins
        for item, start, size in bin_
        for n in range(size)
    ]
    assert sorted(units) == [
        (item, n) for item, size in enumerate(sizes) for n in range(size)
    ]
    assert all(0 < sum(piece.length for piece in bin_) <= 20 for bin_ in bins)
    assert 20 * len(bins) - sum(sizes) <= max(max_waste * 20 * len(bins) + 1e-9, 19)


@pytest.mark.parametrize("name", [BYTE_LEVEL_VOCABULARY, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_caching_tokenizer_matches_reference(name, texts):
    ids, offsets = tokenizers(name)[1].encode(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 20_000)
    tokenizer = tokenizers(BYTE_LEVEL_VOCABULARY)[1]
    rng = random.Random(1)
    for text in (generate_text(rng, 100) for _ in range(20)):
        assert tokenizer.encode(
            pa.array([text])
        ).values.tolist() == reference_token_ids(text)
        assert len(tokenizer._entries) < 300


@pytest.mark.parametrize("slot_bits", [1, word_cache.SLOT_BITS])
def test_cache_slot_collisions_preserve_token_ids(monkeypatch, slot_bits):
    monkeypatch.setattr(word_cache, "SLOT_BITS", slot_bits)
    content = read_vocabulary_file(BYTE_LEVEL_VOCABULARY)
    rng = random.Random(4)
    tokenizer = CachingTokenizer(content, id_type(content))
    similar_words = [f"beginning{middle}andtheending" for middle in "abcdef"]
    for _ in range(20):
        text = " ".join([generate_text(rng, 30), *rng.choices(similar_words, k=4)])
        assert tokenizer.encode(
            pa.array([text])
        ).values.tolist() == reference_token_ids(text)


def test_edge_case_documents_can_be_reconstructed_from_pieces(spark):
    rows = make_edge_case_documents() + [(1, "a" + " a" * 1022), (2, "a" + " a" * 1023)]
    pieces = pack_documents(
        create_documents_df(spark, rows), PackingConfig(group_bytes=2**18)
    ).collect()
    group_by_sequence(pieces)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece), piece.start)
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text, *_ in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *t) for doc_id, ids in tokenized_docs for t in enumerate(ids)
    )
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_sequences_concatenate_pieces_and_append_padding(spark):
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, rng.randint(1, 60))) for n in range(300)]
    )
    config = PackingConfig(capacity=48, pad_id=70_000, max_padding=1, group_bytes=1000)
    pieces_by_sequence = group_by_sequence(
        pack_documents(docs_df, config).collect(), 48
    )
    assert all(
        piece.start % 48 == 0
        for pieces in pieces_by_sequence.values()
        for piece in pieces
    )
    expected = []
    for sequence_id, pieces in pieces_by_sequence.items():
        ids = [token for piece in pieces for token in unpack_token_ids(piece)]
        padded_ids = (
            ids if len(ids).bit_count() == 1 else ids + [70_000] * (48 - len(ids))
        )
        doc_ids_and_offsets = [piece.doc_id for piece in pieces], [
            piece.offset for piece in pieces
        ]
        expected.append(
            (
                sequence_id,
                np.array(padded_ids, "<u4").tobytes(),
                len(ids),
                *doc_ids_and_offsets,
            )
        )
    assert len({len(row[1]) for row in expected}) > 1
    assert_same_rows(pack_sequences(docs_df.repartition(5), config), expected)


def test_duplicates_just_over_half_capacity_pack_tightly_without_skew(spark):
    docs_df = create_documents_df(spark, [(1, "a" + " a" * 511)] * 3000)
    pieces_df = pack_documents(docs_df, PackingConfig(group_bytes=2**17))
    assert get_physical_plan(pieces_df).count("Exchange") == 1
    partition_sizes = (
        pieces_df.groupBy(spark_partition_id()).agg(F.sum("length")).collect()
    )
    assert sum(size for _, size in partition_sizes) == 3000 * 513
    assert max(size for _, size in partition_sizes) < 3000 * 513 / 3
    assert (
        len(group_by_sequence(pieces_df.drop("ids").collect())) * 1024
        < 1.02 * 3000 * 513
    )


def test_packed_pieces_query_covers_all_tokens_with_little_padding(spark, medium):
    pieces = queries.packed_pieces(spark, medium.folder).collect()
    token_ids_by_doc = {
        row["doc_id"]: [*reference_token_ids(row["text"]), 0]
        for row in medium["documents"]
    }
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    assert token_counts.total() >= 0.995 * 1024 * len(group_by_sequence(pieces))
