"""Test that chunk-based deduplication groups texts if and only if they are identical."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from spanlab.llm import exact_dedup, queries
from spanlab.llm.exact_dedup import Chunker, distinct_chunks, find_exact_duplicates
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(8, 16, 64, id_bytes=1)])
def test_groups_only_identical_texts(spark, chunker):
    rng = random.Random(2)
    text_a = generate_text(rng, 900)
    text_b = generate_text(rng, 900)
    variants = [
        text_a,
        text_a + " ",
        text_a.upper(),
        text_a[:-1],
        text_a + text_b,
        text_b + text_a,
        text_a * 2,
        "é",
        "é",
    ]
    texts = variants + [f"{n:04d}" for n in range(400)]
    rows = [(n, rng.choice(texts)) for n in range(600)] + list(
        enumerate(variants * 2, 600)
    )
    rows += (
        [(n, text_b) for n in range(700, 1000)]
        + [(None, text_b)]
        + make_edge_case_documents()
    )
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0]))[
        ::-1
    ]:
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for n, doc_id in enumerate(ids)
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, rows), chunker)
    assert_same_rows(result_df.drop("n_chunks"), expected)


def test_chunk_boundaries_are_content_defined():
    text = generate_text(random.Random(3), 20_000)
    chunker = Chunker()
    texts = [text, None, "A new beginning. " + text, "\0" * 3000, "x" * 20_000]
    chunked_texts = list(chunker.cut(pa.array(texts)))
    assert [b"".join(chunks).decode() for chunks in chunked_texts] == [
        text or "" for text in texts
    ]
    sizes = [len(chunk) for chunks in chunked_texts for chunk in chunks[:-1]]
    assert chunker.min_bytes <= min(sizes) and max(sizes) <= chunker.max_bytes
    assert (
        len(chunked_texts[0]) > 50
        and len(set(chunked_texts[2]) - set(chunked_texts[0])) <= 2
    )


def test_shared_passage_is_stored_once(spark):
    passage = generate_text(random.Random(4), 20_000)
    docs_df = create_documents_df(
        spark, [(n, f"Opening {n}. {passage}") for n in range(9)]
    )
    assert sum(
        len(row.content) for row in distinct_chunks(docs_df).collect()
    ) < 1.5 * len(passage)


@pytest.mark.parametrize(
    "max_bits, most", [(exact_dedup.MAX_BITMAP_BITS, 0.1), (64, 1)]
)
def test_shuffles_only_duplicate_chunks_until_bitmap_saturates(
    spark, monkeypatch, max_bits, most
):
    rng, verified_sizes = random.Random(5), []
    texts = [generate_text(rng, 500) for _ in range(600)]

    def distinct_chunks_spy(*args, **kwargs):
        chunks_df = distinct_chunks(*args, **kwargs)
        verified_sizes.extend(len(row.content) for row in chunks_df.collect())
        return chunks_df

    monkeypatch.setattr(exact_dedup, "MAX_BITMAP_BITS", max_bits)
    monkeypatch.setattr(exact_dedup, "distinct_chunks", distinct_chunks_spy)
    result_df = find_exact_duplicates(
        create_documents_df(spark, list(enumerate(texts + texts[:30])))
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id"), [(n,) for n in range(30)]
    )
    assert (
        sum(map(len, texts[:30])) <= sum(verified_sizes) <= most * sum(map(len, texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium):
    result_df = queries.exact_duplicates(spark, medium.folder)
    assert_matches_sql(
        result_df, queries.EXACT_DUPLICATES_SQL, medium.folder, "documents"
    )
