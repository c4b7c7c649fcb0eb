"""Tests for Karmarkar-Karp partitioning and size-balanced shard assignment."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from spanlab.llm import queries, sharding
from spanlab.llm.differencing import partition
from spanlab.llm.sharding import assign_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, spark_settings


def get_shard_sizes(rows: list) -> list[int]:
    """Assert that each shard's slots are contiguous and return the sorted shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return sorted(sum(row.size for row in shard_rows) for shard_rows in shards.values())


def test_partition_matches_known_results():
    """Differencing 8 - 7 and 6 - 5 leaves 4, 1 and 1, for an imbalance of 2; greedy gives 4."""
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition(sizes, [0, 0]), sizes)) == [14, 16]
    assert partition([5, 3, 2], [0, 9, 4]) == [0, 2, 0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1), st.integers(1, 9))
def test_bin_imbalance_is_bounded_by_largest_item(sizes, n_bins):
    assert np.ptp(np.bincount(partition(sizes, [0] * n_bins), sizes, n_bins)) <= max(
        sizes
    )


def test_shard_sizes_match_reference_differencing(spark):
    rng = random.Random(15)
    texts = rng.choices(["é" * size for size in rng.sample(range(9000), 60)], k=150)
    sizes = [n * (len(text.encode()) + 1) for text, n in Counter(texts).items()]
    partials = [np.array([0, 0, 0, size]) for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(partials, key=np.ptp)
        partials.append(np.sort(left + right[::-1]))
    assignments = assign_shards(
        create_documents_df(spark, list(enumerate(texts))), 4
    ).collect()
    assert get_shard_sizes(assignments) == partials[0].tolist()


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(16).sample(range(10**5, 10**6), 403)
    greedy_loads = np.zeros(4)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert 10 * np.ptp(np.bincount(partition(sizes, [0] * 4), sizes)) < np.ptp(
        greedy_loads
    )


@pytest.mark.parametrize("hot_bytes", [60, 900], ids=["filled around", "alone"])
def test_shards_are_balanced_around_hot_key(spark, monkeypatch, hot_bytes):
    monkeypatch.setattr(sharding, "LOT_GROUPS_PER_SHARD", 100)
    rng = random.Random(17)
    rows = [(n, f"{n} " + "é" * int(rng.paretovariate(1.5) * 30)) for n in range(2000)]
    rows += [(n, "h" * hot_bytes) for n in range(2000, 3000)]
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        assignments = assign_shards(create_documents_df(spark, rows), 4).collect()
    assert len({row.shard for row in assignments if row.doc_id >= 2000}) == 1
    shard_sizes = get_shard_sizes(assignments)
    if hot_bytes == 900:
        assert shard_sizes.pop() == 901_000
    assert shard_sizes[-1] - shard_sizes[0] < 80


def test_preserves_columns_and_colocates_groups_on_edge_cases(spark):
    rows = [
        (n, "t" * (n % 40), "en", f"source {n % 7}") for n in range(200)
    ] + make_edge_case_documents()
    docs_df = create_documents_df(spark, rows)
    assignments = assign_shards(docs_df, 5).collect()
    expected = [(*row, len((row[1] or "").encode()) + 1) for row in rows]
    assert_same_rows([(*row[:4], row.size) for row in assignments], expected)
    assert all(
        assignments[0][name] == name
        for name in set(CONFLICTING_COLUMNS) - {"size", "shard", "slot"}
    )
    texts = {row[1] or "" for row in rows}
    assert len({(row.text or "", row.shard) for row in assignments}) == len(texts)
    assert len(get_shard_sizes(assignments)) == 5
    assert_same_rows(
        assign_shards(create_documents_df(spark, rows[::-1]), 5), assignments
    )

    source_shards_df = (
        assign_shards(docs_df, 64, col("source")).select("source", "shard").distinct()
    )
    assert set(Counter(row.source for row in source_shards_df.collect()).values()) == {
        1
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_slot_assignment_for_heavily_duplicated_row_is_split_across_tasks(
    spark, monkeypatch, doc_id
):
    rows = [(n, f"text {n}") if n % 3 else (doc_id, "again") for n in range(1000, 2500)]
    docs_df = create_documents_df(spark, rows)
    baseline = assign_shards(docs_df, 4).collect()
    monkeypatch.setattr(sharding, "PIECE_ROWS", 20)
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        assignments = (
            assign_shards(docs_df, 4).withColumn("task", spark_partition_id()).collect()
        )
    assert_same_rows([row[:-1] for row in assignments], baseline)
    assert len(get_shard_sizes(assignments)) == 4
    assert (
        max(Counter(row.task for row in assignments if row.text == "again").values())
        < 150
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, [])).collect() == []


def test_balanced_shards_query(spark, medium):
    rows = queries.balanced_shards(spark, medium.folder).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in medium["documents"]}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and shard_sizes[-1] - shard_sizes[0] < 20
