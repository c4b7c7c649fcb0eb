"""Tests for row indexing, sharding and random shuffling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from spanlab.execution import create_local_df
from spanlab.operators import ordering
from spanlab.operators.ordering import (
    assign_equal_shards,
    take_first_rows,
    index_within_groups,
    row_index,
    shuffle_rows,
)
from spanlab.queries import splits
from tests.support import assert_same_rows, fail_first_task_attempt, spark_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs are not sorted in one partition."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_index_restarts_in_each_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(300))
        for _ in range(2000)
    ]
    df = create_local_df(spark, rows, "side string, value int")
    indexed, counts = row_index(df, [desc("value")], within="side")
    expected = [
        (*row, position)
        for side in ("a", "b", None)
        for position, row in enumerate(
            sorted((r for r in rows if r[0] == side), reverse=True)
        )
    ]
    assert_same_rows(indexed, expected)
    assert counts == Counter(side for side, _ in rows)


@pytest.mark.parametrize("n_parts", [1, 24])
def test_row_index_spreads_skewed_sort_key_across_partitions(spark, n_parts):
    df = spark.range(0, 24_000, 1, n_parts).selectExpr("if(id % 2 = 0, 7, id) AS value")
    indexed = row_index(df, ["value"]).rows
    partition_sizes = indexed.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 24_000 / 4
    by_position = sorted((row.row_index, row.value) for row in indexed.collect())
    assert by_position == list(enumerate(sorted(value for _, value in by_position)))


@pytest.mark.parametrize(
    "groups",
    [
        ["if(id % 3 = 0, 'hot', nullif(string(id % 1500), '1'))"],
        ["id"],
        ["0"],
        ["nullif(id % 3, 0)", "binary(string(id % 7))"],
        ["array(double('nan'), 0d, -0d, NULL, 1d)[id % 5]", "timestamp_micros(id % 2)"],
    ],
    ids=["many and a hot one", "all alone", "one", "two columns", "floats and times"],
)
def test_index_within_groups_matches_window_row_number(spark, groups):
    group_cols = [f"group_{n}" for n in range(len(groups))]
    df = (
        spark.range(0, 6000, 1, 3)
        .selectExpr(*groups, "hash(id) % 50")
        .toDF(*group_cols, "value")
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("value"))
    expected = df.withColumn("place", row_number().over(window) - 1)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        indexed = index_within_groups(
            fail_first_task_attempt(df), group_cols, [desc("value")], "place"
        )
    assert indexed.columns == expected.columns
    assert indexed.count() == 6000 and indexed.exceptAll(expected).isEmpty()


def test_index_within_groups_splits_skewed_group_and_collects_only_partition_boundaries(
    spark, monkeypatch
):
    collected = []
    original_carries = ordering._carries
    monkeypatch.setattr(
        ordering,
        "_carries",
        lambda rows: collected.append(rows) or original_carries(rows),
    )
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id % 2 = 0, -1, id div 4) AS essay", "id"
    )
    indexed = index_within_groups(df, ["essay"], ["id"], unique=True)
    partition_sizes = indexed.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 60_000 / 4
    assert len(collected[0]) <= 8
    assert indexed.filter(
        "row_index != if(essay < 0, id div 2, id % 4 div 2)"
    ).isEmpty()


def test_ordering_operators_handle_empty_input(spark):
    empty_df = spark.range(0)
    assert index_within_groups(empty_df, ["id"], ["id"]).isEmpty()
    assert row_index(empty_df, ["id"]).rows.isEmpty()
    assert assign_equal_shards(empty_df, ["id"], 3).isEmpty()
    assert shuffle_rows(empty_df).isEmpty()
    assert take_first_rows(empty_df, ["id"], 5).isEmpty()


@pytest.mark.parametrize("n_rows", [3, 500])
def test_take_first_rows_returns_top_n_in_order(spark, n_rows):
    top_rows = take_first_rows(spark.range(0, n_rows, numPartitions=4), [desc("id")], 5)
    assert top_rows.collect() == list(enumerate(reversed(range(n_rows))))[:5]


@pytest.mark.parametrize("n_rows", [5, 24, 29])
def test_shard_sizes_match_numpy_array_split(spark, n_rows):
    parts = np.array_split(np.arange(n_rows), 12)
    expected = [(n, n, shard) for shard, part in enumerate(parts) for n in part]
    assert_same_rows(assign_equal_shards(spark.range(n_rows), ["id"], 12), expected)


def test_shuffle_returns_permutation_uncorrelated_with_ids(spark, tables):
    rows = splits.shuffle_rows(spark, tables.folder).collect()
    spans = [(span["discourse_id"], span["essay_id"]) for span in tables["train_spans"]]
    assert_same_rows([row[1:] for row in rows], spans)
    assert sorted(row.position for row in rows) == list(range(len(spans)))
    random.Random(0).shuffle(rows)
    for sort_key in (
        lambda row: row[1],
        lambda row: (row[2] is None, row[2] or "", row[1]),
    ):
        positions = [row.position for row in sorted(rows, key=sort_key)]
        assert (
            abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 5 / len(rows) ** 0.5
        )


def test_shuffle_spreads_duplicates_and_is_deterministic_per_seed(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPY_RUN", 64)
    df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS value")
    shuffled = sorted(shuffle_rows(df).collect())
    assert len(shuffled) == 3000
    assert shuffled == sorted(shuffle_rows(df.repartition(5)).collect())
    assert shuffled != sorted(shuffle_rows(df, seed=1).collect())
    duplicates_per_third = Counter(
        position // 1000 for value, position in shuffled if value == -1
    )
    assert all(270 < duplicates_per_third[third] < 400 for third in range(3))
