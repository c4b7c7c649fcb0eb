"""Lookup joins return the same rows as a regular join, without partition skew from hot keys."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from spanlab import execution
from spanlab.execution import is_broadcastable, materialize
from spanlab.operators.joins import filter_by_keys, lookup_join
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    spark_settings,
)

N_ROWS = 60_000


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def essays(spark):
    return spark.range(-1, 5000).selectExpr("id AS essay_id", "id * 2 AS payload")


def create_skewed_spans_df(spark, hot_key: str, hot_id: str = "id"):
    return spark.range(0, N_ROWS, numPartitions=48).selectExpr(
        f"if(id % 2 = 0, {hot_id}, id) AS discourse_id",
        f"if(id % 2 = 0, {hot_key}, id div 9) AS essay_id",
    )


@pytest.mark.parametrize(
    "hot_key, hot_id, how",
    [
        ("-1", "id", "inner"),
        ("-1", "0", "inner"),
        ("-2", "id", "left"),
        ("NULL", "id", "left"),
    ],
    ids=["hot essay", "copies of one span", "hot missing essay", "no essay"],
)
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, essays, hot_key, hot_id, how
):
    spans = create_skewed_spans_df(spark, hot_key, hot_id)
    joined = lookup_join(spans, essays, "essay_id", how=how)
    assert_same_rows(joined, spans.join(essays, "essay_id", how).collect())
    partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < N_ROWS / 4


@pytest.mark.parametrize(
    "threshold, strategy", [("1m", "BroadcastHash"), ("1k", "SortMerge")]
)
def test_lookup_join_broadcasts_only_below_threshold(
    spark, essays, threshold, strategy
):
    spans = create_skewed_spans_df(spark, "-1")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = lookup_join(spans, essays, "essay_id", how="left")
        assert re.search(r"(\w+)Join", get_physical_plan(joined))[1] == strategy
        assert_same_rows(joined, spans.join(essays, "essay_id", "left").collect())


def test_filter_by_keys_avoids_shuffle_for_low_cardinality_keys(spark, essays):
    keys = spark.range(1_000_000).selectExpr("id % 3 AS essay_id")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered = filter_by_keys(essays, keys)
        assert "hashpartitioning" not in get_physical_plan(filtered)
        assert_same_rows(filtered, [(0, 0), (1, 2), (2, 4)])


def test_essays_with_large_in_memory_size_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_LONG_COLUMN_BYTES", 10**6)
    essays = spark.range(200).selectExpr(
        "id AS essay_id", "repeat('word ', 2000) AS essay_text"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        materialized = materialize(essays)
        assert is_broadcastable(
            materialized.select("essay_id")
        ) and not is_broadcastable(materialized)
        assert is_broadcastable(materialize(essays.limit(50)))
