"""Tests for the physical plans chosen when tables are too large to broadcast."""

import re

import pytest
from spanlab.operators.samples import build_model_inputs
from spanlab.plans import fold_file
from spanlab.queries import audit, evaluation, sequences, splits, vectors
from spanlab.sources.tables import read_corpus
from spanlab.training.passes import cached_samples
from tests.support import LARGE_TABLE_SETTINGS, get_physical_plan, spark_settings

# Matches cross joins, row-at-a-time Python UDFs, and single-partition windows or sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoop|BatchEvalPython|(Window|Sort) .*\n.*Exchange SinglePartition"
)


def test_essays_are_tokenized_before_join(spark, awkward):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_physical_plan(
            build_model_inputs(*read_corpus(spark, awkward.folder, "train"))
        )
    above_join, below_join = plan.split("SortMergeJoin")
    assert "essay_text" not in above_join and "Python" not in above_join
    assert below_join.count("ArrowEvalPython") == 2


@pytest.mark.parametrize("query", [audit.duplicate_rows, audit.conflict_rows])
def test_duplicate_texts_are_joined_back_in_one_scan(spark, awkward, query):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_physical_plan(query(spark, awkward.folder))
    assert len(re.findall(r"FileScan parquet \[[^]]*discourse_text", plan)) == 1


def test_fold_file_shuffles_text_only_for_count_and_sort(
    spark, small, tmp_path, monkeypatch
):
    plans = []
    original_write_folds = fold_file.write_folds

    def capture_plan_and_write(df, folder: str) -> str:
        plans.append(get_physical_plan(df))
        return original_write_folds(df, folder)

    monkeypatch.setattr(fold_file, "write_folds", capture_plan_and_write)
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        span_file = f"{small.write_input_folder(tmp_path)}/train.csv"
        fold_file.make_fold_file(spark, span_file, str(tmp_path))
    assert set(re.findall(r"Exchange \w+\((\w+)", plans[0])) == {
        "shuffle_key",
        "_digest",
        "_start",
    }
    assert not re.search(r"Exchange .*\n.*Aggregate.*functions=\[first", plans[0])


def test_salted_join_prunes_unused_columns(spark, awkward):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        span_folds = splits.attach_folds(spark, awkward.folder).select(
            "discourse_id", "kfold"
        )
        assert "discourse_text" not in get_physical_plan(span_folds)


def test_token_states_are_pooled_before_single_shuffle(spark, awkward):
    above_shuffle, below_shuffle = get_physical_plan(
        vectors.attention_pool(spark, awkward.folder)
    ).split("Exchange")
    assert "hidden_state" not in above_shuffle and "MapInArrow" in below_shuffle


@pytest.mark.parametrize(
    "query", [evaluation.log_loss_by_fold, splits.stratified_group_kfold]
)
def test_id_based_queries_prune_text_columns(spark, awkward, query):
    assert "_text" not in get_physical_plan(query(spark, awkward.folder))


def test_training_scan_reads_one_cached_block_per_task(spark):
    with cached_samples(spark.range(0, 100, 1, 50)) as samples:
        above_cache, cached_plan = get_physical_plan(samples._rows).split(
            "InMemoryRelation"
        )
    assert "Coalesce" not in above_cache and "Coalesce 8" in cached_plan
