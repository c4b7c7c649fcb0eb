"""Tests for early stopping and best checkpoint selection from validation logs."""

import math

import pytest

from spanlab.execution import create_local_df
from spanlab.operators import checkpoints
from spanlab.operators.checkpoints import select_best_checkpoint
from spanlab.queries.evaluation import BEST_CHECKPOINT_SQL
from spanlab.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan

# The third loss improves by less than the minimum delta, so the fourth is compared with the second.
LOSSES = [1.0, 0.9, 0.8994, 0.8988, 0.95, math.nan, 0.97, 0.98, 0.99, 0.5]
CHECK_SCHEMA = (
    "run_id bigint, fold bigint, step bigint, valid_loss double, logged_at int"
)


@pytest.mark.parametrize(
    "patience, expected",
    [(5, (4, 0.8988, 9, 9)), (1, (2, 0.9, 3, 3)), (6, (10, 0.5, None, 10))],
)
def test_selects_best_checkpoint_for_given_patience(spark, patience, expected):
    rows = [(0, 0, step, loss, 0) for step, loss in enumerate(LOSSES, 1)]
    log_df = create_local_df(spark, rows, CHECK_SCHEMA)
    assert select_best_checkpoint(log_df, patience, block_steps=3).collect() == [
        (0, 0, *expected)
    ]


@pytest.mark.parametrize("checks_per_block", [1, 3, 5, 6, 17])
def test_result_is_independent_of_block_size(spark, awkward, checks_per_block):
    log_df = read_table(spark, awkward.folder, "validation_log")
    result_df = select_best_checkpoint(log_df, block_steps=1500 * checks_per_block)
    assert_same_rows(result_df, awkward.database.sql(BEST_CHECKPOINT_SQL).fetchall())


def test_multilevel_block_merge_matches_sql(spark, awkward, monkeypatch):
    monkeypatch.setattr(checkpoints, "BLOCKS_PER_MERGE", 4)
    log_df = read_table(spark, awkward.folder, "validation_log")
    result_df = select_best_checkpoint(log_df, block_steps=3000)
    assert get_physical_plan(result_df).count("Generate explode") > 5
    assert_same_rows(result_df, awkward.database.sql(BEST_CHECKPOINT_SQL).fetchall())


def test_empty_log_returns_no_checkpoints(spark):
    assert select_best_checkpoint(create_local_df(spark, [], CHECK_SCHEMA)).isEmpty()
