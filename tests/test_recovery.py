"""Results are unaffected by task retries and do not depend on executor-local storage."""

import pytest
from spanlab.operators.folds import group_kfold
from spanlab.sources.tables import read_table
from tests import plain
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    fail_first_task_attempt,
    spark_settings,
)


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        yield


def test_folds_depend_only_on_files_in_checkpoint_dir(spark, awkward):
    folds = group_kfold(
        fail_first_task_attempt(read_table(spark, awkward.folder, "train_spans"))
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = folds.inputFiles()
    assert files and all(file.startswith(f"file://{checkpoint_dir}/") for file in files)
    assert_same_rows(
        folds.select("essay_id", "kfold"), plain.assign_essay_folds(awkward).items()
    )
