"""Tests that multi-stage operators return the same rows when each task's first attempt fails."""

import pytest

from spanlab.llm import queries
from spanlab.llm.divergence import audit_sources
from spanlab.llm.exact_dedup import find_exact_duplicates
from spanlab.llm.jaccard_join import drop_near_duplicates
from spanlab.llm.language_model import score_documents
from spanlab.llm.merkle import build_manifest
from spanlab.llm.mixing import plan_mix
from spanlab.llm.packing import pack_documents
from spanlab.llm.sharding import assign_shards
from tests.support import assert_same_rows, fail_first_task_attempt


@pytest.mark.parametrize(
    "operator",
    [
        score_documents,
        find_exact_duplicates,
        drop_near_duplicates,
        assign_shards,
        plan_mix,
        audit_sources,
        pack_documents,
        build_manifest,
    ],
)
def test_task_retries_do_not_change_results(spark, small, operator):
    docs_df = queries.read(spark, small.folder, "documents")
    result_df = operator(fail_first_task_attempt(docs_df))
    assert_same_rows(result_df, operator(docs_df).collect())
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in set(result_df.inputFiles()) - set(docs_df.inputFiles())
    )
