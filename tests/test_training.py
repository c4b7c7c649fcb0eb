"""Tests for model fitting, saving, resuming and scoring."""

import math
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array

from spanlab.execution import create_local_df
from spanlab.training.softmax_head import cross_validate_heads
from tests import plain


class TrainingRun(NamedTuple):
    inputs: str
    output: str
    held_out: list


def get_labelled_vectors(tables) -> list[tuple]:
    """Return (span id, pooled vector, label, fold) for each valid, labelled span."""
    spans = {span["discourse_id"]: span for span in tables["train_spans"]}
    folds = plain.assign_essay_folds(tables)
    return [
        (
            span_id,
            vector.tolist(),
            plain.LABELS[rating],
            folds.get(spans[span_id]["essay_id"], -1),
        )
        for span_id, vector in plain.mean_pool_states(tables).items()
        if (rating := spans.get(span_id, {}).get("discourse_effectiveness"))
        in plain.LABELS
    ]


def fit_and_score_with_mllib(
    spark, train_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    def create_features_df(rows):
        df = create_local_df(
            spark, rows, "id string, pooled array<double>, label int, kfold int"
        )
        return df.coalesce(1).withColumn("features", array_to_vector("pooled"))

    estimator = LogisticRegression(
        family="multinomial",
        regParam=0.001,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    )
    predictions = estimator.fit(create_features_df(train_rows)).transform(
        create_features_df(eval_rows)
    )
    rows = predictions.select("id", "label", vector_to_array("probability")).collect()
    return [(span_id, label, *scores) for span_id, label, scores in rows]


def test_log_loss_is_null_for_empty_validation_fold_or_missing_training_class(spark):
    rows = [([0.0], 0, 0), ([1.0], 1, 0), ([2.0], 2, 0), ([0.5], 0, 1), ([1.5], 1, 1)]
    samples = create_local_df(spark, rows, "pooled array<double>, label int, kfold int")
    report = sorted(cross_validate_heads(samples, width=1, n_folds=3).collect())
    assert [row[:3] for row in report] == [(0, 2, 3), (1, 3, 2), (2, 5, 0)]
    assert [row.log_loss is None for row in report] == [True, False, True]
