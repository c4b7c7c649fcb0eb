"""Publish model scores as prediction files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, isnull

from spanlab.execution import collect_bounded, materialize, run_concurrently
from spanlab.operators.folds import MAX_FOLDS
from spanlab.operators.scores import (
    average_fold_scores,
    average_scores_for_spans,
    get_latest_scores,
    validate_scores,
)
from spanlab.operators.screening import ValidationResult
from spanlab.sources import csv_files
from spanlab.sources.tables import QUARANTINE_DIR, quarantine_rejected_rows

SUBMISSION = "submission"


def publish_fold_scores(
    scores: DataFrame, output_folder: str, folds: Sequence[int] | None = None
) -> DataFrame:
    """Write the latest scores for ``folds`` (default: all) and read back every fold's file.

    Selected folds with no valid rows are overwritten with empty output; unselected folds are left
    unchanged. All invalid rows go to ``quarantine/scores``.
    """
    validation = validate_scores(scores)
    latest_scores = get_latest_scores(validation.accepted)
    if folds is not None:
        latest_scores = latest_scores.filter(latest_scores.fold.isin(*folds))
    fold_validity = validation.rows.groupBy("fold").agg(bool_or(isnull("reason")))
    has_valid_scores, *_ = run_concurrently(
        lambda: dict(collect_bounded(fold_validity, MAX_FOLDS, "folds")),
        lambda: quarantine_rejected_rows(
            validation, output_folder, f"{QUARANTINE_DIR}/scores"
        ),
        lambda: csv_files.write_fold_predictions(latest_scores, output_folder),
    )
    selected_folds = has_valid_scores if folds is None else folds
    empty_folds = [fold for fold in selected_folds if not has_valid_scores.get(fold)]
    csv_files.write_empty_fold_predictions(
        scores.sparkSession, output_folder, empty_folds
    )
    return csv_files.read_fold_predictions(scores.sparkSession, output_folder)


def publish_ensemble_scores(
    spans: DataFrame, scores: DataFrame, output_folder: str
) -> DataFrame:
    """Write scores averaged across folds to ``submission`` and return them with ``n_folds``.

    Spans with no valid score from any fold are written to the ``unscored`` table.
    """
    ensemble = ValidationResult(
        materialize(average_scores_for_spans(spans, scores).rows)
    )
    run_concurrently(
        lambda: quarantine_rejected_rows(ensemble, output_folder, "unscored"),
        lambda: csv_files.write_predictions(
            ensemble.accepted, output_folder, SUBMISSION
        ),
    )
    return ensemble.accepted


def blend_prediction_files(spark: SparkSession, scoring_folder: str) -> DataFrame:
    """Average the per-fold prediction files in a scoring folder and write its ``submission``."""
    mean_scores = average_fold_scores(
        csv_files.read_fold_predictions(spark, scoring_folder)
    )
    path = csv_files.write_predictions(mean_scores, scoring_folder, SUBMISSION)
    return csv_files.read_predictions(spark, path)
