"""Queries for publishing predictions, computing losses and selecting the best checkpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from spanlab.execution import run_concurrently, new_scratch_path
from spanlab.functions.probabilities import log_loss
from spanlab.operators import checkpoints, losses, scores
from spanlab.operators.folds import attach_essay_folds, group_kfold
from spanlab.plans.publishing import publish_ensemble_scores, publish_fold_scores
from spanlab.plans.scoring import predict_head_probabilities, load_stored_weights
from spanlab.queries.audit import CONFLICT_ROWS_SQL, DUPLICATE_ROWS_SQL, LABEL_SQL
from spanlab.queries.vectors import FORWARD_PASSES_SQL
from spanlab.schemas import SCORE_COLUMNS
from spanlab.sources.tables import read_corpus, read_table

VALID_SCORES_SQL = """
SELECT * FROM span_scores
WHERE isfinite(ineffective) AND isfinite(adequate) AND isfinite(effective)
  AND least(ineffective, adequate, effective) >= 0 AND ineffective + adequate + effective > 0
"""

CURRENT_SCORES_SQL = f"""
SELECT * FROM ({VALID_SCORES_SQL})
QUALIFY row_number() OVER (PARTITION BY discourse_id, fold
                           ORDER BY (scored_at, ineffective, adequate, effective) DESC) = 1
"""

SPAN_LABELS_SQL = f"""
SELECT DISTINCT discourse_id, discourse_type, {LABEL_SQL} AS label
FROM train_spans WHERE label IS NOT NULL
"""

CLIPPED_SQL = (
    "[least(greatest(p, 1e-15), 1 - 1e-15) FOR p IN [ineffective, adequate, effective]]"
)
ROW_LOSS_SQL = f"-ln(({CLIPPED_SQL})[label + 1] / list_sum({CLIPPED_SQL}))"

SCORE_LOSSES_SQL = f"""
SELECT *, {ROW_LOSS_SQL} AS row_loss
FROM ({CURRENT_SCORES_SQL}) JOIN ({SPAN_LABELS_SQL}) USING (discourse_id)
"""


def write_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Write the latest valid scores as CSV partitioned by fold, and read them back."""
    raw_scores = read_table(spark, tables, "span_scores")
    return publish_fold_scores(raw_scores, new_scratch_path(spark, "predictions"))


FOLD_PREDICTIONS_SQL = f"""
SELECT fold, discourse_id, ineffective, adequate, effective FROM ({CURRENT_SCORES_SQL})
"""


def assemble_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the scores for every test span and fold, including pairs not yet scored."""
    spans = read_table(spark, tables, "test_spans")
    return scores.assemble_predictions(spans, read_table(spark, tables, "span_scores"))


ASSEMBLE_PREDICTIONS_SQL = f"""
SELECT discourse_id, fold, scored_at IS NOT NULL AS scored, ineffective, adequate, effective
FROM (SELECT DISTINCT discourse_id, unnest((SELECT list(DISTINCT fold) FROM span_scores)) AS fold
      FROM test_spans)
LEFT JOIN ({CURRENT_SCORES_SQL}) USING (discourse_id, fold)
"""


def average_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Average the scores across folds and write a single ensemble prediction file."""
    spans = read_table(spark, tables, "test_spans")
    raw_scores = read_table(spark, tables, "span_scores")
    return publish_ensemble_scores(spans, raw_scores, new_scratch_path(spark, "blend"))


AVERAGE_FOLD_PREDICTIONS_SQL = f"""
SELECT discourse_id, count(*)::INT AS n_folds, avg(ineffective / total) AS ineffective,
       avg(adequate / total) AS adequate, avg(effective / total) AS effective
FROM (SELECT *, ineffective + adequate + effective AS total FROM ({CURRENT_SCORES_SQL}))
SEMI JOIN test_spans USING (discourse_id) GROUP BY discourse_id
"""


def log_loss_by_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each fold model's log loss from its stored scores and the true labels."""
    return losses.mean_log_loss(
        losses.compute_score_losses(*_read_scores_and_spans(spark, tables)), "fold"
    )


LOG_LOSS_BY_FOLD_SQL = f"""
SELECT fold, count(*) AS n, avg(row_loss) AS log_loss FROM ({SCORE_LOSSES_SQL}) GROUP BY ALL
"""


def log_loss_by_stratum(spark: SparkSession, tables: str) -> DataFrame:
    """Compute log loss by span type and true label for error analysis."""
    latest_scores, spans = _read_scores_and_spans(spark, tables)
    row_losses = losses.compute_score_losses(
        latest_scores, spans.dropna(subset="discourse_type"), "discourse_type"
    )
    return losses.mean_log_loss(row_losses, "discourse_type", "label")


LOG_LOSS_BY_STRATUM_SQL = f"""
SELECT discourse_type, label, count(*) AS n, avg(row_loss) AS log_loss
FROM ({SCORE_LOSSES_SQL}) WHERE discourse_type IS NOT NULL GROUP BY ALL
"""


def log_loss_on_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute log loss separately for label conflicts, other duplicates and unique spans."""
    return losses.log_loss_by_text_kind(*_read_scores_and_spans(spark, tables))


LOG_LOSS_ON_CONFLICTS_SQL = f"""
SELECT kind, count(*) AS n, avg(row_loss) AS log_loss
FROM (SELECT row_loss, CASE
          WHEN discourse_id IN (SELECT discourse_id FROM ({CONFLICT_ROWS_SQL})) THEN 'conflict'
          WHEN discourse_id IN (SELECT discourse_id FROM ({DUPLICATE_ROWS_SQL})) THEN 'duplicate'
          ELSE 'unique' END AS kind
      FROM ({SCORE_LOSSES_SQL}))
GROUP BY ALL
"""


def cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each fold's training loss from raw logits and from logits averaged across heads."""
    return _mean_forward_pass_losses(spark, tables, ["fold"], ["loss", "loss_of_mean"])


FORWARD_PASS_LOSSES_SQL = f"""
WITH passes AS (
    SELECT *, [exp(x - list_max(mean_logits)) FOR x IN mean_logits] AS odds
    FROM ({FORWARD_PASSES_SQL}) JOIN ({SPAN_LABELS_SQL}) USING (discourse_id))
SELECT fold, batch_id, label,
       list_avg([ln(list_sum([exp(x - list_max(h)) FOR x IN h])) + (list_max(h) - h[label + 1])
                 FOR h IN heads]) AS loss,
       ln(list_sum(odds)) + (list_max(mean_logits) - mean_logits[label + 1]) AS loss_of_mean,
       odds[1] / list_sum(odds) AS ineffective, odds[2] / list_sum(odds) AS adequate,
       odds[3] / list_sum(odds) AS effective
FROM passes
"""

CROSS_ENTROPY_SQL = f"""
SELECT fold, count(*) AS n, avg(loss) AS loss, avg(loss_of_mean) AS loss_of_mean
FROM ({FORWARD_PASS_LOSSES_SQL}) GROUP BY fold
"""


def batch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean training loss and log loss for each batch of forward passes."""
    return _mean_forward_pass_losses(
        spark, tables, ["fold", "batch_id"], ["loss", "mll"]
    )


BATCH_METRICS_SQL = f"""
SELECT fold, batch_id, count(*) AS n, avg(loss) AS loss, avg({ROW_LOSS_SQL}) AS mll
FROM ({FORWARD_PASS_LOSSES_SQL}) GROUP BY fold, batch_id
"""


def evaluate_stored_heads(spark: SparkSession, tables: str) -> DataFrame:
    """Score the raw labelled spans and compute each stored classifier's log loss on each fold."""
    spans, essays = read_corpus(spark, tables, "train")
    weights, folds = run_concurrently(
        lambda: load_stored_weights(spark, tables), lambda: group_kfold(spans)
    )
    predictions = predict_head_probabilities(
        spans, attach_essay_folds(essays, folds), *weights
    )
    row_losses = predictions.withColumn("log_loss", log_loss(SCORE_COLUMNS, "label"))
    return losses.mean_log_loss(row_losses, "fold", "kfold")


def best_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Select the best checkpoint and early stopping step for each logged run and fold."""
    return checkpoints.select_best_checkpoint(
        read_table(spark, tables, "validation_log")
    )


BEST_CHECKPOINT_SQL = """
WITH RECURSIVE entries AS (
    SELECT *, if(isfinite(valid_loss), valid_loss, NULL) AS loss FROM validation_log
    QUALIFY row_number() OVER (PARTITION BY run_id, fold, step ORDER BY logged_at DESC, loss) = 1),
checks AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold ORDER BY step) - 1 AS n_checks
    FROM entries),
walk AS (
    SELECT DISTINCT run_id, fold, NULL::BIGINT AS best_step, NULL::DOUBLE AS best_loss,
           NULL::BIGINT AS stop_step, 0::BIGINT AS n_checks, 0 AS misses
    FROM checks
    UNION ALL
    SELECT run_id, fold, if(better, step, best_step), if(better, loss, best_loss),
           if(NOT better AND misses = 4, step, NULL), n_checks + 1, if(better, 0, misses + 1)
    FROM (SELECT *, loss IS NOT NULL AND (best_loss IS NULL OR loss <= best_loss - 0.001) AS better
          FROM walk JOIN checks USING (run_id, fold, n_checks) WHERE stop_step IS NULL))
SELECT * EXCLUDE (misses) FROM walk
QUALIFY n_checks = max(n_checks) OVER (PARTITION BY run_id, fold)
"""


def rank_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Rank training runs by fold count, then by mean validation loss of their best checkpoints."""
    return checkpoints.rank_runs(best_checkpoint(spark, tables))


RANK_RUNS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY n_folds DESC, round(cv_loss, 9), run_id) - 1 AS position
FROM (SELECT run_id, count(*)::INT AS n_folds, avg(best_loss) AS cv_loss,
             max(best_loss) AS worst_loss
      FROM ({BEST_CHECKPOINT_SQL}) WHERE best_loss IS NOT NULL GROUP BY run_id)
"""


def _read_scores_and_spans(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    latest_scores = scores.get_latest_valid_scores(
        read_table(spark, tables, "span_scores")
    )
    return latest_scores, read_table(spark, tables, "train_spans")


def _mean_forward_pass_losses(
    spark: SparkSession, tables: str, by: list[str], measures: list[str]
) -> DataFrame:
    row_losses = losses.compute_forward_pass_losses(
        read_table(spark, tables, "head_logits"),
        read_table(spark, tables, "train_spans"),
    )
    mean_exprs = (avg(name).alias(name) for name in measures)
    return row_losses.groupBy(*by).agg(expr("count(*) AS n"), *mean_exprs)
