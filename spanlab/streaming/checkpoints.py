"""Track best checkpoints and early stopping from the validation logs of active training runs."""

from pyspark.sql import DataFrame

from spanlab import defaults
from spanlab.operators.checkpoints import (
    EVAL_KEY,
    FIT_KEY,
    select_best_checkpoint,
    get_latest_evaluations,
)
from spanlab.operators.joins import lookup_join, materialize_with_stats
from spanlab.schemas import TABLE_SCHEMAS
from spanlab.sources.stored_table import StoredTable
from spanlab.streaming.runner import StreamingJob, start

DECISION_SCHEMA = (
    "run_id bigint, fold bigint, best_step bigint, best_loss double, stop_step bigint, "
    "n_checks bigint"
)


def track_checkpoints(
    validation_log: DataFrame,
    folder: str,
    patience: int = defaults.PATIENCE,
    min_gain: float = defaults.MIN_GAIN,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain ``decisions``: the best checkpoint and early stopping step per run and fold.

    A late or corrected step can reverse a stop decision, so all evaluations are retained, in the
    ``checks`` table rather than in one state row per fit. Each batch reads and recomputes only the
    affected runs.
    """
    spark = validation_log.sparkSession
    schema = TABLE_SCHEMAS["validation_log"]
    order_by = ["logged_at", "-valid_loss"]
    evaluations = StoredTable(
        spark, f"{folder}/checks", schema, EVAL_KEY, order_by, bucket_by="run_id"
    )
    decisions = StoredTable(spark, f"{folder}/decisions", DECISION_SCHEMA, FIT_KEY)

    def process_batch(batch: DataFrame, version: int) -> None:
        evaluations.add(get_latest_evaluations(batch), version)
        affected_evals = lookup_join(
            evaluations.read(near=batch),
            materialize_with_stats(batch.select(*FIT_KEY).distinct()),
            *FIT_KEY,
        )
        decisions.add(
            select_best_checkpoint(affected_evals, patience, min_gain), version
        )

    return start(validation_log, folder, decisions, process_batch, interval)
