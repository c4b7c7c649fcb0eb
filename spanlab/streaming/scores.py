"""Track the latest scores and daily log loss from a stream of fold model scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, expr, get

from spanlab.execution import run_concurrently
from spanlab.functions.probabilities import log_loss
from spanlab.operators.losses import get_span_labels
from spanlab.operators.scores import SCORE_KEY, validate_scores
from spanlab.schemas import N_CLASSES, SCORE_COLUMNS, TABLE_SCHEMAS
from spanlab.sources.stored_table import StoredTable, indexed_copy
from spanlab.sources.tables import QUARANTINE_DIR
from spanlab.streaming.runner import StreamingJob, deduplicate_stream, start

# The UTC date of ``scored_at``, independent of the session time zone.
UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(scored_at) / 86400)))"


def track_scores(
    scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``scores``: the latest valid row per span and fold. Invalid rows are quarantined."""
    spark = scores.sparkSession
    schema = TABLE_SCHEMAS["span_scores"]
    table = StoredTable(
        spark, f"{folder}/scores", schema, SCORE_KEY, ["scored_at", *SCORE_COLUMNS]
    )
    quarantine_table = StoredTable(
        spark, f"{folder}/{QUARANTINE_DIR}", f"{schema}, reason string"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        validation = validate_scores(batch)
        run_concurrently(
            lambda: table.add(validation.accepted, version),
            lambda: quarantine_table.add(validation.rejected, version),
        )

    return start(scores, folder, table, process_batch, interval)


def track_log_loss(
    scores: DataFrame, spans: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``daily_log_loss``: the count ``n`` and mean ``log_loss`` per fold and UTC day.

    Every valid score for a labelled span is counted, except exact duplicates. Late rows update the
    day they were scored on. Labels are snapshotted from ``spans`` when the job first starts.
    """
    keys = ["fold", "day"]
    schema = "fold bigint, day date, n bigint, log_loss double"
    table = StoredTable(scores.sparkSession, f"{folder}/daily_log_loss", schema, keys)
    label_table = indexed_copy(
        get_span_labels(spans), f"{folder}/labels", "discourse_id"
    )
    loss_by_label = array(
        *(avg(log_loss(SCORE_COLUMNS, label)) for label in range(N_CLASSES))
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        # Pre-aggregate the mean loss for every possible label, so that a repeatedly scored span
        # joins to its label as a single row.
        mean_losses = (
            batch.groupBy("discourse_id", "fold", expr(f"{UTC_DAY_EXPR} AS day"))
            .agg(expr("count(*) AS n"), loss_by_label.alias("loss_by_label"))
            .join(label_table.read(near=batch), "discourse_id")
            .select(*keys, "n", get("loss_by_label", "label").alias("log_loss"))
        )
        daily_groups = mean_losses.unionByName(table.read(before=version)).groupBy(
            *keys
        )
        agg_exprs = expr("sum(n) AS n"), expr("sum(n * log_loss) / sum(n) AS log_loss")
        table.replace(daily_groups.agg(*agg_exprs), version)

    valid_scores = validate_scores(scores).accepted
    return start(
        deduplicate_stream(valid_scores, valid_scores.columns),
        folder,
        table,
        process_batch,
        interval,
    )
