"""Queries that run a streaming job over all available data in a table and read back its output."""

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import new_scratch_path
from spanlab.operators.samples import unpack_ids
from spanlab.plans.scoring import load_stored_weights
from spanlab.queries.evaluation import ROW_LOSS_SQL, SPAN_LABELS_SQL, VALID_SCORES_SQL
from spanlab.sources.tables import read_table, read_table_stream, write_table
from spanlab.streaming.checkpoints import track_checkpoints
from spanlab.streaming.context import join_span_essay_streams, read_pending_spans
from spanlab.streaming.ratings import track_label_conflicts, track_label_counts
from spanlab.streaming.samples import prepare_sample_stream, score_span_stream
from spanlab.streaming.scores import track_log_loss, track_scores


def stream_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running span counts by type and label, ignoring duplicate rows."""
    spans = read_table_stream(spark, tables, "train_spans")
    return track_label_counts(spans, new_scratch_path(spark, "label-counts")).result()


LABEL_COUNTS_SQL = """
SELECT discourse_type, discourse_effectiveness, count(DISTINCT discourse_id) AS n_spans
FROM train_spans WHERE discourse_type IS NOT NULL AND discourse_effectiveness IS NOT NULL
GROUP BY ALL
"""


def stream_label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect label conflicts, regardless of how far apart the conflicting rows arrive."""
    spans = read_table_stream(spark, tables, "train_spans")
    return track_label_conflicts(spans, new_scratch_path(spark, "conflicts")).result()


CONFLICTING_LABELS_SQL = """
SELECT discourse_type, discourse_text,
       list_sort(list(DISTINCT discourse_effectiveness)) AS labels, count(*) AS n_rows
FROM train_spans
WHERE discourse_type IS NOT NULL AND discourse_text IS NOT NULL
  AND discourse_effectiveness IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT discourse_effectiveness) > 1
"""


def stream_attach_context(spark: SparkSession, tables: str) -> DataFrame:
    """Join the span and essay streams, buffering each span until its essay arrives."""
    spans, essays = (
        read_table_stream(spark, tables, name) for name in ("test_spans", "test_essays")
    )
    output_folder = new_scratch_path(spark, "pairs")
    joined = join_span_essay_streams(spans, essays, output_folder).result()
    write_table(read_pending_spans(spark, output_folder), output_folder, "waiting")
    return joined


PAIRED_TEST_SPANS_SQL = r"""
SELECT DISTINCT discourse_id, essay_id, discourse_type || ' ' || discourse_text AS prompt,
       regexp_replace(essay_text, '\r\n?', chr(10), 'g') AS essay_text
FROM test_spans JOIN test_essays USING (essay_id)
WHERE discourse_type != '' AND discourse_text != ''
"""


def stream_prepare_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write model inputs from a stream of labelled spans."""
    spans = read_table_stream(spark, tables, "train_spans")
    essays = read_table(spark, tables, "train_essays")
    job = prepare_sample_stream(spans, essays, new_scratch_path(spark, "samples"))
    return unpack_ids(job.result(), "ids")


def stream_score_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Score a stream of spans, averaging probabilities across all stored fold classifiers."""
    spans = read_table_stream(spark, tables, "test_spans")
    essays = read_table(spark, tables, "test_essays")
    embeddings, heads = load_stored_weights(spark, tables)
    output_folder = new_scratch_path(spark, "predictions")
    return score_span_stream(spans, essays, embeddings, heads, output_folder).result()


def stream_upsert_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest scores per span and fold, handling duplicate and late-arriving rows."""
    scores = read_table_stream(spark, tables, "span_scores")
    return track_scores(scores, new_scratch_path(spark, "scores")).result()


def stream_log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Track each fold model's daily log loss, updating past days when late rows arrive."""
    scores = read_table_stream(spark, tables, "span_scores")
    spans = read_table(spark, tables, "train_spans")
    return track_log_loss(scores, spans, new_scratch_path(spark, "log-loss")).result()


DAILY_LOG_LOSS_SQL = f"""
SELECT fold, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n,
       avg({ROW_LOSS_SQL}) AS log_loss
FROM (SELECT DISTINCT * FROM ({VALID_SCORES_SQL})) JOIN ({SPAN_LABELS_SQL}) USING (discourse_id)
GROUP BY ALL
"""


def stream_best_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """Track the best checkpoint and early stopping per run and fold from the validation log."""
    validation_log = read_table_stream(spark, tables, "validation_log")
    return track_checkpoints(
        validation_log, new_scratch_path(spark, "checkpoints")
    ).result()
