"""Join a stream of spans with a stream of essays, regardless of arrival order.

A stream-stream join without a watermark would keep every span in state indefinitely, with all
spans of a hot essay key in one partition. Instead, received essays and spans that arrive before
their essay are appended to tables bucketed by essay id. New spans and new essays each look up only
their matching rows, so a batch never scans the full stream history.
"""

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import run_concurrently
from spanlab.operators.joins import filter_by_keys
from spanlab.operators.samples import attach_context, get_referenced_essays
from spanlab.operators.screening import validate_spans
from spanlab.schemas import ESSAY_SCHEMA, UNLABELLED_COLUMNS, UNLABELLED_SCHEMA
from spanlab.sources.stored_table import StoredTable
from spanlab.sources.tables import QUARANTINE_DIR
from spanlab.streaming.runner import StreamingJob, deduplicate_stream, start

PAIR_SCHEMA = "discourse_id string, essay_id string, prompt string, essay_text string"


def read_pending_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of a :func:`join_span_essay_streams` job whose essay has not arrived."""
    early_span_table, essay_table = _get_join_state_tables(spark, folder)
    pending_spans = filter_by_keys(
        early_span_table.read(), essay_table.read().select("essay_id"), "left_anti"
    )
    return pending_spans.select(*UNLABELLED_COLUMNS)


def join_span_essay_streams(
    spans: DataFrame, essays: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Append each span's prompt and essay to ``pairs`` exactly once, as soon as both have arrived.

    Each essay must be sent only once. Spans that can never be joined go to ``quarantine``.
    """
    spark = spans.sparkSession
    pair_table = StoredTable(spark, f"{folder}/pairs", PAIR_SCHEMA)
    quarantine_table = StoredTable(
        spark, f"{folder}/{QUARANTINE_DIR}", f"{UNLABELLED_SCHEMA}, reason string"
    )
    early_span_table, essay_table = _get_join_state_tables(spark, folder)

    def process_batch(batch: DataFrame, version: int) -> None:
        new_spans = batch.filter("is_span").select(*UNLABELLED_COLUMNS)
        new_essays = batch.filter("NOT is_span").select("essay_id", "essay_text")
        new_ids = new_essays.select("essay_id")
        candidate_spans = new_spans.unionByName(
            filter_by_keys(early_span_table.read(version, near=new_ids), new_ids)
        )
        matched_essays = get_referenced_essays(
            candidate_spans, new_essays.union(essay_table.read(version, near=new_spans))
        )
        rejected_spans = validate_spans(candidate_spans, matched_essays).rejected
        run_concurrently(
            lambda: pair_table.add(
                attach_context(candidate_spans, matched_essays), version
            ),
            lambda: essay_table.add(new_essays, version),
            lambda: early_span_table.add(
                rejected_spans.filter("reason = 'missing_essay'"), version
            ),
            lambda: quarantine_table.add(
                rejected_spans.filter("reason != 'missing_essay'"), version
            ),
        )

    unique_spans = deduplicate_stream(
        spans.select(*UNLABELLED_COLUMNS), ["discourse_id"]
    )
    combined_stream = unique_spans.selectExpr("*", "true AS is_span").unionByName(
        essays.selectExpr("essay_id", "essay_text", "false AS is_span"),
        allowMissingColumns=True,
    )
    return start(combined_stream, folder, pair_table, process_batch, interval)


def _get_join_state_tables(
    spark: SparkSession, folder: str
) -> tuple[StoredTable, StoredTable]:
    early_span_table = StoredTable(
        spark, f"{folder}/early_spans", UNLABELLED_SCHEMA, bucket_by="essay_id"
    )
    return early_span_table, StoredTable(
        spark, f"{folder}/essays", ESSAY_SCHEMA, bucket_by="essay_id"
    )
