"""Incrementally upsert uploaded CSV files into a table of current spans."""

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import run_concurrently, session_defaults, get_default_task_count
from spanlab.operators.revisions import PROVENANCE, PROVENANCE_SCHEMA
from spanlab.operators.screening import ValidationResult
from spanlab.schemas import SPAN_SCHEMA
from spanlab.sources.stored_table import StoredTable
from spanlab.sources.tables import QUARANTINE_DIR
from spanlab.sources.uploads import stream_upload_folder, upload_records
from spanlab.streaming.runner import StreamingJob, start

RECORD_SCHEMA = f"{SPAN_SCHEMA}, {PROVENANCE_SCHEMA}"


def watch_upload_folder(
    spark: SparkSession,
    upload_folder: str,
    job_folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Ingest CSV files into a table of current spans as they arrive in ``upload_folder``."""
    return run_upload_ingestion(
        stream_upload_folder(spark, upload_folder), job_folder, interval
    )


def run_upload_ingestion(
    uploads: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Run :func:`track_uploads` until it terminates and return the output table."""
    spark = uploads.sparkSession
    # Cap listing parallelism: by default, a batch of small files starts one listing task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_task_count(
            spark
        )
    }
    with session_defaults(spark, listing_conf):
        return track_uploads(uploads, folder, interval).result()


def track_uploads(
    uploads: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``spans``: each span's latest valid record and valid record count, ``n_records``.

    ``uploads`` is a stream with one row per file. Invalid records go to ``quarantine``.
    """
    spark = uploads.sparkSession
    schema = f"{RECORD_SCHEMA}, n_records bigint"
    table = StoredTable(
        spark,
        f"{folder}/spans",
        schema,
        ["discourse_id"],
        rank=PROVENANCE,
        sums=["n_records"],
    )
    quarantine_table = StoredTable(
        spark,
        f"{folder}/{QUARANTINE_DIR}",
        f"{RECORD_SCHEMA}, raw_fields array<string>, reason string",
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        validation = ValidationResult(batch)
        valid_records = validation.accepted.selectExpr("*", "1L AS n_records")
        run_concurrently(
            lambda: table.add(valid_records, version),
            lambda: quarantine_table.add(validation.rejected, version),
        )

    return start(upload_records(uploads).rows, folder, table, process_batch, interval)
