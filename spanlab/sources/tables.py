"""Read and write Parquet tables: the inputs in ``TABLE_SCHEMAS`` and job outputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import (
    MAX_TASK_BYTES,
    SHUFFLE_CLEANUP,
    TEXT_CODEC,
    session_defaults,
)
from spanlab.operators.screening import ValidationResult
from spanlab.schemas import TABLE_SCHEMAS
from spanlab.sources import filesystem

log = logging.getLogger(__name__)

QUARANTINE_DIR = "quarantine"
IDS_PER_ROW_GROUP = 2**22
# Each task keeps one writer open per output partition to avoid sorting padded batches by partition.
BATCH_WRITE_SETTINGS = SHUFFLE_CLEANUP | {
    "spark.sql.maxConcurrentOutputFileWriters": 16
}


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_corpus(
    spark: SparkSession, folder: str, split: str
) -> tuple[DataFrame, DataFrame]:
    """Read the spans and essays of the ``train`` or ``test`` split."""
    return read_table(spark, folder, f"{split}_spans"), read_table(
        spark, folder, f"{split}_essays"
    )


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream of existing and newly added files."""
    # The braces make the path a glob; a plain path would have to be a directory.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**get_file_stream_options(spark))
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def get_file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that limit each trigger to one wave of tasks and never skip old files."""
    trigger_bytes = MAX_TASK_BYTES * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(trigger_bytes), "maxFileAge": "36500d"}


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    ids_per_row: int | None = None,
) -> DataFrame:
    """Overwrite ``<folder>/<name>`` and return a DataFrame that reads it back.

    Pass ``ids_per_row`` when each row holds a whole batch. Spark reads thousands of rows from a row
    group at a time, so the row group size is capped to fit in task memory. These tables are
    compressed with Zstandard, since Snappy compresses token ids poorly.
    """
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    if ids_per_row is not None:
        writer.option(
            "parquet.block.row.count.limit", max(1, IDS_PER_ROW_GROUP // ids_per_row)
        )
        writer.option("compression", TEXT_CODEC)
    with session_defaults(
        df.sparkSession, {} if ids_per_row is None else BATCH_WRITE_SETTINGS
    ):
        writer.parquet(path)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def quarantine_rejected_rows(
    validation: ValidationResult,
    folder: str,
    name: str = QUARANTINE_DIR,
    strict: bool = False,
) -> DataFrame:
    """Write the rejected rows with their rejection reason and return the accepted rows.

    In ``strict`` mode a rejected row raises an error instead, and nothing is written.
    """
    if strict:
        return validation.strict()
    validation.rejected.write.mode("overwrite").parquet(f"{folder}/{name}")
    log.info("wrote the rejected rows to %s/%s", folder, name)
    return validation.accepted
