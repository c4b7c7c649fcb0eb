"""Decompress files so that a single file can be split across tasks.

Compressed streams are not splittable. Decompression is cheap compared with parsing and downstream
processing, so the task that reads a compressed file only decompresses it.
"""

import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from spanlab.execution import new_intermediate_path, materialize, get_default_task_count
from spanlab.sources import filesystem

# File extensions that Arrow uses to detect compression.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)$"


def decompress_files(files_df: DataFrame) -> DataFrame:
    """Decompress each ``file`` to shared storage; return it with its ``copy`` and the copy's ``size``.

    Each task attempt writes to unique paths, which are used only once its rows are materialized.
    A failed or duplicate attempt therefore cannot corrupt a copy that is in use.
    """
    spark = files_df.sparkSession
    folder = filesystem.qualified_uri(spark, new_intermediate_path(spark, "expanded"))

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file"].to_pylist():
                target_uri = f"{folder}/{uuid.uuid4().hex}"
                yield pa.record_batch(
                    {
                        "file": [uri],
                        "copy": [target_uri],
                        "size": [_decompress_file(uri, target_uri)],
                    }
                )

    repartitioned_df = files_df.select("file").repartition(
        get_default_task_count(spark)
    )
    return materialize(
        repartitioned_df.mapInArrow(
            decompress_partition, "file string, copy string, size bigint"
        )
    )


def _decompress_file(uri: str, target_uri: str) -> int:
    (source_store, source_path), (target_store, target_path) = map(
        filesystem.open_store, (uri, target_uri)
    )
    target_store.create_dir(target_path.rpartition("/")[0])
    with source_store.open_input_stream(
        source_path
    ) as input_stream, target_store.open_output_stream(target_path) as output_stream:
        try:
            shutil.copyfileobj(
                input_stream, output_stream, filesystem.COPY_BUFFER_BYTES
            )
        except OSError as error:
            raise OSError(f"cannot expand {uri}: {error}") from error
        return output_stream.tell()
