"""Read and write web pages as dictionary-compressed WARC files.

Records are compressed individually, which allows random access but compresses small pages poorly.
A dictionary trained on a sample of the records compensates by capturing content shared by pages.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import from_arrow_schema

from spanlab import defaults
from spanlab.execution import materialize, temporary_tables
from spanlab.llm.frames import (
    SLICE_BYTES,
    bounded_sample,
    prepare_for_udf,
    batch_by_size,
    compute_text_slices,
    uniform_hash,
)
from spanlab.llm.warc_format import (
    SUFFIX,
    build_dictionary_frame,
    format_record,
    read_records,
    train_dictionary,
)
from spanlab.operators.joins import lookup_join
from spanlab.sources.filesystem import list_names, open_store, qualified_uri
from spanlab.sources.tables import write_table

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


class ArchiveSettings(NamedTuple):
    """Deduplication and compression settings for WARC output.

    The dictionary is trained on at most ``sample_records`` records, with each payload truncated to
    ``sample_record_bytes``.
    """

    min_revisit_bytes: int = 100
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 1_000
    sample_record_bytes: int = 2**15


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one WARC record per row to a new or empty folder and return the ``index`` table.

    The index is stored alongside the archives and has each record's ``page_id``, ``file``,
    ``offset`` and ``length``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response record and the others as
    revisit records. Duplicate rows with that id and rows with a null id are also responses.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and empty input
    produces only an empty index. Pages are never split across records, every record has a unique
    id, and other columns are ignored.

    Each task writes one hidden temporary file and renames it on completion, so every record is
    committed exactly once even if a task fails or runs twice.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    dictionary = _train_dictionary_on_sample(pages, date, settings)

    can_dedup = (
        f"page_id IS NOT NULL AND length(payload) >= {settings.min_revisit_bytes}"
    )
    digest_expr = f"if({can_dedup}, unhex(sha2(payload, 256)), NULL) AS digest"
    keyed = prepare_for_udf(pages).selectExpr("*", digest_expr, "0L AS serial")
    with temporary_tables(spark):
        if not pages.groupBy("page_id").count().where("count > 1").isEmpty():
            # Duplicate rows differ only by position, which is stable only once materialized.
            keyed = materialize(
                keyed.withColumn("serial", monotonically_increasing_id())
            )
        duplicates = materialize(
            keyed.groupBy("digest")
            .agg(
                expr("min(struct(page_id, url, serial)) original"),
                expr("count(digest) n"),
            )
            .where("n > 1")
        )
        original_expr = "if(original.page_id < page_id, original, NULL) AS original"
        records = lookup_join(keyed, duplicates, "digest", how="left", count="n")
        records = records.selectExpr(*pages.columns, "serial", original_expr)
        write = partial(
            _write_file, qualified_uri(spark, folder), dictionary, date, settings.level
        )
        return write_table(
            records.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)), folder, "index"
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all archives in a folder, returning one row per record.

    Files are streamed rather than loaded into memory. A revisit record has no ``payload``. Its
    ``payload_bytes`` and ``payload_digest`` describe the original payload, which is stored in
    record ``refers_to_record`` of page ``refers_to``.
    """
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    paths = reader.format("binaryFile").load(folder).select("_metadata.file_path")
    return paths.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def _train_dictionary_on_sample(
    pages: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    truncated = pages.withColumn(
        "payload", substring("payload", 1, settings.sample_record_bytes)
    )
    sample_key = uniform_hash(defaults.SEED, "page_id", "url")
    sample = (
        bounded_sample(truncated, sample_key, settings.sample_records)
        .toArrow()
        .to_pylist()
    )
    records = [format_record(**page, date=date) for page in sample]
    return train_dictionary(records, settings.dictionary_bytes, settings.level)


def _write_file(
    folder_uri: str,
    dictionary: bytes,
    date: str,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[part].to_pylist()
        for batch in batches
        for part in compute_text_slices(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    store, folder = open_store(folder_uri)
    store.create_dir(folder)
    name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    with store.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        offset = file.write(build_dictionary_frame(dictionary))
        for pages in chain([first_chunk], chunks):
            entries = []
            for page in pages:
                length = file.write(
                    compressor.compress(format_record(**page, date=date))
                )
                entries.append(
                    dict(
                        zip(
                            _INDEX_SCHEMA.names, (page["page_id"], name, offset, length)
                        )
                    )
                )
                offset += length
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
    store.move(temp_path, f"{folder}/{name}")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def estimate_size(record: dict) -> int:
        return (
            len(record["payload"] or b"")
            + len(record["url"])
            + len(record["record_id"])
        )

    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        store, path = open_store(uri)
        with store.open_input_stream(
            path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            for records in batch_by_size(
                read_records(file), estimate_size, SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
