"""Read records from CSV files with headers in parallel, even when the input is a single file.

Outside quotes, LF, CRLF and a bare CR all terminate a record and may be mixed; blank lines are
skipped. Quoted fields may contain commas, line breaks and doubled quotes; backslashes are literal.
Spark's built-in reader assigns each multiline file to one task, supports only one line ending per
file, and reports neither a record's position nor the field count of a malformed record.
"""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from spanlab.execution import estimate_input_bytes, get_scan_task_bytes
from spanlab.sources import filesystem
from spanlab.sources.compressed import COMPRESSED_SUFFIX_PATTERN, decompress_files
from spanlab.sources.csv_splits import compute_record_ranges

INVALID_TEXT = "invalid_utf8"
WRONG_FIELD_COUNT = "wrong_field_count"
MIN_SPLIT_BYTES, MAX_SPLIT_BYTES = 2**20, 2**24
# Python object overhead dominates for short fields, so the field count per batch is capped too.
BATCH_CHARS, BATCH_FIELDS = 2**21, 2**15
# Without a limit, an unclosed quote would turn the rest of the file into a single field.
MAX_FIELD_CHARS = 2**28

_RECORD_SCHEMA = "file string, record_no bigint, fields array<string>, reason string, run bigint, place bigint"


class RecordRange(NamedTuple):
    """A record-aligned byte range preceded by ``n_before`` records; the whole file if no ``stop``.

    A partial range of a compressed file is read from its decompressed ``copy``.
    """

    file: str
    start: int = 0
    stop: int | None = None
    n_before: int = 0
    copy: str | None = None


class CsvFiles:
    """A CSV file, or a recursively listed folder of CSV files that share the same header."""

    def __init__(self, spark: SparkSession, path: str):
        listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        self._files = listing_df.selectExpr(
            "_metadata.file_path AS file", "length AS size"
        )

    def header(self) -> list[str]:
        """Return the first record of the first non-empty file, or ``[]`` if all are empty."""
        # The path list stays in the JVM; only the paths that are tried are fetched into Python.
        uris = self._files._jdf.inputFiles()
        return next(
            (record for uri in uris for record in parse_range(RecordRange(uri))), []
        )

    def records(self, header: Sequence[str], key: str | None = None) -> DataFrame:
        """Return ``file``, zero-based ``record_no``, ``fields`` and ``reason`` per data record.

        A record is valid, with a null ``reason``, if it is valid UTF-8, has as many fields as the
        header, and has a non-empty ``key`` column. ``run`` identifies the record's range and
        increases in file order; ``place`` indexes the valid records within that range. A file with
        a different header raises an error.
        """
        header = list(header)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _iter_validated_batches(RecordRange(**row), header, key)

        return self.ranges().mapInArrow(read_partition, _RECORD_SCHEMA)

    def ranges(self) -> DataFrame:
        """Return the input splits for each task as :class:`RecordRange` rows.

        This takes an extra pass over large files, without parsing them. File contents are never
        shuffled, and each task reads at most about ``spark.sql.files.maxPartitionBytes``, as in a
        regular scan. A compressed file is read whole unless it exceeds twice the input size per
        core and would cause a straggler. It is then decompressed and split like any other file.
        """
        spark = self._files.sparkSession
        total_bytes = estimate_input_bytes(self._files)
        n_cores = spark.sparkContext.defaultParallelism
        task_bytes = get_scan_task_bytes(spark)
        split_bytes = min(
            max(total_bytes // n_cores + 1, MIN_SPLIT_BYTES),
            MAX_SPLIT_BYTES,
            task_bytes,
        )
        is_compressed = col("file").rlike(COMPRESSED_SUFFIX_PATTERN)
        target_bytes = when(
            is_compressed, max(split_bytes, total_bytes // n_cores)
        ).otherwise(split_bytes)
        is_large = col("size") > 2 * target_bytes.cast("long")
        whole_file_exprs = (
            "file",
            "0L start",
            "bigint(NULL) stop",
            "0L n_before",
            "string(NULL) copy",
        )
        small_df = self._files.filter(~is_large).selectExpr(*whole_file_exprs)
        large_df = self._files.filter(is_large)
        compression_flags_df = large_df.select(
            is_compressed.alias("compressed")
        ).orderBy(desc("compressed"))
        if (
            total_bytes <= 2 * split_bytes
            or (first_row := compression_flags_df.first()) is None
        ):
            return small_df
        compressed_df = large_df.filter(is_compressed)
        large_df = large_df.filter(~is_compressed).selectExpr(
            "file", "string(NULL) AS copy", "size"
        )
        if first_row.compressed:
            decompressed_df = decompress_files(compressed_df)
            total_bytes += decompressed_df.agg(F.sum("size")).first()[0]
            large_df = large_df.union(decompressed_df.filter("size > 0"))
        n_tasks = max(
            min(total_bytes // split_bytes + 1, n_cores), total_bytes // task_bytes
        )
        # Embed the ranges in the plan, like the splits of a regular scan. An intermediate table
        # would be dropped at the end of a job, before the records that the job returns are read.
        ranges_df = spark.createDataFrame(
            compute_record_ranges(large_df, split_bytes, n_tasks).toArrow()
        )
        return small_df.union(ranges_df.repartitionByRange(n_tasks, "file", "start"))


def parse_range(record_range: RecordRange) -> Iterator[list[str]]:
    """Yield the fields of each record. Invalid UTF-8 bytes are decoded as lone surrogates."""
    store, path = filesystem.open_store(record_range.copy or record_range.file)
    is_whole_file = record_range.stop is None
    csv.field_size_limit(MAX_FIELD_CHARS)
    with (
        store.open_input_stream(path) if is_whole_file else store.open_input_file(path)
    ) as file:
        raw = (
            file
            if is_whole_file
            else file.get_stream(
                record_range.start, record_range.stop - record_range.start
            )
        )
        encoding = "utf-8-sig" if is_whole_file else "utf-8"
        buffered = io.BufferedReader(raw, MIN_SPLIT_BYTES)
        lines = io.TextIOWrapper(buffered, encoding, "surrogateescape", newline="")
        try:
            yield from filter(None, csv.reader(lines))
        except csv.Error as error:
            raise ValueError(f"a quote is never closed in {record_range}") from error


def _iter_validated_batches(
    record_range: RecordRange, header: list[str], key: str | None
) -> Iterator[pa.RecordBatch]:
    records = parse_range(record_range)
    if (
        record_range.n_before == 0
        and (actual_header := next(records, header)) != header
    ):
        raise ValueError(
            f"the header of {record_range.file} is {actual_header}, not {header}"
        )
    record_no = max(record_range.n_before - 1, 0)
    n_valid = 0
    for batch in _batch_records(records):
        fields, reasons = _validate_records(batch, header, key)
        is_valid = np.asarray(reasons.is_null())
        columns = {
            "file": pa.repeat(record_range.file, len(batch)),
            "record_no": record_no + np.arange(len(batch)),
            "fields": fields,
            "reason": reasons,
            "run": np.full(len(batch), record_range.start),
            "place": n_valid + np.cumsum(is_valid) - is_valid,
        }
        yield pa.record_batch(columns)
        record_no = record_no + len(batch)
        n_valid = n_valid + is_valid.sum()


def _batch_records(records: Iterable[list[str]]) -> Iterator[list[list[str]]]:
    batch, n_chars, n_fields = [], 0, 0
    for record in records:
        batch.append(record)
        n_chars += sum(map(len, record), len(record))
        n_fields += len(record)
        if n_chars >= BATCH_CHARS or n_fields >= BATCH_FIELDS:
            yield batch
            batch, n_chars, n_fields = [], 0, 0
    if batch:
        yield batch


def _validate_records(
    records: list[list[str]], header: list[str], key: str | None
) -> tuple[pa.Array, pa.Array]:
    """Return arrays of each record's fields and error reason; invalid UTF-8 becomes U+FFFD."""
    try:
        fields, has_invalid_utf8 = pa.array(records, pa.list_(pa.string())), np.zeros(
            len(records), bool
        )
    except UnicodeEncodeError:
        sanitized = [list(map(_replace_invalid_utf8, record)) for record in records]
        fields, has_invalid_utf8 = pa.array(sanitized), [
            a != b for a, b in zip(sanitized, records)
        ]
    offsets = fields.offsets.to_numpy()[:-1]
    field_counts = fields.value_lengths().to_numpy()
    error_masks = {
        INVALID_TEXT: has_invalid_utf8,
        WRONG_FIELD_COUNT: field_counts != len(header),
    }
    if key is not None:
        keys = fields.values.take(
            offsets + np.minimum(header.index(key), field_counts - 1)
        )
        error_masks[f"no_{key}"] = pc.equal(keys, "")
    return fields, pc.case_when(
        pa.record_batch(error_masks).to_struct_array(), *error_masks
    )


def _replace_invalid_utf8(text: str) -> str:
    return text.encode(errors="surrogateescape").decode(errors="replace")
