"""Concatenate Spark part files into a single file, for tools that cannot read a directory.

Each part's offset in the output is derived from the part sizes. On a mounted file system, tasks
copy the parts to their offsets in parallel; on S3 they run a parallel multipart upload; and HDFS
concatenates parts without copying. Other stores accept a file only as a single stream, so the
parts are streamed sequentially.
"""

import os
import shutil
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spanlab.execution import collect_bounded, create_local_df
from spanlab.sources import filesystem

MAX_PARTS = 2**20
# S3 limits the number of parts in a multipart upload; all but the last must be at least 5 MB.
MAX_PIECES, PIECE_BYTES = 10_000, 2**25


class PartFile(NamedTuple):
    path: str
    uri: str
    size: int


def list_part_files(spark: SparkSession, folder: str) -> list[PartFile]:
    """List the non-empty part files of a write, one per task, in row order."""
    files_df = spark.read.load(folder, "binaryFile").select(
        "path", "_metadata.file_path", "length"
    )
    parts = [PartFile(*row) for row in collect_bounded(files_df, MAX_PARTS, "parts")]
    # Sort by length first: names differ only in numbers, which can exceed their zero padding.
    return sorted(parts, key=lambda part: (len(part.path), part.path))


def concat_part_files(
    spark: SparkSession, header: bytes, parts: Sequence[PartFile], path: str
) -> None:
    """Write ``header`` and then ``parts`` to a new file at ``path``. May consume the part files."""
    uri = filesystem.qualified_uri(spark, path)
    if uri.startswith("file:"):
        _copy_parts_in_parallel(spark, header, parts, filesystem.open_store(uri)[1])
    elif filesystem.can_use_s3_client(uri):
        upload_parts_in_parallel(
            spark, header, parts, filesystem.open_store(uri)[1], filesystem.s3_client
        )
    else:
        filesystem.concatenate(spark, header, [part.path for part in parts], path)


def upload_parts_in_parallel(
    spark: SparkSession,
    header: bytes,
    parts: Sequence[PartFile],
    path: str,
    client_factory: Callable[[], Any],
) -> None:
    """Create the object ``<bucket>/<key>`` with a multipart upload, using one task per chunk."""
    offsets = list(accumulate((part.size for part in parts), initial=len(header)))
    chunk_bytes = max(PIECE_BYTES, offsets[-1] // MAX_PIECES + 1)
    n_chunks = max(-(-offsets[-1] // chunk_bytes), 1)
    client = client_factory()
    upload_args = dict(zip(("Bucket", "Key"), path.split("/", 1)))
    upload_args["UploadId"] = client.create_multipart_upload(**upload_args)["UploadId"]

    def upload_chunk(chunk_index: int) -> str:
        start = chunk_index * chunk_bytes
        stop = min((chunk_index + 1) * chunk_bytes, offsets[-1])
        body = bytearray(header[start:stop])
        for i in range(
            max(bisect_right(offsets, start) - 1, 0), bisect_left(offsets, stop)
        ):
            store, part_path = filesystem.open_store(parts[i].uri)
            read_start = max(start, offsets[i])
            read_stop = min(stop, offsets[i + 1])
            with store.open_input_file(part_path) as source:
                body += source.read_at(read_stop - read_start, read_start - offsets[i])
        return client_factory().upload_part(
            **upload_args, PartNumber=chunk_index + 1, Body=body
        )["ETag"]

    @arrow_udf("string")
    def upload_chunks_udf(chunk_indices: pa.Array) -> pa.Array:
        return pa.array(map(upload_chunk, chunk_indices.to_pylist()), pa.string())

    try:
        etags = (
            spark.range(0, n_chunks, 1, n_chunks)
            .select(upload_chunks_udf("id"))
            .collect()
        )
        uploaded_parts = [
            {"PartNumber": number, "ETag": etag}
            for number, (etag,) in enumerate(etags, 1)
        ]
        client.complete_multipart_upload(
            **upload_args, MultipartUpload={"Parts": uploaded_parts}
        )
    except BaseException:
        client.abort_multipart_upload(**upload_args)
        raise


def _copy_parts_in_parallel(
    spark: SparkSession, header: bytes, parts: Sequence[PartFile], path: str
) -> None:
    """Copy each part to its fixed offset in ``path``, which makes task retries idempotent."""
    offsets = list(accumulate((part.size for part in parts), initial=len(header)))
    with open(path, "xb") as target:
        target.write(header)
        target.truncate(offsets[-1])

    def copy_part(uri: str, offset: int) -> int:
        with open(filesystem.open_store(uri)[1], "rb") as source, open(
            path, "r+b"
        ) as target:
            target.seek(offset)
            shutil.copyfileobj(source, target, filesystem.COPY_BUFFER_BYTES)
            target.flush()
            os.fsync(target)
            return target.tell() - offset

    @arrow_udf("bigint")
    def copy_parts_udf(uris: pa.Array, part_offsets: pa.Array) -> pa.Array:
        return pa.array(
            map(copy_part, uris.to_pylist(), part_offsets.to_pylist()), pa.int64()
        )

    uri_offsets = [(part.uri, offset) for part, offset in zip(parts, offsets)]
    parts_df = create_local_df(spark, uri_offsets, "uri string, place bigint")
    bytes_copied = parts_df.agg(F.sum(copy_parts_udf("uri", "place"))).first()[0] or 0
    if len(header) + bytes_copied != offsets[-1]:
        raise OSError(f"the parts of {path} changed while they were copied")
