"""Small-file I/O and listing helpers that use the same file systems and credentials as Spark."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from importlib.util import find_spec
from itertools import batched
from string import punctuation
from typing import Any
from urllib.parse import quote

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

PARTS_PER_CONCAT = 512
COPY_BUFFER_BYTES = 2**22


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified URI, for use on executors."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=punctuation))
    )


def can_use_s3_client(uri: str) -> bool:
    """Return whether the URI is on S3 and boto3, used for requests Arrow lacks, is installed."""
    return bool(re.match("s3[an]?:", uri)) and find_spec("boto3") is not None


def s3_client() -> Any:
    import boto3

    return boto3.client("s3")


def can_use_gcs_client(uri: str) -> bool:
    """Return whether the URI is on Google Cloud Storage and the optional client is installed."""
    packages = ("google", "google.cloud", "google.cloud.storage")
    return uri.startswith("gs:") and all(map(find_spec, packages))


def gcs_client() -> Any:
    from google.cloud import storage

    return storage.Client()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the listing as a single "{path,path}" string to avoid Py4J calls for every entry.
    statuses = filesystem.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return sorted(f",{listing}".split(f",{filesystem.makeQualified(hadoop_path)}/")[1:])


def list_folds(spark: SparkSession, folder: str, suffix: str) -> list[int]:
    """Return the sorted fold numbers of the ``fold_<k><suffix>`` files in a folder."""
    pattern = re.compile(rf"fold_(\d+){re.escape(suffix)}")
    matches = filter(None, map(pattern.fullmatch, list_names(spark, folder)))
    return sorted(int(match[1]) for match in matches)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a file's contents. Raises ``EOFError`` if the file system detects a checksum mismatch."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise EOFError(f"{path} is damaged") from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a staging file and renaming it."""
    folder = path.rpartition("/")[0]
    staging_name = f"_draft-{uuid.uuid4().hex}"
    write_bytes(spark, folder, staging_name, content)
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"another writer has made {path}")
    if not filesystem.rename(
        _get_filesystem_and_path(spark, f"{folder}/{staging_name}")[1], hadoop_path
    ):
        raise OSError(f"cannot publish {path}")


def concatenate(
    spark: SparkSession, header: bytes, parts: Sequence[str], path: str
) -> None:
    """Merge ``header`` and ``parts`` into a new file, by block concat if supported, else by copy."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    sources = [_get_filesystem_and_path(spark, part)[1] for part in parts]
    if sources and filesystem.hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    ):
        # Block concat requires the target to be in the same folder as the sources.
        write_bytes(
            spark, folder := sources[0].getParent().toString(), "_joined", header
        )
        for batch in batched(sources, PARTS_PER_CONCAT):
            concat_target = _get_filesystem_and_path(spark, f"{folder}/_joined")[1]
            filesystem.concat(
                concat_target, _to_java_array(spark, "org.apache.hadoop.fs.Path", batch)
            )
        return commit_file(spark, f"{folder}/_joined", path)
    with closing(filesystem.create(hadoop_path, False)) as output_stream:
        output_stream.write(header)
        for source in sources:
            with closing(filesystem.open(source)) as part:
                _get_java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
                    part, output_stream, COPY_BUFFER_BYTES
                )


def commit_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file to ``path``, overwriting an existing file but never a folder."""
    (filesystem, target), source = (
        _get_filesystem_and_path(spark, path),
        _get_filesystem_and_path(spark, staging_path)[1],
    )
    if filesystem.isDirectory(target):
        raise IsADirectoryError(f"{path} is a folder, not a file")
    if (uri := qualified_uri(spark, path)).startswith("file:"):
        os.replace(
            open_store(qualified_uri(spark, staging_path))[1], open_store(uri)[1]
        )
    elif filesystem.exists(target):
        rename_class_name = "org.apache.hadoop.fs.Options$Rename"
        rename_options = _to_java_array(
            spark,
            rename_class_name,
            [_get_java_class(spark, rename_class_name).OVERWRITE],
        )
        context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            filesystem.getUri(), spark._jsc.hadoopConfiguration()
        )
        context.rename(source, target, rename_options)
    elif not filesystem.rename(source, target):
        raise OSError(f"cannot publish {path}")


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``, recursively."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    path = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _to_java_array(spark: SparkSession, class_name: str, values: Sequence) -> JavaArray:
    array = spark.sparkContext._gateway.new_array(
        _get_java_class(spark, class_name), len(values)
    )
    for index, value in enumerate(values):
        array[index] = value
    return array
