"""List very large folders in parallel by distributing key ranges across tasks.

Listing runs in rounds. Each task expands its ranges into files and new ranges, such as subfolders
or the remainder of an oversized range. The new ranges are repartitioned for the next round.
"""

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import reduce
from itertools import batched, pairwise, takewhile
from os.path import commonprefix
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import create_local_df, materialize, get_default_task_count
from spanlab.sources import filesystem

PAGE_NAMES = 1000
# After this many pages, an object store range is split into at most MAX_RANGE_SPLITS subranges.
PAGES_PER_RANGE = 8
MAX_RANGE_SPLITS = 256
MAX_SPLIT_CANDIDATES = 32
# Bytes of directory entries per range for a mounted folder: about 2,000 short names.
RANGE_BYTES = 2**16
# End offset of a directory whose entries are ordered by name hash, as on ext4.
MAX_HASH = 2**63 - 1

_RANGE_SCHEMA = "folder string, after string, upto string"
_LISTING_SCHEMA = f"path string, modified_at timestamp, {_RANGE_SCHEMA}"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
    | dict.fromkeys(["folder", "after", "upto"], pa.string())
)


class FileEntry(NamedTuple):
    path: str
    modified_at: datetime | None = None


class KeyRange(NamedTuple):
    """A range of folder entries in the store's native order; a ``None`` bound is open-ended."""

    folder: str
    after: str | None = None
    upto: str | None = None


class Lister(Protocol):
    def ranges(self, folder: str) -> list[KeyRange]:
        """Return ranges that cover a folder, without listing it."""

    def entries(self, key_range: KeyRange) -> Iterator[FileEntry | KeyRange]:
        """Yield the files and subranges in a range, skipping hidden and temporary folders."""


def list_files(
    spark: SparkSession, uri: str, suffix: str, lister: Lister | None = None
) -> DataFrame:
    """Recursively list files ending in ``suffix``, returning ``path`` and ``modified_at``.

    Paths refer to the folder's Arrow file system and are distributed evenly across partitions.
    ``modified_at`` is null when fetching it would require an extra call.
    """
    lister, root = lister or get_lister(uri), filesystem.open_store(uri)[1]

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (KeyRange(**row) for batch in batches for row in batch.to_pylist())
        entries = (entry for key_range in ranges for entry in lister.entries(key_range))
        output_rows = (
            e._asdict()
            for e in entries
            if isinstance(e, KeyRange) or e.path.endswith(suffix)
        )
        for page in batched(output_rows, PAGE_NAMES):
            yield pa.RecordBatch.from_pylist(page, _LISTING_ARROW_SCHEMA)

    initial_ranges = lister.ranges(root.rstrip("/"))
    ranges_df = create_local_df(spark, initial_ranges, _RANGE_SCHEMA)
    n_ranges = len(initial_ranges)
    round_dfs = []
    while n_ranges:
        partitioned_df = (
            ranges_df.repartition(min(n_ranges, get_default_task_count(spark)))
            if round_dfs
            else ranges_df
        )
        round_dfs.append(
            materialize(partitioned_df.mapInArrow(list_ranges, _LISTING_SCHEMA))
        )
        ranges_df = round_dfs[-1].filter("path IS NULL").select(*KeyRange._fields)
        n_ranges = ranges_df.count()
    files_df = (
        reduce(DataFrame.union, round_dfs)
        .filter("path IS NOT NULL")
        .select(*FileEntry._fields)
    )
    # Deduplicate: adjacent ranges can overlap if boundary files are added or deleted mid-listing.
    return files_df.repartition(get_default_task_count(spark), "path").dropDuplicates(
        ["path"]
    )


def get_lister(uri: str) -> Lister:
    if filesystem.can_use_s3_client(uri):
        return KeyRangeLister(filesystem.s3_client)
    if filesystem.can_use_gcs_client(uri):
        return GcsRangeLister(filesystem.gcs_client)
    store, _ = filesystem.open_store(uri)
    return (
        MountedFolderLister()
        if isinstance(store, fs.LocalFileSystem)
        else WholeFolderLister(store)
    )


class KeyRangeLister:
    """Lister for object stores that list sorted keys from any start key via S3's ``ListObjectsV2``.

    The key distribution is not known up front. A task reads a few pages of its range and splits the
    remainder based on those keys, so the number of rounds is logarithmic in the file count.
    """

    def __init__(self, client_factory: Callable[[], Any]):
        self._connect, self._client = client_factory, None

    def ranges(self, folder: str) -> list[KeyRange]:
        return [KeyRange(folder)]

    def entries(self, key_range: KeyRange) -> Iterator[FileEntry | KeyRange]:
        self._client = self._client or self._connect()
        bucket, _, prefix = f"{key_range.folder}/".partition("/")
        seen_names = []
        for key, modified_at in self._keys(
            bucket, prefix, prefix + (key_range.after or "")
        ):
            seen_names.append(name := key.removeprefix(prefix))
            if key_range.upto is not None and name > key_range.upto:
                return
            if not any(map(_is_hidden, name.split("/")[:-1])):
                yield FileEntry(f"{key_range.folder}/{name}", modified_at)
            if len(seen_names) == PAGES_PER_RANGE * PAGE_NAMES:
                boundaries = [
                    name,
                    *compute_split_points(seen_names, key_range.upto),
                    key_range.upto,
                ]
                yield from (
                    KeyRange(key_range.folder, *bounds)
                    for bounds in pairwise(boundaries)
                )
                return

    def _keys(
        self, bucket: str, prefix: str, start_after: str
    ) -> Iterator[tuple[str, datetime]]:
        """Yield sorted keys after ``start_after`` with their modification times, page by page."""
        request = {"StartAfter": start_after}
        while request:
            page = self._client.list_objects_v2(
                Bucket=bucket, Prefix=prefix, MaxKeys=PAGE_NAMES, **request
            )
            yield from (
                (entry["Key"], entry["LastModified"])
                for entry in page.get("Contents", ())
            )
            request = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


class GcsRangeLister(KeyRangeLister):
    """Key range lister for Google Cloud Storage, where the start key of a listing is inclusive."""

    def _keys(
        self, bucket: str, prefix: str, start_after: str
    ) -> Iterator[tuple[str, datetime]]:
        request = {
            "prefix": prefix,
            "start_offset": start_after,
            "page_size": PAGE_NAMES,
        }
        blobs = self._client.list_blobs(bucket, **request)
        return ((blob.name, blob.updated) for blob in blobs if blob.name != start_after)


class MountedFolderLister:
    """Lister for mounted folders. A hash-ordered folder can be read from any hash offset.

    Hashes are uniformly distributed, so ranges are derived from the folder's size. Other folders
    can only be read from the start and form a single range, streamed without a stat call per file.
    """

    def ranges(self, folder: str) -> list[KeyRange]:
        n_ranges = 1
        with _open_directory(folder) as descriptor, suppress(OSError):
            if os.lseek(descriptor, 0, os.SEEK_END) == MAX_HASH:
                n_ranges += os.fstat(descriptor).st_size // RANGE_BYTES
        boundaries = (str(MAX_HASH // n_ranges * n) for n in range(1, n_ranges))
        return [
            KeyRange(folder, *bounds) for bounds in pairwise([None, *boundaries, None])
        ]

    def entries(self, key_range: KeyRange) -> Iterator[FileEntry | KeyRange]:
        # Entries do not expose their hash, so stop at the first name of the next range.
        next_range_entries = (
            self._read_from(key_range.folder, key_range.upto) if key_range.upto else ()
        )
        stop_name = next((entry.name for entry in next_range_entries), None)
        dir_entries = self._read_from(key_range.folder, key_range.after)
        for entry in takewhile(lambda entry: entry.name != stop_name, dir_entries):
            if entry.is_file():
                yield FileEntry(f"{key_range.folder}/{entry.name}")
            elif entry.is_dir() and not _is_hidden(entry.name):
                yield from self.ranges(f"{key_range.folder}/{entry.name}")

    def _read_from(self, folder: str, place: str | None) -> Iterator[os.DirEntry]:
        with _open_directory(folder) as descriptor:
            os.lseek(descriptor, int(place or 0), os.SEEK_SET)
            with os.scandir(descriptor) as entries:
                yield from entries


class WholeFolderLister:
    """Lister for stores where Arrow can only list an entire folder at once."""

    def __init__(self, store: fs.FileSystem):
        self._store = store

    def ranges(self, folder: str) -> list[KeyRange]:
        return [KeyRange(folder)]

    def entries(self, key_range: KeyRange) -> Iterator[FileEntry | KeyRange]:
        for entry in self._store.get_file_info(fs.FileSelector(key_range.folder)):
            if entry.is_file:
                yield FileEntry(entry.path, entry.mtime)
            elif entry.type == fs.FileType.Directory and not _is_hidden(
                entry.base_name
            ):
                yield KeyRange(entry.path)


def compute_split_points(seen_names: list[str], upper_bound: str | None) -> list[str]:
    """Return sorted split points between the last of the sorted ``seen_names`` and ``upper_bound``.

    Candidates are prefixes of the last name, each extended with every character seen so far.
    Varying the first position where the names differ gives ranges of about ``len(seen_names)``
    keys. Earlier positions give larger ranges, which are split again in later rounds.
    """
    first = seen_names[0]
    last = seen_names[-1]
    alphabet = set("".join(seen_names))
    prefix_len = len(commonprefix([first, last]))
    candidates = {
        last[:index] + character
        for index in range(prefix_len + 1)
        for character in alphabet
    }
    # In a large Unicode script most characters have not been seen yet, so extrapolate code points.
    last_code_point = ord(last[prefix_len])
    stride = ord(last[prefix_len]) - ord(f"{first} "[prefix_len])
    code_points = (
        last_code_point + stride * step**2
        for step in range(1, MAX_SPLIT_CANDIDATES + 1)
    )
    code_point_limit = (
        0x7F
        if last_code_point < 0x7F
        else 0xD800 if last_code_point < 0xD800 else sys.maxunicode
    )
    candidates |= {
        last[:prefix_len] + chr(code_point)
        for code_point in code_points
        if last_code_point < code_point < code_point_limit
    }
    split_points = sorted(
        name
        for name in candidates
        if last < name and (upper_bound is None or name < upper_bound)
    )
    return split_points[:: len(split_points) // MAX_RANGE_SPLITS + 1]


def _is_hidden(folder_name: str) -> bool:
    return folder_name.startswith((".", "_"))


@contextmanager
def _open_directory(folder: str) -> Iterator[int]:
    descriptor = os.open(folder, os.O_RDONLY | os.O_DIRECTORY)
    try:
        yield descriptor
    finally:
        os.close(descriptor)
