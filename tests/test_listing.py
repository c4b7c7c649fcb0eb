"""Directory listings are split into ranges so that no single task scans a whole directory."""

import random
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from spanlab.sources import listing
from spanlab.sources.listing import (
    FileEntry,
    GcsRangeLister,
    KeyRangeLister,
    Lister,
    MountedFolderLister,
    KeyRange,
)


class Bucket:
    """Fake S3 and GCS client backed by a list of keys. May return partial pages."""

    def __init__(self, keys: list[str]):
        self.keys = sorted(keys, key=str.encode)
        self.n_requests = 0

    def list_objects_v2(self, **request) -> dict:
        self.n_requests += 1
        start_after = request.get("ContinuationToken") or request["StartAfter"]
        start = bisect_right(self.keys, start_after)
        size = request["MaxKeys"] - self.n_requests % 2
        candidates = self.keys[start : start + size + 1]
        keys = [key for key in candidates if key.startswith(request["Prefix"])]
        page = [
            {"Key": key, "LastModified": datetime(2024, 3, 1, tzinfo=UTC)}
            for key in keys
        ]
        if len(keys) <= size:
            return {"IsTruncated": False} | ({"Contents": page} if page else {})
        return {
            "IsTruncated": True,
            "Contents": page[:size],
            "NextContinuationToken": keys[-2],
        }

    def list_blobs(
        self, bucket: str, prefix: str, start_offset: str, page_size: int
    ) -> Iterator:
        for n, index in enumerate(
            range(bisect_left(self.keys, start_offset), len(self.keys))
        ):
            self.n_requests += n % page_size == 0
            if not self.keys[index].startswith(prefix):
                return
            yield SimpleNamespace(
                name=self.keys[index], updated=datetime(2024, 3, 1, tzinfo=UTC)
            )


def list_in_rounds(lister: Lister, folder: str) -> tuple[list[str], int, int]:
    """Return the sorted paths, the number of listing rounds, and the maximum files per range."""
    paths, ranges, n_rounds, max_files = [], lister.ranges(folder), 0, 0
    while ranges:
        listings = [list(lister.entries(key_range)) for key_range in ranges]
        paths_by_range = [
            [entry.path for entry in entries if isinstance(entry, FileEntry)]
            for entries in listings
        ]
        paths += [path for range_paths in paths_by_range for path in range_paths]
        ranges = [
            entry
            for entries in listings
            for entry in entries
            if isinstance(entry, KeyRange)
        ]
        n_rounds = n_rounds + 1
        max_files = max(max_files, *map(len, paths_by_range))
    return sorted(paths), n_rounds, max_files


@pytest.mark.parametrize(
    "name",
    [
        lambda n, rng: f"{rng.getrandbits(48):012X}",
        lambda n, rng: f"essay-{n:012}",
        lambda n, rng: str(n),
        lambda n, rng: (
            f"hot/{'x' * 40}{n}" if n % 3 else f"{chr(0x4E00 + n % 5000)}{n}"
        ),
    ],
    ids=["hexadecimal", "padded", "counted", "skewed"],
)
@pytest.mark.parametrize("lister", [KeyRangeLister, GcsRangeLister])
def test_object_store_listing_has_bounded_rounds_and_range_sizes(
    monkeypatch, name, lister
):
    monkeypatch.setattr(listing, "PAGE_NAMES", 100)
    rng = random.Random(1)
    keys = [f"train/{name(n, rng)}.txt" for n in range(200_000)]
    bucket = Bucket(
        [*keys, "train", "train/_temporary/a.txt", "train0/b.txt", "test/c.txt"]
    )
    paths, n_rounds, max_files = list_in_rounds(lister(lambda: bucket), "bucket/train")
    assert paths == sorted(f"bucket/{key}" for key in keys)
    assert max_files < 100 * (listing.PAGES_PER_RANGE + 1) and n_rounds <= 6
    assert bucket.n_requests < 5 * len(keys) / 100


def test_hash_ordered_directory_is_split_evenly(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "RANGE_BYTES", 2**13)
    for n in range(5000):
        (tmp_path / f"{n}.txt").touch()
    if len(MountedFolderLister().ranges(str(tmp_path))) == 1:
        pytest.skip("this file system does not keep folders in hash order")
    paths, n_rounds, max_files = list_in_rounds(MountedFolderLister(), str(tmp_path))
    assert paths == sorted(map(str, tmp_path.iterdir()))
    assert n_rounds == 1 and max_files < 5000 / 8
