"""Read, verify and broadcast vocabulary files. Only the driver needs access to the files.

A file is identified by the SHA-256 of its content. Stores and models record that digest, so token
ids from different files are never mixed, even if the files have the same name.
"""

import hashlib
import os
from collections.abc import MutableMapping
from threading import Lock
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from spanlab.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DIGEST_FILE = "vocabulary.sha256"
MAX_VOCABULARY_BYTES = 64 * 2**20

_broadcast_cache: MutableMapping[SparkContext, dict[str, Broadcast]] = (
    WeakKeyDictionary()
)
_broadcast_lock = Lock()


class VocabularyChangedError(ValueError):
    """Raised when a vocabulary differs from the one used for stored token ids or weights."""


def compute_digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read_vocabulary_file(file: str, expected_digest: str | None = None) -> bytes:
    """Read a vocabulary file given by URI, local path, or name within ``TOKENIZER_DIR``."""
    path = (
        file
        if urlsplit(file).scheme
        else os.path.join(os.getenv(TOKENIZER_DIR_ENV_VAR, ""), file)
    )
    if os.path.isfile(path):
        with open(path, "rb") as local_file:
            return verify_digest(local_file.read(), file, expected_digest)
    if urlsplit(path).scheme and filesystem.exists(
        spark := SparkSession.active(), path
    ):
        return verify_digest(filesystem.read_bytes(spark, path), file, expected_digest)
    raise ValueError(
        f"unknown vocabulary {file!r}: give its path, or set {TOKENIZER_DIR_ENV_VAR}"
    )


def verify_digest(content: bytes, file: str, expected_digest: str | None) -> bytes:
    """Return ``content`` after verifying it against the expected digest, if one is given."""
    if expected_digest not in (None, actual_digest := compute_digest(content)):
        raise VocabularyChangedError(
            f"{file} has changed: its SHA-256 is {actual_digest}, not {expected_digest}"
        )
    return content


def pin_vocabulary(spark: SparkSession, folder: str, file: str, content: bytes) -> None:
    """Record the vocabulary digest in ``folder`` on first use, and raise on any later mismatch."""
    if filesystem.exists(spark, path := f"{folder}/{DIGEST_FILE}"):
        verify_digest(content, file, filesystem.read_bytes(spark, path).decode())
    else:
        filesystem.write_bytes_atomically(spark, path, compute_digest(content).encode())


def broadcast_vocabulary(content: bytes) -> Broadcast:
    """Return a cached broadcast of a vocabulary. Each executor fetches it once per application."""
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"a vocabulary may have {MAX_VOCABULARY_BYTES} bytes, not {len(content)}"
        )
    sc = SparkSession.active().sparkContext
    digest = compute_digest(content)
    with _broadcast_lock:
        broadcasts = _broadcast_cache.setdefault(sc, {})
        if digest not in broadcasts:
            broadcasts[digest] = sc.broadcast(content)
        return broadcasts[digest]
