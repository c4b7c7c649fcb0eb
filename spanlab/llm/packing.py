"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are tokenized map-side and hash-partitioned into groups of bounded size. This is the only
shuffle, and it also mixes the sources. Each group is packed independently by first-fit decreasing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from spanlab import defaults
from spanlab.execution import get_default_task_count
from spanlab.functions import ragged
from spanlab.llm.arrays import lengths_to_offsets, get_segment_indices
from spanlab.llm.first_fit import pack
from spanlab.llm.frames import prepare_for_udf, select_id_and_text, slice_batches
from spanlab.llm.word_cache import CachingTokenizer, id_type
from spanlab.sources.vocabulary_files import read_vocabulary_file, broadcast_vocabulary

OUTPUT_ID = np.dtype("<u4")
# Per-document overhead added to the text size when estimating group size.
DOCUMENT_BYTES = 128
GROUPS_PER_TASK = 4

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)
_SEQUENCE_SCHEMA = "sequence_id long, ids binary, n_tokens long, doc_ids array<long>, offsets array<long>"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for tokenization and sequence packing.

    Documents are encoded with ``vocabulary``, a ``tokenizers`` file, and terminated by ``end_id``.
    A sequence holds ``capacity`` tokens. Documents are split every ``capacity`` tokens, and further
    only if a group's padding ratio would exceed ``max_padding``; set it to 1 to disable these extra
    splits. Each group contains about ``group_bytes`` of text.
    """

    vocabulary: str = "byte_bpe_50k.json"
    capacity: int = 1024
    end_id: int = 0
    pad_id: int = 0
    max_padding: float = 0.005
    group_bytes: int = 2**23
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if min(self.capacity, self.group_bytes) < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(f"sizes must be positive and max_padding a share: {self}")
        if min(self.end_id, self.pad_id, self.seed) < 0:
            raise ValueError(f"ids and the seed cannot be negative: {self}")


def pack_documents(
    docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents and return one row per document piece with its position in a sequence.

    Returns ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens`` tokens; the
    piece's ``ids`` as little-endian uint32; and its ``sequence_id`` and ``offset``. Pieces are
    contiguous within a sequence, and every token belongs to exactly one piece. Sequence ids are
    assigned in pseudo-random order and may have gaps.

    Null or empty text yields only the end id, and text is never truncated. Pieces of equal length
    are placed in ``doc_id`` order. Duplicate rows and null ids are packed like any other row. If
    ids are unique, the result is independent of input partitioning and order. Empty input returns
    no rows. Other columns are ignored, regardless of their names.
    """
    return _apply_per_group(docs, packing, _PackedGroup.pieces, _PIECE_SCHEMA)


def pack_sequences(
    docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents as :func:`pack_documents` does, but return one row per training sequence.

    Returns ``sequence_id``, ``ids``, the unpadded length ``n_tokens``, and the pieces' ``doc_ids``
    and ``offsets`` for building attention masks. Sequences are padded to ``capacity`` unless their
    length is a power of two, which is usable without padding.
    """
    return _apply_per_group(docs, packing, _PackedGroup.sequences, _SEQUENCE_SCHEMA)


class _PackedGroup(NamedTuple):
    """A group's pieces, ordered by sequence. Sequence ``n`` contains ``n_pieces[n]`` pieces."""

    packing: PackingConfig
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    sequence_ids: np.ndarray
    n_pieces: np.ndarray

    def offsets(self) -> np.ndarray:
        bounds = lengths_to_offsets(self.lengths)
        return (
            bounds[:-1]
            - bounds[lengths_to_offsets(self.n_pieces)][
                get_segment_indices(self.n_pieces)
            ]
        )

    def pieces(self) -> pa.Table:
        columns = {
            "doc_id": self.doc_ids,
            "start": self.starts,
            "length": self.lengths,
            "ids": ragged.to_packed_column(self.ids, lengths_to_offsets(self.lengths)),
            "doc_tokens": self.doc_tokens,
            "sequence_id": np.repeat(self.sequence_ids, self.n_pieces),
            "offset": self.offsets(),
        }
        return pa.table(columns)

    def sequences(self) -> pa.Table:
        piece_offsets = lengths_to_offsets(self.n_pieces)
        bounds = lengths_to_offsets(self.lengths)[piece_offsets]
        n_tokens = np.diff(bounds)
        padded_lengths = np.where(
            n_tokens & (n_tokens - 1), self.packing.capacity, n_tokens
        )
        padded = np.insert(
            self.ids,
            np.repeat(bounds[1:], padded_lengths - n_tokens),
            self.packing.pad_id,
        )
        columns = {
            "sequence_id": self.sequence_ids,
            "ids": ragged.to_packed_column(padded, lengths_to_offsets(padded_lengths)),
            "n_tokens": n_tokens,
            "doc_ids": ragged.to_list_column(self.doc_ids, piece_offsets),
            "offsets": ragged.to_list_column(self.offsets(), piece_offsets),
        }
        return pa.table(columns)


def _apply_per_group(
    docs: DataFrame,
    packing: PackingConfig,
    to_table: Callable[[_PackedGroup], pa.Table],
    schema: str,
) -> DataFrame:
    docs = select_id_and_text(docs)
    vocabulary = read_vocabulary_file(packing.vocabulary)
    dtype = id_type(vocabulary, packing.end_id)
    total_bytes = docs.agg(
        expr(f"sum(coalesce(octet_length(text), 0) + {DOCUMENT_BYTES}L)")
    ).first()[0]
    n_groups = (total_bytes or 0) // packing.group_bytes + 1
    n_tasks = max(
        get_default_task_count(docs.sparkSession), n_groups // GROUPS_PER_TASK
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return to_table(_pack_group(group, packing, dtype, n_groups))

    return (
        _tokenize_documents(docs, vocabulary, dtype, packing.end_id)
        .withColumn(
            "group", pmod(xxhash64(lit(packing.seed), "doc_id", "repeat"), n_groups)
        )
        .drop("repeat")
        .repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: bytes, dtype: np.dtype, end_id: int
) -> DataFrame:
    """Return ``doc_id``, packed ``ids``, and a ``repeat`` salt that avoids skew from duplicate ids.

    The salt is a checksum of the token ids, plus the partition id and a counter for duplicate rows.
    Partitions are sorted, so counting duplicates only requires the previous row. Sorting also
    ensures that a retried task sends the same rows to the same groups, regardless of input order.
    """
    vocab_broadcast = broadcast_vocabulary(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        prev_key = None
        n_duplicates = 0
        partition_id = TaskContext.get().partitionId()
        for batch in slice_batches(batches):
            tokenizer = tokenizer or CachingTokenizer(vocab_broadcast.value, dtype)
            ids, offsets = tokenizer.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            packed = ragged.to_packed_column(
                terminated_ids, offsets + np.arange(len(offsets))
            )
            salts = []
            for key in zip(batch["doc_id"].to_pylist(), map(crc32, packed.to_pylist())):
                prev_key, n_duplicates = key, n_duplicates + 1 if key == prev_key else 0
                salts.append(
                    [key[1], partition_id, n_duplicates] if n_duplicates else [key[1]]
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": packed, "repeat": salts}
            )

    sorted_docs = prepare_for_udf(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        tokenize, "doc_id long, ids binary, repeat array<long>"
    )


def _pack_group(
    group: pa.Table, packing: PackingConfig, dtype: np.dtype, n_groups: int
) -> _PackedGroup:
    group_id = group["group"][0].as_py()
    group = group.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, bounds = ragged.read_packed(group["ids"].combine_chunks(), dtype)
    doc_lengths = np.diff(bounds).astype(np.int64)
    bins = pack(doc_lengths.tolist(), packing.capacity, packing.max_padding)
    # Bins are created longest piece first, so shuffle them to avoid length bias in training order.
    np.random.default_rng([packing.seed, group_id]).shuffle(bins)
    doc_indices, starts, lengths = np.array(
        [piece for pieces in bins for piece in pieces], np.int64
    ).T
    spans = zip((bounds[doc_indices] + starts).tolist(), lengths.tolist())
    return _PackedGroup(
        packing,
        doc_ids=group["doc_id"].take(doc_indices).combine_chunks(),
        doc_tokens=doc_lengths[doc_indices],
        starts=starts,
        lengths=lengths,
        ids=np.concatenate(
            [ids[start : start + length] for start, length in spans], dtype=OUTPUT_ID
        ),
        sequence_ids=np.arange(len(bins)) * n_groups + group_id,
        n_pieces=np.array([len(pieces) for pieces in bins]),
    )
