"""Find out which of very many hashes occur more than once, without a row for each of them.

Tasks send their hashes, sorted and packed, to the owners of equal hash ranges. A hash that repeats
within a load is sent to its owner only a few times; all its entries, known to be shared, go
together to a task chosen by the load. So a hash that most documents hold burdens no single task.

A load is split at most ``FAN_OUT`` ways. Where that leaves ranges too large, parcels are gathered
into new loads and split again, so the number of hops grows logarithmically with the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from spanlab.execution import get_default_task_count
from spanlab.llm.arrays import (
    GOLDEN_GAMMA,
    ByteShuffleCodec,
    split_key_ranges,
    mix64,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    segment_sums,
)
from spanlab.llm.frames import batch_by_size, slice_batches

LOAD_KEYS = 2**20
RANGE_KEYS = 2**19
FAN_OUT = 512

# From a slice of texts to their hashes and, for each hash, the number of its text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_POSTINGS_SCHEMA = pa.schema({"holders": pa.list_(pa.int64()), "n_keys": pa.int64()})
_KEY_BATCH_SCHEMA = pa.schema(
    {
        "range": pa.int64(),
        "draw": pa.int64(),
        "keys": pa.binary(),
        "doc_ids": pa.binary(),
    }
)


def find_shared_keys(
    docs: DataFrame, keys_of: KeyExtractor, expected_keys: int
) -> DataFrame:
    """``key`` and ``doc_id`` for each key that occurs more than once; a row may be repeated."""

    def shared(parcels: pa.Table) -> pa.Table:
        keys, doc_ids, is_shared = _open(parcels)
        return pa.table(
            {"key": keys[is_shared].view(np.int64), "doc_id": doc_ids[is_shared]}
        )

    return _group_by_key_range(docs, keys_of, expected_keys, 2).applyInArrow(
        shared, "key long, doc_id long"
    )


def find_rare_keys(
    docs: DataFrame, keys_of: KeyExtractor, expected_keys: int, max_holders: int
) -> DataFrame:
    """Lists of up to ``max_holders`` ids as ``holders``, and the ``n_keys`` that just they hold."""

    def rare(parcels: pa.Table) -> pa.Table:
        if parcels["range"][0].as_py() < 0:
            return _POSTINGS_SCHEMA.empty_table()
        keys, doc_ids, _ = _open(parcels)
        bounds = np.append(np.flatnonzero(run_start_mask(keys)), len(keys))
        rare = np.flatnonzero(np.diff(bounds) <= max_holders)
        digests = segment_sums(mix64(doc_ids.view(np.uint64) + GOLDEN_GAMMA), bounds)[
            rare
        ]
        _, examples, n_keys = np.unique(digests, return_index=True, return_counts=True)
        starts = bounds[rare[examples]]
        sizes = np.diff(bounds)[rare[examples]]
        holders = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), doc_ids[ranges(starts, sizes)]
        )
        return pa.table([holders, n_keys], schema=_POSTINGS_SCHEMA)

    by_range = _group_by_key_range(docs, keys_of, expected_keys, max_holders + 1)
    counts = by_range.applyInArrow(rare, from_arrow_schema(_POSTINGS_SCHEMA))
    holders = sort_array("holders").alias("holders")
    return counts.groupBy(holders).agg(F.sum("n_keys").alias("n_keys"))


def _group_by_key_range(
    docs: DataFrame, keys_of: KeyExtractor, expected_keys: int, n_sent: int
) -> GroupedData:
    """The owner of a key gets all its entries, or else at least ``n_sent`` of them."""
    to_occupy_tasks = min(
        get_default_task_count(docs.sparkSession), 16 * expected_keys // RANGE_KEYS
    )
    n_ranges = min(max(expected_keys // RANGE_KEYS, to_occupy_tasks, 1), FAN_OUT)

    def entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, texts = keys_of(batch["text"])
        return keys, batch["doc_id"].to_numpy()[texts]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for load in batch_by_size(
            map(entries, slice_batches(batches)), lambda part: len(part[0]), LOAD_KEYS
        ):
            yield from _split_into_key_batches(
                *_sort_entries(*zip(*load)), n_ranges, n_sent
            ).to_batches()

    parcels = docs.mapInArrow(send, from_arrow_schema(_KEY_BATCH_SCHEMA))
    return _refine_ranges(parcels, n_ranges, expected_keys, n_sent).groupBy("range")


def _refine_ranges(
    parcels: DataFrame, n_ranges: int, expected_keys: int, n_sent: int
) -> DataFrame:
    """Hop on until a range is expected to hold fewer than twice ``RANGE_KEYS``."""
    n_finer = n_ranges * min(expected_keys // n_ranges // RANGE_KEYS, FAN_OUT)
    if n_finer <= n_ranges:
        return parcels

    def send_on(load: pa.Table) -> pa.Table:
        is_settled = load["range"][0].as_py() < 0
        return (
            load.select(_KEY_BATCH_SCHEMA.names)
            if is_settled
            else _split_into_key_batches(*_open(load), n_finer, n_sent)
        )

    loads = parcels.withColumn(
        "load", col("draw") % (expected_keys // n_ranges // LOAD_KEYS + 1)
    )
    finer = loads.groupBy("range", "load").applyInArrow(
        send_on, from_arrow_schema(_KEY_BATCH_SCHEMA)
    )
    return _refine_ranges(finer, n_finer, expected_keys, n_sent)


def _split_into_key_batches(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    is_shared: np.ndarray,
    n_ranges: int,
    n_sent: int,
) -> pa.Table:
    """A sorted load as parcels. That of the entries known to be shared has a negative range."""
    packer = ByteShuffleCodec()
    draw = int(mix64(keys + doc_ids.view(np.uint64)).sum()) >> 1
    parcels = (
        [(-1 - draw, keys[is_shared], doc_ids[is_shared])] if is_shared.any() else []
    )
    is_sent = np.ones(len(keys), bool)
    is_sent[n_sent:] = keys[n_sent:] != keys[:-n_sent]
    keys, doc_ids = keys[is_sent], doc_ids[is_sent]
    parcels += [
        (number, keys[part], doc_ids[part])
        for number, part in split_key_ranges(keys, n_ranges)
    ]
    rows = [
        dict(
            range=number,
            draw=draw,
            keys=packer.pack_sorted(keys),
            doc_ids=packer.pack(doc_ids),
        )
        for number, keys, doc_ids in parcels
    ]
    return pa.Table.from_pylist(rows, _KEY_BATCH_SCHEMA)


def _open(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packer = ByteShuffleCodec()
    keys = [packer.unpack_sorted(packed) for packed in parcels["keys"].to_pylist()]
    return _sort_entries(
        keys, [packer.unpack(packed) for packed in parcels["doc_ids"].to_pylist()]
    )


def _sort_entries(keys: list[np.ndarray], doc_ids: list[np.ndarray]) -> tuple:
    """All entries in key order, and whether each one's key occurs again."""
    keys = np.concatenate(keys)
    by_key = np.argsort(keys)
    keys = keys[by_key]
    is_shared = ~run_start_mask(keys)
    is_shared[:-1] |= is_shared[1:]
    return keys, np.concatenate(doc_ids)[by_key], is_shared
