"""Compute corpus-wide counts for the keys of each block, without shuffling one row per key.

Each block sorts and packs its distinct keys and their counts into requests, partitioned by
equal-width hash range. The reducer for each range responds with the totals. A block sends each key
only once, however frequent it is.

With more than ``FAN_OUT`` blocks, requests would be too small or reducers overloaded, so blocks are
grouped (the ``lot`` column) for a tree aggregation. Within each range, a group merges its requests
and forwards them as a single block to the reducers for narrower ranges. This keeps tasks
block-sized, and the number of shuffle stages grows only logarithmically.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanlab.execution import materialize
from spanlab.llm.arrays import ByteShuffleCodec, split_key_ranges

FAN_OUT = 512
REQUEST_SCHEMA = "block long, range long, keys binary, counts binary"

_RESPONSE_SCHEMA = "block long, range long, counts binary, total long, n_counted long"


def build_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> list[dict]:
    """Build one request per non-empty range from a block's distinct, ascending ``keys``."""
    codec = ByteShuffleCodec()
    return [
        {
            "block": block,
            "range": range_id,
            "keys": codec.pack_sorted(keys[key_slice]),
            "counts": codec.pack(counts[key_slice]),
        }
        for range_id, key_slice in split_key_ranges(keys, n_ranges)
    ]


def compute_responses(asked: DataFrame, n_blocks: int, n_ranges: int) -> DataFrame:
    """Return one response per request, materialized so the much larger requests can be freed.

    Across all responses, ``total`` sums to the total count and ``n_counted`` to the number of keys
    with a nonzero count.
    """
    if n_blocks <= FAN_OUT:
        return materialize(
            asked.groupBy("range").applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
        )
    n_groups = -(-n_blocks // FAN_OUT)
    n_subranges = min(n_groups, FAN_OUT)

    def forward_requests(group: pa.Table) -> pa.Table:
        keys, counts, _ = _merge(group)
        group_id = group["lot"][0].as_py()
        return pa.Table.from_pylist(
            build_requests(group_id, keys, counts, n_ranges * n_subranges)
        )

    groups = asked.selectExpr("*", f"pmod(xxhash64(block), {n_groups}) AS lot").groupBy(
        "range", "lot"
    )
    responses = compute_responses(
        groups.applyInArrow(forward_requests, REQUEST_SCHEMA),
        n_groups,
        n_ranges * n_subranges,
    )
    responses = responses.selectExpr("*", f"range div {n_subranges} AS coarse").groupBy(
        "coarse", "block"
    )
    return materialize(
        groups.cogroup(responses).applyInArrow(_route_responses, _RESPONSE_SCHEMA)
    )


def read_responses(responses: pa.Table) -> np.ndarray:
    """Decode all responses for one block into total counts, in ascending key order."""
    range_counts = map(
        ByteShuffleCodec().unpack, responses.sort_by("range")["counts"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.int64), *range_counts])


def _merge(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    codec = ByteShuffleCodec()
    request_keys = [codec.unpack_sorted(packed) for packed in asked["keys"].to_pylist()]
    counts = np.concatenate(
        [codec.unpack(packed) for packed in asked["counts"].to_pylist()]
    )
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    split_points = np.cumsum([len(part) for part in request_keys])[:-1]
    return (
        keys,
        np.bincount(key_indices, counts).astype(np.int64),
        np.split(key_indices, split_points),
    )


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge(asked)
    return _build_response_table(
        asked, totals, key_indices, totals.sum(), np.count_nonzero(totals)
    )


def _route_responses(asked: pa.Table, told: pa.Table) -> pa.Table:
    sums = (told[name].to_numpy().sum() for name in ("total", "n_counted"))
    return _build_response_table(asked, read_responses(told), _merge(asked)[2], *sums)


def _build_response_table(
    asked: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    total: int,
    n_counted: int,
) -> pa.Table:
    codec = ByteShuffleCodec()
    is_first = np.arange(len(asked)) == 0
    return (
        asked.select(["block", "range"])
        .append_column(
            "counts", pa.array([codec.pack(totals[indices]) for indices in key_indices])
        )
        .append_column("total", pa.array(is_first * total))
        .append_column("n_counted", pa.array(is_first * n_counted))
    )
