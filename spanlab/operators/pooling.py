"""Pool the token vectors of each span into one vector.

A row of token states can be several megabytes, so rows are pooled map-side, one Arrow batch at a
time, and only the pooled vectors are shuffled for deduplication. Rows are dropped unless the mask
length matches the number of vectors and all values are finite.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanlab.functions import ragged
from spanlab.operators.heads import one_row_per_fold
from spanlab.sources.weights import Heads


class TokenStateBatch(NamedTuple):
    """Concatenated token vectors and masks for a batch of spans, with each span's offset."""

    vectors: np.ndarray
    mask: np.ndarray
    offsets: np.ndarray


def mean_pool(token_states: DataFrame, hidden_size: int) -> DataFrame:
    """Average each span's ``n_tokens`` unmasked vectors into ``pooled``; zeros if there are none."""

    def pool(states: TokenStateBatch) -> dict[str, pa.Array]:
        counts = ragged.reduce_rows(np.add, states.mask, states.offsets)
        offsets = np.append(0, np.cumsum(counts, dtype=np.int64))
        sums = ragged.reduce_rows(np.add, states.vectors[states.mask], offsets)
        return {
            "pooled": ragged.to_tensor_column(sums / np.maximum(counts, 1)[:, None]),
            "n_tokens": pa.array(counts.astype(np.int32)),
        }

    return _pool_valid_rows(
        token_states, hidden_size, pool, "pooled array<double>, n_tokens int"
    )


def attention_pool(token_states: DataFrame, heads: Heads) -> DataFrame:
    """Compute ``pooled`` per span and ``fold``, weighting vectors with that fold's attention layer.

    The layer ignores the attention mask, so padding tokens also receive weight.
    """

    def pool_with_head(
        head: int, states: TokenStateBatch, row_indices: np.ndarray
    ) -> np.ndarray:
        vectors, _, offsets = states
        hidden = np.tanh(
            vectors @ heads.attention_weight[head].T + heads.attention_bias[head]
        )
        scores = hidden @ heads.score_weight[head] + heads.score_bias[head]
        weights = np.exp(
            scores - ragged.reduce_rows(np.maximum, scores, offsets)[row_indices]
        )
        weights /= ragged.reduce_rows(np.add, weights, offsets)[row_indices]
        return ragged.reduce_rows(np.add, vectors * weights[:, None], offsets)

    def pool(states: TokenStateBatch) -> dict[str, pa.Array]:
        row_indices = ragged.get_row_indices(states.offsets)
        pooled = [
            pool_with_head(head, states, row_indices)
            for head in range(len(heads.folds))
        ]
        return {"pooled": ragged.to_tensor_column(np.stack(pooled, axis=1))}

    pooled = _pool_valid_rows(
        token_states, heads.width, pool, "pooled array<array<double>>"
    )
    return one_row_per_fold(pooled, "pooled", heads.folds)


def _pool_valid_rows(
    token_states: DataFrame,
    hidden_size: int,
    pool_fn: Callable[[TokenStateBatch], dict],
    schema: str,
) -> DataFrame:
    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = ragged.read_matrix(batch["hidden_state"].flatten(), hidden_size)
            mask, offsets = ragged.read_lists(batch["attention_mask"])
            is_finite = np.isfinite(vectors)
            is_valid = ragged.reduce_rows(np.add, ~is_finite.all(axis=1), offsets) == 0
            columns = pool_fn(
                TokenStateBatch(np.where(is_finite, vectors, 0), mask == 1, offsets)
            )
            yield pa.record_batch(
                {"discourse_id": batch["discourse_id"], **columns}
            ).filter(is_valid)

    return (
        token_states.select("discourse_id", "hidden_state", "attention_mask")
        .filter("array_size(hidden_state) = array_size(attention_mask)")
        .mapInArrow(pool_batches, f"discourse_id string, {schema}")
        .dropDuplicates(["discourse_id"])
    )
