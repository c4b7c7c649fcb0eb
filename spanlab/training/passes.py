"""Training passes that aggregate a table of samples into model-sized sums."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlab.execution import get_default_task_count

# Partial sums are collected directly up to this many values; above it, Spark aggregates them first.
MAX_COLLECTED_VALUES = 2**23

BatchAggregator = Callable[[pa.RecordBatch, Any], np.ndarray]


class CachedSamples:
    """Samples cached in at most ``n_tasks`` partitions for repeated scans by a solver."""

    def __init__(self, rows: DataFrame, n_tasks: int):
        self._context = rows.sparkSession.sparkContext
        self._rows, self._n_tasks = rows, n_tasks

    def sum(
        self, aggregator: BatchAggregator, parameters: Any, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``aggregator(batch, parameters)``, an array of ``shape``, over all Arrow batches."""
        size = int(np.prod(shape))
        broadcast_params = self._context.broadcast(cloudpickle.dumps(parameters))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parameters = cloudpickle.loads(broadcast_params.value)
            total = sum(
                (aggregator(batch, parameters) for batch in batches), np.zeros(shape)
            ).ravel()
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"slot": nonzero_indices, "value": total[nonzero_indices]}
            )

        sums = self._rows.mapInArrow(sum_partition, "slot bigint, value double")
        if size * self._n_tasks > MAX_COLLECTED_VALUES:
            sums = sums.groupBy("slot").agg(F.sum("value").alias("value"))
        try:
            table = sums.toArrow()
        finally:
            broadcast_params.destroy()
        return np.bincount(
            table["slot"].to_numpy(), table["value"].to_numpy(), size
        ).reshape(shape)


@contextmanager
def cached_samples(rows: DataFrame) -> Iterator[CachedSamples]:
    """Cache ``rows`` on the executors for the duration of a fit. Lost blocks are recomputed."""
    # Each task returns a model-sized partial sum, so the task count must not grow with the file count.
    # Coalesce before caching: partitions coalesced afterwards keep only host-level locality, so each
    # scan would fetch most blocks from other executors on the same host.
    n_tasks = get_default_task_count(rows.sparkSession)
    rows = rows.coalesce(n_tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield CachedSamples(rows, n_tasks)
    finally:
        rows.unpersist()


def log_softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    shifted = logits - logits.max(axis=axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=axis, keepdims=True))
