"""Shared streaming utilities: the micro-batch sink and stream deduplication."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanlab.execution import session_defaults, temporary_tables, write_intermediate
from spanlab.sources.stored_table import StoredTable

PROGRESS_DIR = "progress"
# Without a watermark, state grows with the corpus and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    folder: str,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingJob:
    """Start a query that calls ``process_batch`` with each micro-batch and its id.

    The batch id serves as the table version. Without a trigger ``interval`` such as
    ``"1 minute"``, the job processes all available data and stops.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch: it feeds several outputs, and state must advance even if all skip it.
        # Read it back in the caller's session, because the query's own session has AQE disabled.
        with temporary_tables(spark):
            materialized_batch = spark.read.schema(batch.schema).parquet(
                write_intermediate(batch)
            )
            process_batch(materialized_batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with session_defaults(spark, STATE_STORE_SETTINGS):
        return StreamingJob(
            writer.start(checkpointLocation=f"{folder}/{PROGRESS_DIR}"), table
        )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late its duplicates arrive.

    Streaming deduplication sends all rows for a key to one task, so exact duplicates are dropped
    within each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_rows = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_rows.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
