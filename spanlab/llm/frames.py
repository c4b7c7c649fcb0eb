"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanlab.execution import materialize, repartition_if_needed
from spanlab.llm.arrays import run_start_mask

# Text is processed in slices of about this size to keep a task's arrays small and in CPU cache.
SLICE_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# 16 MB of ids.
MAX_BROADCAST_IDS = 2**21

TextFunction = Callable[[pa.Array], Sequence]


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Repartition long texts across cores if needed and limit the Arrow batch size for UDFs.

    Spark's default batches of up to 64 MB would add several times that to each worker's memory.
    ``BATCH_SETTING`` is set only if unset, and stays on the session because evaluation is lazy.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, 2 * SLICE_BYTES)
    return repartition_if_needed(df)


def compute_text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return evenly sized slices of about ``slice_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    step = sizes.sum() // max(round(sizes.sum() / slice_bytes), 1) + 1
    bounds = [
        *np.flatnonzero(run_start_mask(np.cumsum(sizes) // step)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for text_slice in compute_text_slices(batch["text"]):
            yield batch[text_slice]


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def apply_text_udf(
    text_col: str, func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of ``text_col`` and return a struct column matching ``schema``.

    Only the text column is serialized to Python, and no shuffle is needed.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for text_slice in compute_text_slices(texts, slice_bytes):
            outputs = zip(func(texts[text_slice]), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in outputs]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        col(text_col).cast("string")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same name."""
    df = df.withColumn(temp_col := temp_column_name(), struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest :func:`uniform_hash` keys.

    Rows are prefiltered so that each task contributes only likely candidates to the sort.
    """
    threshold = (2 * limit + 64) / max(df.count(), 1)
    return df.where(sample_key < threshold).orderBy(sample_key).limit(limit)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` so no other column collides or is shuffled."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``doc_id``; texts are shuffled only above ``MAX_BROADCAST_IDS`` ids."""
    ids = materialize(
        ids.select(col("doc_id").alias(join_key := temp_column_name())).distinct()
    )
    hinted_ids = (
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("shuffle_hash")
    )
    return docs.join(hinted_ids, col("doc_id") == col(join_key), how)


def with_prefix_sum(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` partitioned by ``group_col``.

    Scales to groups of any size. The input needs a ``band`` column of bounded cardinality that is
    non-decreasing along ``order_cols``. Band totals are aggregated first, then each band is scanned
    in its own window partition. Neither ``group_col`` nor ``band`` may contain nulls.
    """

    def exclusive_sum(window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(value_col).over(frame) - col(value_col)

    band_offsets = (
        df.groupBy(group_col, "band")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            group_col,
            "band",
            exclusive_sum(Window.partitionBy(group_col).orderBy("band")).alias(
                "before"
            ),
        )
    )
    within_band = exclusive_sum(
        Window.partitionBy(group_col, "band").orderBy(*order_cols)
    )
    return df.join(band_offsets, [group_col, "band"]).withColumn(
        "before", col("before") + within_band
    )
