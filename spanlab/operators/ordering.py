"""Contiguous row indexing, sharding and shuffling without moving a table to a single partition."""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from spanlab import defaults
from spanlab.execution import collection_literal, materialize, get_default_task_count
from spanlab.functions.text import text_digest

# Maximum number of copies of a row generated per chunk when expanding duplicates.
COPY_RUN = 10_000


class IndexedRows(NamedTuple):
    """Indexed rows and the row count per group. Ungrouped rows are counted under group 0."""

    rows: DataFrame
    counts: Counter


def range_sort(
    df: DataFrame, keys: Sequence[Column | str], unique: bool = False
) -> DataFrame:
    """Sort globally, splitting ties of any size across partitions. See :func:`row_index` for ``unique``."""
    if not unique:
        df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _serial"))
        keys = [*keys, "_serial"]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_serial")


def row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_index",
    within: str | None = None,
    unique: bool = False,
) -> IndexedRows:
    """Add a contiguous zero-based index sorted by ``order``, restarting for each ``within`` value.

    Rows are range-partitioned, sorted and materialized, then each partition is offset by the number
    of preceding rows. One count per partition and group is collected to the driver, so ``within``
    must have low cardinality, although groups can be of any size. For high-cardinality keys, use
    :func:`index_within_groups`.

    Unless ``order`` is known to be ``unique``, rows are first materialized with a tie-breaker ID.
    This allows any number of tied rows to be split across tasks, keeps the split deterministic on
    task retries, and avoids recomputing an expensive input to sample the range boundaries.
    """
    keyed_df = df.selectExpr("*", f"{within or 0} AS _group")
    ranked_df = materialize(
        _with_partition_ids(range_sort(keyed_df, ["_group", *order], unique)),
        compress=False,
    )
    runs_df = ranked_df.groupBy("_part", "_group").agg(
        expr("min(_id) AS first"), expr("count(*)")
    )
    counts = Counter()
    partition_offsets = {}
    group_starts = {}
    n_preceding = 0
    for partition_id, group, first_id, n_rows in sorted(
        runs_df.collect(), key=lambda run: run.first
    ):
        partition_offsets.setdefault(partition_id, n_preceding - first_id)
        group_starts.setdefault(group, n_preceding)
        counts[group] += n_rows
        n_preceding += n_rows

    offsets = [
        partition_offsets.get(partition_id, 0)
        for partition_id in range(max(partition_offsets, default=0) + 1)
    ]
    position = col("_id") + get(collection_literal(offsets, "array<bigint>"), "_part")
    if within:
        # Map lookups are linear scans, so put the largest groups first.
        starts = {group: group_starts[group] for group, _ in counts.most_common()}
        null_start = lit(starts.pop(None, 0))
        group_start = collection_literal(starts, "map<string, bigint>")[
            expr("string(_group)")
        ]
        position -= coalesce(group_start, null_start)
    return IndexedRows(ranked_df.select(*df.columns, position.alias(name)), counts)


def index_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    name: str = "row_index",
    unique: bool = False,
) -> DataFrame:
    """Add a zero-based index per group, sorted by ``order``, for any number and size of groups.

    This is a segmented prefix sum. Rows are range-sorted by group and order, so a skewed group is
    spread over many partitions, and each partition numbers its own runs of equal keys. Only the
    first run can continue from an earlier partition, so just one row per partition is collected to
    compute the offsets. ``group_cols`` must have atomic types; nulls form their own group. See
    :func:`row_index` for ``unique``.
    """
    sorted_df = _with_partition_ids(range_sort(df, [*group_cols, *order], unique))
    ranked_df = materialize(
        sorted_df.withColumn("_place", _offset_in_group_run(group_cols)), compress=False
    )
    boundaries_df = ranked_df.groupBy("_part").agg(
        expr("min(_id) AS first_id"),
        expr("count(*) AS n_rows"),
        expr("max_by(_place, _id) + 1 AS last_run"),
        min_by(struct(*group_cols), "_id").alias("first_group"),
        max_by(struct(*group_cols), "_id").alias("last_group"),
    )
    first_ids, carries = _carries(boundaries_df.toArrow().sort_by("_part"))
    first_id, carry = (
        get(collection_literal(values, "array<bigint>"), "_part")
        for values in (first_ids, carries)
    )
    group_offset = when(col("_id") - col("_place") == first_id, carry).otherwise(0)
    return ranked_df.withColumn(name, col("_place") + group_offset).drop(
        "_part", "_id", "_place"
    )


def take_first_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a zero-based ``position`` as the first column."""
    # Within a single partition, the generated IDs are consecutive from 0.
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.selectExpr("int(monotonically_increasing_id()) AS position", "*")


def assign_equal_shards(
    df: DataFrame, order: Sequence[Column | str], n_shards: int
) -> DataFrame:
    """Add ``row_index`` and split it evenly into contiguous shards; the first shards get any extra rows."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, got {n_shards}")
    indexed_df, counts = row_index(df, order)
    shard_size, remainder = divmod(counts.total(), n_shards)
    shard_expr = (
        f"if(row_index < {remainder * (shard_size + 1)}, row_index div {shard_size + 1},"
        f" (row_index - {remainder}) div {max(shard_size, 1)})"
    )
    return indexed_df.withColumn("shard", expr(f"int({shard_expr})"))


def with_row_digest(df: DataFrame) -> DataFrame:
    """Add ``_digest``, a 16-byte content hash that identifies duplicate rows."""
    return df.withColumn("_digest", substring(text_digest(to_json(struct("*"))), 1, 16))


def count_row_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding their ``_digest`` and their occurrence count ``_copies``.

    The result is partitioned by digest, so it can be joined on that key without another shuffle.
    """
    return (
        with_row_digest(df)
        .groupBy("_digest")
        .agg(first(struct(*df.columns)).alias("_row"), count("*").alias("_copies"))
        .select("_row.*", "_digest", "_copies")
    )


def expand_with_shuffle_key(
    counted_df: DataFrame, seed: int = defaults.SEED
) -> DataFrame:
    """Restore the duplicates removed by :func:`count_row_copies` and add a pseudo-random ``shuffle_key``.

    The key is derived from the row's digest and copy number, so duplicates are distributed like any
    other rows, regardless of input order. For heavily duplicated rows, all chunks after the first
    are repartitioned across tasks.
    """
    chunks_df = counted_df.withColumn(
        "_start", expr(f"explode(sequence(0, _copies - 1, {COPY_RUN}))")
    )
    overflow_df = chunks_df.filter("_start > 0").repartition(
        get_default_task_count(counted_df.sparkSession), "_start", "_digest"
    )
    copy_index_expr = (
        f"explode(sequence(_start, least(_start + {COPY_RUN}, _copies) - 1))"
    )
    return (
        chunks_df.filter("_start = 0")
        .unionByName(overflow_df)
        .withColumn("_copy", expr(copy_index_expr))
        .withColumn("shuffle_key", xxhash64(lit(seed), "_copy", "_digest"))
        .drop("_digest", "_copies", "_start", "_copy")
    )


def shuffle_rows(df: DataFrame, seed: int = defaults.SEED) -> DataFrame:
    """Add ``position``, a reproducible random permutation of 0 to N - 1."""
    keyed_df = expand_with_shuffle_key(count_row_copies(df), seed)
    order = ["shuffle_key", *df.columns]
    return row_index(keyed_df, order, "position", unique=True).rows.drop("shuffle_key")


def _with_partition_ids(df: DataFrame) -> DataFrame:
    """Add the partition ID ``_part`` and a row ``_id`` that is consecutive within each partition."""
    return df.selectExpr(
        "*", "spark_partition_id() _part", "monotonically_increasing_id() _id"
    )


def _offset_in_group_run(group_cols: Sequence[str]) -> Column:
    """Return each row's zero-based offset within its run of equal group keys in the partition.

    A window function would reshuffle the sorted rows and move each group into a single task.
    """

    @arrow_udf("bigint")
    def compute_run_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_offset = None, -1
        for keys in batches:
            is_run_start = _keys_differ(
                keys, pa.concat_arrays([last_key or keys[:1], keys[:-1]])
            )
            row_indices = np.arange(len(keys))
            offsets = row_indices - np.maximum.accumulate(
                np.where(is_run_start, row_indices, -1 - last_offset)
            )
            last_key, last_offset = keys[-1:], offsets[-1]
            yield pa.array(offsets)

    return compute_run_offsets.asNondeterministic()(struct(*group_cols))


def _carries(borders: pa.Table) -> tuple[list[int], list[int]]:
    """Return each partition's first row ID and its first group's row count in earlier partitions."""
    first_groups, last_groups = (
        borders[name].combine_chunks() for name in ("first_group", "last_group")
    )
    continuation_flags = [False, *~_keys_differ(first_groups[1:], last_groups[:-1])]
    n_partitions = 1 + max(borders["_part"].to_pylist(), default=0)
    first_ids = [0] * n_partitions
    carries = [0] * n_partitions
    run_length = 0
    partition_stats = borders.drop_columns(["first_group", "last_group"]).to_pylist()
    for stats, is_continuation in zip(partition_stats, continuation_flags):
        carry = run_length if is_continuation else 0
        first_ids[stats["_part"]], carries[stats["_part"]] = stats["first_id"], carry
        run_length = stats["last_run"] + (
            carry if stats["last_run"] == stats["n_rows"] else 0
        )
    return first_ids, carries


def _keys_differ(keys: pa.StructArray, other_keys: pa.StructArray) -> np.ndarray:
    """Return a mask of rows whose keys differ. As in ``groupBy``, null equals null and NaN equals NaN."""
    diff_mask = np.zeros(len(keys), bool)
    for left, right in zip(keys.flatten(), other_keys.flatten()):
        not_equal = pc.not_equal(left, right)
        if pa.types.is_floating(left.type):
            not_equal = pc.and_not(
                not_equal, pc.and_(pc.is_nan(left), pc.is_nan(right))
            )
        diff_mask |= np.asarray(
            pc.coalesce(not_equal, pc.xor(left.is_null(), right.is_null()))
        )
    return diff_mask
