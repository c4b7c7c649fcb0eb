"""Assign whole groups of documents to shards of nearly equal byte size, using differencing.

The differencing method is sequential, so groups are hashed into bounded-size buckets (``lot``) that
are partitioned in parallel. Groups too large for a bucket are assigned first, recursively. Each
bucket then solves a scaled-down version of the full problem: it starts from the current shard
loads, scaled by its fraction of the unassigned bytes. One bucket is processed last to correct the
remaining imbalance.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    row_number,
    sha2,
    substring,
    unhex,
)

from spanlab.execution import materialize, get_default_task_count, temporary_tables
from spanlab.llm.differencing import partition
from spanlab.llm.frames import temp_column_name, with_prefix_sum
from spanlab.operators.joins import lookup_join

# Target number of groups per shard in a bucket. Each group in a bucket is at most
# HEAVY_GROUP_FACTOR times the mean group size.
LOT_GROUPS_PER_SHARD = 1024
HEAVY_GROUP_FACTOR = 64
# Maximum number of duplicate rows of a document in one row_number window partition.
PIECE_ROWS = 2**13


def assign_shards(
    docs: DataFrame, n_shards: int = 16, group: Column | None = None
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    Slots are contiguous and assigned in pseudo-random order. A row's size is the UTF-8 byte length
    of its text plus 1. Rows with the same ``group`` value (the text by default) go to the same
    shard. Null texts and groups are treated as empty strings. Duplicate rows and null ids get
    slots like any other row.

    A group larger than the average shard size gets a dedicated shard. Some shards stay empty if
    there are fewer groups than shards. Ties in group size are broken by digest. Texts are never
    truncated and are shuffled once. Empty input gives empty output. Existing ``size``, ``shard``
    and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, got {n_shards}")
    spark = docs.sparkSession
    size = expr("coalesce(octet_length(text), 0) + 1L")
    group_key = col("text") if group is None else group
    digest = substring(unhex(sha2(concat_ws("", group_key.cast("string")), 256)), 1, 16)
    doc_key = concat(digest, expr("binary(concat_ws('', doc_id))"))
    key_col, salt_col, shard_col, start_col = (temp_column_name() for _ in range(4))
    docs = docs.withColumns({key_col: doc_key, salt_col: lit(0), "size": size})

    with temporary_tables(spark) as persist:
        chunks = _pieces(docs.select(key_col, salt_col, "size"))
        if chunks.filter(col("n_rows") > PIECE_ROWS).count():
            # Duplicate rows differ only by position, which is stable only once materialized.
            salt = expr(f"monotonically_increasing_id() div {PIECE_ROWS}")
            docs = persist(docs.withColumn(salt_col, salt))
            chunks = _pieces(docs.select(key_col, salt_col, "size"))
        start_slots = persist(_compute_start_slots(chunks, n_shards)).toDF(
            key_col, salt_col, shard_col, start_col
        )

    slot = (
        col(start_col)
        + row_number().over(Window.partitionBy(key_col, salt_col).orderBy(key_col))
        - 1
    )
    return (
        docs.join(start_slots, [key_col, salt_col])
        .withColumns({"shard": col(shard_col), "slot": slot})
        .drop(key_col, salt_col, shard_col, start_col)
    )


def balance_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` to a materialized DataFrame with a unique ``group`` and a positive ``size``."""
    groups_per_bucket = LOT_GROUPS_PER_SHARD * n_shards
    n_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    if n_groups <= groups_per_bucket:
        return _place(groups.withColumn("lot", lit(0)), [0] * n_shards, total_size)

    is_heavy = col("size") > HEAVY_GROUP_FACTOR * total_size / n_groups
    assigned = balance_groups(groups.filter(is_heavy), n_shards)
    buckets = groups.filter(~is_heavy).withColumn(
        "lot", expr(f"pmod(xxhash64(group), {-(-n_groups // groups_per_bucket)})")
    )
    for predicate in ("lot > 0", "lot = 0"):
        shard_sizes = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
        loads = [shard_sizes.get(shard, 0) for shard in range(n_shards)]
        assigned = assigned.union(
            _place(buckets.filter(predicate), loads, total_size - sum(loads))
        )
    return assigned


def _pieces(df: DataFrame) -> DataFrame:
    """Aggregate size and row count per chunk, a (``document``, ``run``) pair.

    ``run`` salts a document's duplicate rows, so chunks stay small regardless of group size.
    """
    by_chunk = df.toDF("document", "run", "size").groupBy("document", "run")
    return materialize(
        by_chunk.agg(F.sum("size").alias("size"), expr("count(*) n_rows"))
    )


def _compute_start_slots(chunks: DataFrame, n_shards: int) -> DataFrame:
    """Return each chunk's ``document``, ``run``, ``shard`` and starting slot (``before``)."""
    chunks = chunks.withColumn("group", substring("document", 1, 16))
    groups = chunks.groupBy("group").agg(
        F.sum("size").alias("size"), expr("count(*) n")
    )
    assigned = balance_groups(materialize(groups), n_shards).drop("size")
    chunks = materialize(
        lookup_join(chunks, assigned, "group", count="n").drop("group", "size")
    )
    band_expr = f"draw >> {64 - get_default_task_count(chunks.sparkSession).bit_length()} AS band"
    hashed = chunks.selectExpr("*", "xxhash64(document) AS draw", band_expr)
    slots = with_prefix_sum(hashed, "shard", ["draw", "document", "run"], "n_rows")
    return slots.select("document", "run", "shard", "before")


def _place(buckets: DataFrame, loads: list[int], unassigned_size: int) -> DataFrame:
    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.drop_columns("lot").sort_by("group")
        sizes = bucket["size"].to_pylist()
        fraction = sum(sizes) / unassigned_size
        shards = partition(sizes, [round(load * fraction) for load in loads])
        return bucket.append_column("shard", pa.array(shards, pa.int32()))

    schema = f"{buckets.drop('lot').schema.toDDL()}, shard int"
    return materialize(buckets.groupBy("lot").applyInArrow(assign_bucket, schema))
