"""Join helpers that handle skewed keys.

A table is broadcast only after :func:`~spanlab.execution.is_broadcastable` has checked its size.
Larger tables fall back to a shuffle join that returns the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from spanlab.execution import is_broadcastable, materialize, get_default_task_count

# A hot key gets one salt per ROWS_PER_SALT rows, capped at SALTS_PER_TASK salts per task.
ROWS_PER_SALT = 512
SALTS_PER_TASK = 16
# Only the most frequent keys are salted. Keys past this limit each hold less than
# 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if is_broadcastable(df) else df


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it is already broadcastable.

    Intended for results that are usually much smaller than their inputs. Adaptive query execution
    (AQE) would only learn the actual size after shuffling the other side of the join.
    """
    return df if is_broadcastable(df) else materialize(df)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join against the distinct keys. Small key sets are broadcast to avoid a shuffle."""
    return df.join(
        broadcast_if_small(materialize_with_stats(keys_df.distinct())),
        keys_df.columns,
        how,
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``join_keys``; ``how`` is inner or left.

    ``count`` optionally names a lookup column holding the row count per key, which avoids an
    extra scan of ``df`` to detect hot keys.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    key_counts = (
        lookup_df.selectExpr(*join_keys, f"{count} AS count")
        if count
        else df.groupBy(*join_keys).count()
    )
    return _salted_join(df, lookup_df, key_counts, list(join_keys), how)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    join_keys: list[str],
    how: str,
) -> DataFrame:
    """Run a sort-merge join with salting for hot keys.

    Rows with a hot key are spread across salts, and the lookup row is replicated once per salt.
    Other keys are not replicated, so the lookup table is shuffled roughly once. AQE skew handling
    is not enough: it is based on bytes read, while the cost here is the data joined onto each row.

    The salt is a hash of the first non-key column, usually the row id, and the source partition
    id. The partition id spreads out duplicate rows and, unlike a random number, is stable across
    task retries. The remaining columns are excluded from the hash to allow column pruning.
    """
    max_salts = SALTS_PER_TASK * get_default_task_count(df.sparkSession)
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in join_keys)
    hot_keys = broadcast(
        key_counts.filter(f"{keys_not_null} AND count > {ROWS_PER_SALT}")
        .orderBy(desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *join_keys,
            f"int(least(ceil(count / {ROWS_PER_SALT}), {max_salts})) AS _slices",
        )
    )
    hash_column = next(
        (f"`{name}`" for name in df.columns if name not in join_keys), "0"
    )
    n_salts_expr = f"coalesce(_slices, if({keys_not_null}, 1, {max_salts}))"
    salted_df = df.join(hot_keys, join_keys, "left").selectExpr(
        "* EXCEPT (_slices)",
        f"pmod(hash({hash_column}, spark_partition_id()), {n_salts_expr}) AS _slice",
    )
    salted_lookup_df = lookup_df.join(hot_keys, join_keys, "left").selectExpr(
        "* EXCEPT (_slices)", "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*join_keys, "_slice"], how
    ).drop("_slice")
