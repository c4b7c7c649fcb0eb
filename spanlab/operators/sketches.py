"""Approximate profiling with fixed-size sketches, for exploring a corpus without shuffling it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from spanlab.execution import get_default_task_count

# A sketch keeps the 2^14 smallest hashes: exact up to that cardinality, 0.8% standard error above.
SKETCH_BITS = 14
# The quantile rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counts(
    df: DataFrame, group_column: str, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return the row count and each column's aliased distinct count estimate per non-null group.

    Theta sketches are used because their estimate depends only on the set of values, whereas the
    built-in HLL sketch is sensitive to row order. Values are hashed first because the sketch would
    otherwise skip empty strings.
    """
    estimates = [
        expr(
            f"theta_sketch_estimate(theta_sketch_agg("
            f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {SKETCH_BITS})) AS {alias}"
        )
        for alias, column in columns_by_alias.items()
    ]
    return (
        df.filter(col(group_column).isNotNull())
        .groupBy(group_column)
        .agg(expr("count(*) n_rows"), *estimates)
    )


def approx_quantiles(
    df: DataFrame, group_column: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of ``column`` per group, each with the exact count ``n``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(group_column)
        .agg(
            count(column).alias("n"),
            percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(column),
        )
        .withColumn("percent", lit(list(percentiles)))
        .select(group_column, "n", inline(arrays_zip("percent", column)))
        .select(group_column, "percent", "n", column)
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find repeated values that make up at least ``min_support`` of the non-null values.

    The first scan finds at most ``2 / min_support`` candidate hashes with a frequent-items sketch,
    which has no false negatives. The second counts the candidates and puts all other rows in one
    group. This bounds the number of groups shuffled and makes ``n_estimate`` an exact count.
    """
    values = df.filter(col(column).isNotNull()).select(
        column, xxhash64(column).alias("hash")
    )
    # A single task merges the sketches, so the partition count must not grow with the file count.
    hashes = values.select("hash").coalesce(get_default_task_count(df.sparkSession))
    candidates = hashes.freqItems(["hash"], min_support / 2).first()[0]
    candidates_sql = ", ".join(f"{candidate}L" for candidate in candidates) or "NULL"
    return (
        values.groupBy(
            expr(f"if(hash IN ({candidates_sql}), `{column}`, NULL) AS value")
        )
        .agg(expr("count(*) AS n_estimate"))
        .selectExpr(
            "collect_list(struct(value, n_estimate)) AS counted", "sum(n_estimate) AS n"
        )
        .selectExpr("n", "inline(counted)")
        .filter(
            f"value IS NOT NULL AND n_estimate >= greatest(2, floor(n * {min_support}D))"
        )
        .selectExpr(f"value AS `{column}`", "n_estimate")
    )
