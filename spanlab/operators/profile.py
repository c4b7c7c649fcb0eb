"""Exact column profiling, with each scan shared across all columns."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, expr, inline, lit, struct

from spanlab.execution import create_local_df
from spanlab.operators.ordering import row_index
from spanlab.operators.selection import (
    ColumnSummary,
    exact_quantiles,
    summarize_columns,
)

SUMMARY_QUANTILES = {"min": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1}
NON_FINITE_KINDS = ("null", "nan", "infinite")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the total row count."""
    entries = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            expr("count(*) AS n_rows"),
            expr(f"count(`{name}`) AS n_non_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count, mode (smallest on ties) and mode frequency."""
    return (
        _build_histograms(df, columns)
        .groupBy("column_name")
        .agg(
            expr("sum(weight) AS n"),
            expr("count(value) AS n_distinct"),
            expr("min(struct(-weight, value)).value AS top"),
            expr("nullif(max(weight), 0) AS freq"),
        )
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and interpolated quartiles of finite values."""
    return describe_floats(df, columns).drop(
        *(f"n_{kind}" for kind in NON_FINITE_KINDS)
    )


def describe_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`describe_numeric` statistics plus ``n_null``, ``n_nan`` and ``n_infinite``.

    Each statistic is rounded only once, at the end, so results do not depend on row order or lose
    precision when magnitudes vary widely. The input is scanned several times and must not change
    between scans; see :mod:`spanlab.operators.selection`.
    """
    summaries = summarize_columns(df, columns)
    quantiles = exact_quantiles(df, summaries, list(SUMMARY_QUANTILES.values()))
    profile_rows = [
        (
            name,
            summary.n,
            *(summary.others[k] for k in NON_FINITE_KINDS),
            *_mean_and_stddev(summary),
            *quantiles[name],
        )
        for name, summary in summaries.items()
    ]
    count_fields = ", ".join(f"n_{kind} bigint" for kind in NON_FINITE_KINDS)
    stat_fields = ", ".join(
        f"{name} double" for name in ("mean", "std", *SUMMARY_QUANTILES)
    )
    schema = f"column_name string, n bigint, {count_fields}, {stat_fields}"
    return create_local_df(df.sparkSession, profile_rows, schema)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value."""
    return df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return :func:`value_counts` with a zero-based ``position`` by descending count, then value."""
    order = [desc("n"), column]
    ranked = row_index(value_counts(df, column), order, "position", unique=True).rows
    return ranked.withColumn("position", col("position").cast("int"))


def _mean_and_stddev(summary: ColumnSummary) -> tuple[float | None, float | None]:
    """Return the mean and sample standard deviation.

    Uses ``Decimal`` because the variance can overflow or underflow a float.
    """
    if summary.n < 2:
        return float(summary.total) if summary.n else None, None
    variance = (summary.squares - summary.total**2 / summary.n) / (summary.n - 1)
    stddev = (Decimal(variance.numerator) / variance.denominator).sqrt()
    return float(summary.total / summary.n), float(stddev)


def _build_histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency of each non-null value as ``column_name, value, weight``.

    A zero-weight placeholder row per column keeps columns with no values in the output.
    """
    counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(count("*").alias("weight"))
    )
    placeholders = [(name, None, 0) for name in columns]
    return counts.unionByName(
        create_local_df(df.sparkSession, placeholders, counts.schema.toNullable())
    )
