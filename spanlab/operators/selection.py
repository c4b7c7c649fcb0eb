"""Exact order statistics and moments of numeric columns, without sorting or collecting values.

The first scan builds a histogram by sign and binary exponent, which locates each requested rank in
a known value range. Each further scan splits that range into ``HISTOGRAM_BINS`` bins, until the
rank is the minimum or maximum of its range. A double has 52 fraction bits, so at most five further
scans are needed regardless of row count or cardinality; one or two are typical.
Only per-range aggregates are shuffled or collected to the driver.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

HISTOGRAM_BINS = 2**12
# Every value is an integer multiple of 2**(exponent - MANTISSA_BITS), even if the exponent is
# rounded up. To square that integer, it is split into two limbs whose products fit in 64 bits.
MANTISSA_BITS, LIMB_BITS = 53, 27

_RANGE_AGGREGATES = ("count(*) AS n", "min(value) AS low", "max(value) AS high")


class ValueRange(NamedTuple):
    """A range of ``n`` values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    first_rank: int
    n: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bounds alone do not determine it."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.n - 1 else None


@dataclass
class ColumnSummary:
    """Ranges and exact sums of a column's finite values, plus null, NaN and infinity counts."""

    ranges: list[ValueRange] = field(default_factory=list)
    total: Fraction = Fraction()
    squares: Fraction = Fraction()
    others: Counter = field(default_factory=Counter)

    @property
    def n(self) -> int:
        return sum(value_range.n for value_range in self.ranges)


def summarize_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    """Summarize columns as doubles in one scan, counting nulls, NaNs and infinities separately."""
    kind = """CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
        WHEN abs(value) = double('inf') THEN 'infinite' END AS kind"""
    sum_terms = {
        "sum": "whole",
        "tops": "top * top",
        "mixed": "top * rest",
        "rests": "rest * rest",
    }
    histogram = (
        _unpivot_values(df, columns)
        .selectExpr("name", kind, "if(kind IS NULL, value, 0) AS finite")
        .selectExpr(
            "name",
            "kind",
            "finite AS value",
            "nvl(floor(log2(abs(finite))), 0) AS power",
        )
        # Scale in two steps because a single factor would overflow for the smallest values.
        .selectExpr("*", f"({MANTISSA_BITS} - power) div 2 AS half")
        .selectExpr(
            "*",
            f"value * pow(2, half) * pow(2, {MANTISSA_BITS} - power - half) AS scaled",
        )
        .selectExpr(
            "*", "bigint(scaled) AS whole", f"shiftright(whole, {LIMB_BITS}) AS top"
        )
        .selectExpr(
            "*",
            f"whole - shiftleft(top, {LIMB_BITS}) AS rest",
            "int(sign(value)) AS sign",
        )
        .groupBy("name", "kind", "sign", "power")
        .agg(
            *map(expr, _RANGE_AGGREGATES),
            *(
                expr(f"sum(cast({term} AS decimal(28, 0))) AS {alias}")
                for alias, term in sum_terms.items()
            ),
        )
    )
    summaries = {name: ColumnSummary() for name in columns}
    finite_bins = defaultdict(list)
    for bin_row in histogram.toArrow().to_pylist():
        summary = summaries[bin_row["name"]]
        if bin_row["kind"] is not None:
            summary.others[bin_row["kind"]] += bin_row["n"]
            continue
        scale = Fraction(2) ** (bin_row["power"] - MANTISSA_BITS)
        total, high_squares, cross_products, low_squares = (
            int(bin_row[name]) for name in sum_terms
        )
        summary.total += total * scale
        summary.squares += (
            (high_squares << 2 * LIMB_BITS)
            + (2 * cross_products << LIMB_BITS)
            + low_squares
        ) * scale**2
        finite_bins[bin_row["name"]].append(bin_row)
    for name, summary in summaries.items():
        summary.ranges = _build_ranked_ranges(finite_bins[name], 0)
    return summaries


def select_order_statistics(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    ranks: Mapping[str, Iterable[int]],
) -> dict[tuple[str, int], float]:
    """Return the finite value at each zero-based rank, keyed by ``(column, rank)``."""
    rank_ranges = {
        (name, rank): _find_range_for_rank(summaries[name].ranges, rank)
        for name in ranks
        for rank in ranks[name]
    }
    while unresolved := {
        key: bounds
        for key, bounds in rank_ranges.items()
        if bounds.value_at(key[1]) is None
    }:
        subranges = _split_ranges(
            df, sorted({(name, bounds) for (name, _), bounds in unresolved.items()})
        )
        for (name, rank), bounds in unresolved.items():
            rank_ranges[name, rank] = _find_range_for_rank(
                subranges[name, bounds], rank
            )
    return {
        (name, rank): bounds.value_at(rank)
        for (name, rank), bounds in rank_ranges.items()
    }


def exact_quantiles(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles by linear interpolation at ``probability * (n - 1)``."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"shares must lie between 0 and 1, got {probabilities}")
    positions = {
        name: [
            divmod(Fraction(probability) * (summary.n - 1), 1)
            for probability in probabilities
        ]
        for name, summary in summaries.items()
        if summary.n
    }
    ranks = {
        name: [
            r for rank, weight in positions[name] for r in (rank, rank + (weight > 0))
        ]
        for name in positions
    }
    values = select_order_statistics(df, summaries, ranks)

    def interpolate(name: str, rank: int, weight: Fraction) -> float:
        low = Fraction(values[name, rank])
        high = Fraction(values[name, rank + (weight > 0)])
        return float(low + (high - low) * weight)

    quantiles = {
        name: [interpolate(name, *position) for position in positions[name]]
        for name in positions
    }
    return {
        name: quantiles.get(name, [None] * len(probabilities)) for name in summaries
    }


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    structs = [
        struct(lit(c).alias("name"), expr(f"double(`{c}`) AS value")) for c in columns
    ]
    return df.select(inline(array(*structs)))


def _split_ranges(
    df: DataFrame, column_ranges: list[tuple[str, ValueRange]]
) -> dict[tuple[str, ValueRange], list[ValueRange]]:
    """Split each column range into equal-width bins in a single scan."""
    value, cases = col("value"), []
    for range_index, (name, bounds) in enumerate(column_ranges):
        bin_index = floor(
            (value - bounds.low) / (bounds.high - bounds.low) * HISTOGRAM_BINS
        )
        in_range = (col("name") == name) & value.between(bounds.low, bounds.high)
        cases.append(
            when(
                in_range,
                struct(lit(range_index).alias("number"), bin_index.alias("slot")),
            )
        )
    histogram = (
        _unpivot_values(df, sorted({name for name, _ in column_ranges}))
        .withColumn("place", coalesce(*cases))
        .filter("place IS NOT NULL")
        .groupBy("place.number", "place.slot")
        .agg(*map(expr, _RANGE_AGGREGATES))
    )
    bins_by_range = defaultdict(list)
    for bin_index in histogram.toArrow().to_pylist():
        bins_by_range[column_ranges[bin_index["number"]]].append(bin_index)
    if any(
        sum(bin_row["n"] for bin_row in bins_by_range[key]) != key[1].n
        for key in column_ranges
    ):
        raise RuntimeError("the rows changed between two scans; store them first")
    return {
        key: _build_ranked_ranges(bins_by_range[key], key[1].first_rank)
        for key in column_ranges
    }


def _build_ranked_ranges(bins: list[dict], first_rank: int) -> list[ValueRange]:
    ranges = []
    for bin_row in sorted(bins, key=lambda bin_row: bin_row["low"]):
        ranges.append(
            ValueRange(first_rank, bin_row["n"], bin_row["low"], bin_row["high"])
        )
        first_rank += bin_row["n"]
    return ranges


def _find_range_for_rank(ranges: list[ValueRange], rank: int) -> ValueRange:
    if not ranges or not 0 <= rank < ranges[-1].first_rank + ranges[-1].n:
        raise IndexError(f"no value has the rank {rank}")
    return ranges[bisect_right(ranges, rank, key=attrgetter("first_rank")) - 1]
