"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponential sampling key divided by its quality (Efraimidis and Spirakis, 2006),
and documents are selected in key order until their word count is closest to the remainder.

Only sizes and keys are sorted and aggregated. This yields one cutoff key per source, which each
row's key is then compared against, so no text is shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    struct,
)

from spanlab import defaults
from spanlab.execution import (
    collect_bounded,
    create_local_df,
    materialize,
    get_default_task_count,
    temporary_tables,
)
from spanlab.llm.arrays import run_start_mask, segment_sums
from spanlab.llm.frames import (
    prepare_for_udf,
    apply_text_udf,
    uniform_hash,
    temp_column_name,
    with_struct_fields,
    with_prefix_sum,
)
from spanlab.llm.words import NON_LETTER_TRANSLATION, SPACE, split_words, to_utf8_buffer

MAX_SOURCES = 2**18
MIN_QUALITY, MAX_QUALITY = 1e-6, 1e6

_IS_LETTER = np.frombuffer(NON_LETTER_TRANSLATION, np.uint8) != SPACE
_PLAN_SCHEMA = "source string, number int, source_size long, target double, epochs int, rest double"


class MixConfig(NamedTuple):
    """Settings for a mix of ``budget`` times the corpus word count, up to ``max_epochs`` per source.

    ``weights`` is either a mapping from source to weight, where missing sources get weight 0, or a
    list assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = defaults.SEED


def plan_mix(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, ``copies`` and ``taken``.

    Each source's sampled word count is within half a document of its target. ``quality`` is a
    positive sampling weight that defaults to the score from :func:`measure`; rows where it is null,
    NaN or non-positive get the lowest priority. Null text has zero words, and a null source is
    treated like any other. Rows with the same source, id and text are selected or skipped together.
    The result is independent of row order, and documents are never truncated. Empty input returns
    no rows. Existing columns with any of the five output names are overwritten.
    """
    planned, plan, temp_cols = _with_plan(docs, recipe, quality)
    return with_struct_fields(planned, plan).drop(*temp_cols)


def mix_sources(
    docs: DataFrame, recipe: MixConfig = MixConfig(), quality: Column | None = None
) -> DataFrame:
    """Return each row unchanged, once per copy assigned by :func:`plan_mix`."""
    planned, plan, temp_cols = _with_plan(docs, recipe, quality)
    repeats = explode(array_repeat(lit(0), plan["copies"]))
    return planned.withColumn(repeat_col := temp_column_name(), repeats).drop(
        repeat_col, *temp_cols
    )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], recipe: MixConfig
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap."""
    if not all(
        0 <= value < math.inf for value in (*weights, recipe.budget, recipe.max_epochs)
    ):
        raise ValueError(
            "weights, budget and max_epochs must be finite and not negative"
        )
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(sizes)
    budget = Fraction(recipe.budget) * sum(sizes)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            budget * weights[i] / remaining_weight,
            Fraction(recipe.max_epochs) * sizes[i],
        )
        budget = budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and a heuristic quality score between 0 and 1.

    The score is the fraction of word bytes that are letters, multiplied by the fraction of words
    that differ from the previous word.
    """
    words, (data, bounds) = split_words(texts), to_utf8_buffer(texts)
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    is_run_start = run_start_mask(words.hashes())
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    letter_ratio = segment_sums(_IS_LETTER[data], bounds) / np.maximum(word_bytes, 1)
    return words.counts, letter_ratio * segment_sums(
        is_run_start, words.offsets
    ) / np.maximum(words.counts, 1)


def _with_plan(
    docs: DataFrame, recipe: MixConfig, quality: Column | None
) -> tuple[DataFrame, Column, list[str]]:
    """Return ``docs`` with temporary columns, the per-row plan struct, and those columns' names."""
    spark, (stats_col, quality_col, plan_col) = docs.sparkSession, (
        temp_column_name() for _ in range(3)
    )
    stats_exprs = {
        stats_col: apply_text_udf("text", measure, "size long, quality double")
    }
    # Use a single projection so that a Python quality UDF shares the task's Python worker.
    docs = prepare_for_udf(docs).withColumns(
        stats_exprs | ({} if quality is None else {quality_col: quality})
    )
    weight = (
        col(stats_col)["quality"]
        if quality is None
        else col(quality_col).cast("double")
    )
    weight = least(greatest(nanvl(weight, lit(0)), lit(MIN_QUALITY)), lit(MAX_QUALITY))
    log_key = log(-log(uniform_hash(recipe.seed, "doc_id", "text")) / weight)
    size = col(stats_col)["size"]
    source = col("source").cast("string")

    with temporary_tables(spark):
        sampling_keys = materialize(
            docs.select(source, size.alias("size"), log_key.alias("log_key"))
        )
        source_plans = _plan_sources(sampling_keys, recipe)
        cutoffs = _compute_cutoffs(
            sampling_keys, create_local_df(spark, source_plans, _PLAN_SCHEMA)
        )
    rows = [(*row, cutoffs.get(i, -math.inf)) for i, row in enumerate(source_plans)]
    plans = create_local_df(spark, rows, f"{_PLAN_SCHEMA}, cut_off double")
    plans = broadcast(plans.select(struct("*").alias(plan_col)))
    source_plan = col(plan_col)

    copies = source_plan["epochs"] + (log_key <= source_plan["cut_off"]).cast("int")
    plan = struct(
        size.alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.alias("copies"),
        (copies * size).alias("taken"),
    )
    return (
        docs.join(plans, source.eqNullSafe(source_plan["source"])),
        plan,
        [stats_col, quality_col, plan_col],
    )


def _plan_sources(sampling_keys: DataFrame, recipe: MixConfig) -> list[tuple]:
    size_by_source = sampling_keys.groupBy("source").agg(F.sum("size"))
    totals = dict(collect_bounded(size_by_source, MAX_SOURCES, "sources"))
    sources = sorted(totals, key=lambda source: (source is None, source))
    sizes = [totals[source] for source in sources]
    if isinstance(recipe.weights, Mapping):
        weights = [recipe.weights.get(source, 0) for source in sources]
    else:
        weights = list(islice(cycle(recipe.weights), len(sources)))
    plans = []
    for i, target in enumerate(compute_source_targets(sizes, weights, recipe)):
        epochs, remainder = divmod(target, max(sizes[i], 1))
        plans.append((sources[i], i, sizes[i], float(target), epochs, float(remainder)))
    return plans


def _compute_cutoffs(sampling_keys: DataFrame, plans: DataFrame) -> dict[int, float]:
    """Map each source index to the largest log key selected for its fractional epoch."""
    # Regardless of quality scores, a log-key bucket holds under 0.37 / n_buckets of a source's rows.
    n_buckets = get_default_task_count(sampling_keys.sparkSession)
    plans = broadcast(plans.filter("rest > 0").withColumnRenamed("source", "planned"))
    size_by_key = (
        sampling_keys.join(plans, expr("source <=> planned"))
        .groupBy("number", "rest", "log_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("band", floor(col("log_key") * n_buckets))
    )
    cumulative = with_prefix_sum(size_by_key, "number", ["log_key"], "size")
    selected = cumulative.filter("before + size / 2 <= rest")
    return dict(selected.groupBy("number").agg(F.max("log_key")).collect())
