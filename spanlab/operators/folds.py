"""Cross-validation folds grouped by essay, and per-fold statistics.

A fold table has one row per essay: ``essay_id``, ``n_rows`` and ``kfold``.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, when

from spanlab import defaults
from spanlab.execution import collect_bounded, create_local_df
from spanlab.functions.labels import stratum_key
from spanlab.operators.joins import broadcast_if_small, lookup_join
from spanlab.operators.ordering import IndexedRows, row_index
from spanlab.schemas import RATING_COLUMN

# Sentinel fold for spans without an essay id.
NO_FOLD = -1
# Each fold corresponds to a trained model, so a table with more folds is treated as corrupt.
MAX_FOLDS = 100_000


class RoundRobinAssignment(NamedTuple):
    """Assigns essays with ``size`` rows and a rank in ``[start, stop)`` to ``folds`` round-robin."""

    size: int
    start: int
    stop: int
    folds: list[int]


def require_enough_essays(n_essays: int, n_folds: int) -> None:
    """Raise ``ValueError`` if there are fewer than two folds or any fold would be empty."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    if n_essays < n_folds:
        raise ValueError(
            f"fewer essays than folds: {n_essays} essays for {n_folds} folds"
        )


def group_kfold(spans: DataFrame, n_folds: int = defaults.N_FOLDS) -> DataFrame:
    """Build a fold table by assigning each essay, largest first, to the fold with the fewest rows.

    Ties are broken by descending essay id and ascending fold number. The greedy algorithm is
    sequential, but its result depends only on the number of essays of each size, and N rows allow
    at most sqrt(2N) distinct sizes. Assignments are therefore planned on the size histogram, and
    each essay's fold is looked up by its rank among essays of the same size.
    """
    ranked, counts = _rank_within_sizes(count_rows_per_essay(spans))
    require_enough_essays(counts.total(), n_folds)
    return _apply_assignments(ranked, plan_assignments(counts, [0] * n_folds))


def assign_new_essays(essay_sizes: DataFrame, existing_folds: DataFrame) -> DataFrame:
    """Build a fold table for the essays in ``essay_sizes`` that are not in ``existing_folds``.

    ``essay_sizes`` is the output of :func:`count_rows_per_essay`. New essays are assigned as in
    :func:`group_kfold`, starting from the current row counts of the essays already assigned.
    """
    sizes_by_fold = (
        existing_folds.select("essay_id", "kfold")
        .join(essay_sizes, "essay_id", "left")
        .groupBy("kfold")
    )
    loads = dict(
        collect_bounded(sizes_by_fold.agg(F.sum("n_rows")), MAX_FOLDS, "folds")
    )
    if not loads or set(loads) != set(range(len(loads))):
        raise ValueError(
            f"the known folds must be numbered from 0 on, got {sorted(loads)}"
        )
    ranked, counts = _rank_within_sizes(
        essay_sizes.join(existing_folds, "essay_id", "left_anti")
    )
    return _apply_assignments(
        ranked, plan_assignments(counts, [loads[fold] or 0 for fold in sorted(loads)])
    )


def count_rows_per_essay(spans: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` for each non-empty ``essay_id``."""
    return (
        spans.filter("essay_id != ''")
        .groupBy("essay_id")
        .agg(expr("count(*) AS n_rows"))
    )


def _rank_within_sizes(essay_sizes: DataFrame) -> IndexedRows:
    return row_index(
        essay_sizes, [desc("essay_id")], "rank", within="n_rows", unique=True
    )


def _apply_assignments(
    ranked: DataFrame, assignments: Iterator[RoundRobinAssignment]
) -> DataFrame:
    schema = "size bigint, start bigint, stop bigint, folds array<int>"
    assignments = create_local_df(ranked.sparkSession, list(assignments), schema)
    return ranked.join(
        broadcast(assignments), expr("n_rows = size AND rank >= start AND rank < stop")
    ).selectExpr(
        "essay_id", "n_rows", "folds[int(pmod(rank - start, size(folds)))] AS kfold"
    )


def plan_assignments(
    essays_by_size: Mapping[int, int], loads: Sequence[int]
) -> Iterator[RoundRobinAssignment]:
    """Plan greedy fold assignments from a size histogram and initial fold row counts ``loads``.

    Folds within one essay of the least-loaded fold are filled round-robin until they reach the
    load of the next fold, so each size takes at most a few iterations per fold.
    """
    loads, n_folds = list(loads), len(loads)
    for size, count in sorted(essays_by_size.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            queue = sorted((load, fold) for fold, load in enumerate(loads))
            cutoff = (queue[0][0] + size, queue[0][1])
            folds = [fold for load, fold in queue if (load, fold) < cutoff]
            n = count - n_assigned
            if len(folds) < n_folds:
                gap = queue[len(folds)][0] - loads[folds[-1]]
                n = min(n, len(folds) * max(1, gap // size))
            yield RoundRobinAssignment(size, n_assigned, n_assigned + n, folds)
            for offset, fold in enumerate(folds):
                loads[fold] += size * len(range(offset, n, len(folds)))
            n_assigned += n


def attach_folds(spans: DataFrame, folds: DataFrame) -> DataFrame:
    """Add the essay's ``kfold`` to each span, defaulting to ``NO_FOLD``."""
    joined = lookup_join(
        spans, folds.select("essay_id", "kfold"), "essay_id", how="left"
    )
    return joined.select(*spans.columns, expr(f"coalesce(kfold, {NO_FOLD}) AS kfold"))


def attach_essay_folds(essays: DataFrame, folds: DataFrame) -> DataFrame:
    """Add ``kfold`` to essays so that spans get both text and fold from a single lookup join."""
    return essays.join(
        broadcast_if_small(folds.select("essay_id", "kfold")), "essay_id"
    )


def train_valid_side(held_out_fold: int) -> Column:
    """Return ``valid`` for rows in the held-out fold and ``train`` for all others."""
    return when(col("kfold") == held_out_fold, "valid").otherwise("train")


def train_valid_split(spans_with_folds: DataFrame, held_out_fold: int) -> DataFrame:
    """Add the split label ``side`` and a ``row_index`` within each split, ordered by span id."""
    split_df = spans_with_folds.withColumn("side", train_valid_side(held_out_fold))
    return row_index(split_df, ["discourse_id"], within="side").rows


def count_labels_by_fold(spans: DataFrame, folds: DataFrame) -> DataFrame:
    """Return the count ``n`` of each non-null rating in each fold."""
    return _count_by_fold(spans.select("essay_id", RATING_COLUMN), folds, RATING_COLUMN)


def compute_fold_stratum_shares(
    spans: DataFrame, folds: DataFrame, n_folds: int = defaults.N_FOLDS
) -> DataFrame:
    """Return the count ``n`` and ``share`` of each stratum in each fold, including zero counts."""
    strata = spans.select("essay_id", stratum_key().alias("stratum"))
    return (
        _count_by_fold(strata, folds, "stratum")
        .groupBy("stratum")
        .agg(sum_per_fold("n", n_folds), expr("sum(n) AS total"))
        .selectExpr("stratum", "total", "posexplode(per_fold) AS (kfold, n)")
        .selectExpr("stratum", "kfold", "n", "n / total AS share")
    )


def compute_training_steps(
    spans: DataFrame,
    folds: DataFrame,
    n_folds: int = defaults.N_FOLDS,
    batch_size: int = defaults.BATCH_SIZE,
    accumulation_steps: int = defaults.ACCUMULATION_STEPS,
    epochs: int = defaults.EPOCHS,
) -> DataFrame:
    """Return the training and validation row counts and optimizer steps for each held-out fold."""
    unassigned = spans.filter("essay_id IS NULL OR essay_id = ''").selectExpr(
        f"{NO_FOLD} AS kfold", "1L AS n_rows"
    )
    return (
        folds.select("kfold", "n_rows")
        .unionByName(unassigned)
        .agg(sum_per_fold("n_rows", n_folds), expr("sum(n_rows) AS total"))
        .selectExpr("total", "posexplode(per_fold) AS (kfold, n_valid)")
        .selectExpr("kfold", "total - n_valid AS n_train", "n_valid")
        .selectExpr(
            "*",
            f"n_train * {epochs} div {batch_size * accumulation_steps} AS total_steps",
            f"n_train / {batch_size} AS steps_per_epoch",
        )
    )


def _count_by_fold(df: DataFrame, folds: DataFrame, column: str) -> DataFrame:
    """Count non-null values per fold, pre-aggregating by essay to avoid join skew."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy("essay_id", column)
        .count()
        .join(broadcast_if_small(folds), "essay_id")
        .groupBy("kfold", column)
        .agg(expr("sum(count) AS n"))
    )


def sum_per_fold(column: str, n_folds: int) -> Column:
    """Return the aggregate ``per_fold``, an array of the column's sums indexed by ``kfold``."""
    sums = ", ".join(f"sum(if(kfold = {fold}, {column}, 0))" for fold in range(n_folds))
    return expr(f"array({sums}) AS per_fold")
