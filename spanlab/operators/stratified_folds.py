"""Stratified group k-fold assignment, grouped by essay and stratified by span type and rating.

Essays are hashed into buckets of bounded size, and one task per bucket assigns folds greedily.
Spark then counts rows per stratum and fold, which scales to any number of strata. While any stratum
is out of tolerance, its essays are shuffled to a task that moves a few of them, taking the counts
of their other strata into account. The total row count is treated as an additional stratum.

If single moves stop improving the balance, essays near the unbalanced strata are searched for move
chains. An assignment is returned only after it has been verified to be within tolerance.
"""

import itertools
import logging
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, lit, when, xxhash64

from spanlab import defaults
from spanlab.execution import materialize
from spanlab.functions.labels import stratum_key
from spanlab.functions.text import is_non_empty
from spanlab.operators.fold_balancing import (
    TOTAL_STRATUM,
    ESSAY_SLACK,
    LOPSIDED_ABOVE,
    LOPSIDED_SLACK,
    STRATUM_SLACK,
    TOTAL_SLACK,
    assign_bucket_folds,
    rebalance_bucket,
)
from spanlab.operators.fold_chains import MoveChainSearch, StratumLoad
from spanlab.operators.folds import require_enough_essays, sum_per_fold
from spanlab.operators.joins import filter_by_keys, lookup_join
from spanlab.schemas import RATING_COLUMN

log = logging.getLogger(__name__)

BUCKET_ESSAYS = 2**14
# Essays with more than this fraction of all rows share a bucket, so they are spread across folds.
LARGE_ESSAY_SHARE = 2**-10
# Switch from single moves to move chains after this many consecutive rounds without improvement.
PATIENCE = 3
# A chain search starts from up to MAX_SEARCH_STRATA unbalanced strata. Each hop adds up to
# ESSAYS_PER_HOP essays per fold and reached stratum. The hop count doubles after a failed search.
MAX_SEARCH_STRATA = 64
ESSAYS_PER_HOP = 32
FIRST_HOPS, MAX_HOPS = 2, 32
SEARCHED_ESSAYS = 2**15

_ESSAY_SCHEMA = "essay_id string, n_rows long, cells array<struct<stratum: long, n: long>>, kfold int"


@dataclass(frozen=True)
class BalanceTolerance:
    """Allowed deviation from the per-fold target, a stratum's row count divided by the fold count.

    The tolerance is the fraction ``stratum`` of the target (``total`` for the overall row count),
    plus ``essays`` times the stratum's second largest per-essay count. A stratum is exempt as
    skewed if a single essay holds more than the fraction ``lopsided`` of the target.
    """

    stratum: float = STRATUM_SLACK
    total: float = TOTAL_SLACK
    essays: float = ESSAY_SLACK
    lopsided: float = LOPSIDED_ABOVE


class UnbalancedFoldsError(ValueError):
    """Raised when no fold assignment within tolerance is found."""


def stratified_group_kfold(
    spans: DataFrame,
    n_folds: int = defaults.N_FOLDS,
    seed: int = defaults.SEED,
    tolerance: BalanceTolerance = BalanceTolerance(),
) -> DataFrame:
    """Return a fold table with no empty folds and all strata within ``tolerance``, or raise.

    The result is deterministic for the same rows and seed, regardless of row order. Spans with a
    missing type or rating form a separate stratum.
    """
    stratum = xxhash64(
        when(
            is_non_empty("discourse_type") & is_non_empty(RATING_COLUMN), stratum_key()
        )
    )
    total_cell = f"array(struct({TOTAL_STRATUM}L AS stratum, sum(n) AS n))"
    essays = materialize(
        spans.filter("essay_id != ''")
        .groupBy("essay_id", stratum.alias("stratum"))
        .agg(expr("count(*) AS n"))
        .groupBy("essay_id")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(
                f"sort_array(collect_list(struct(stratum, n)) || {total_cell}) AS cells"
            ),
        )
    )
    n_essays, n_rows = essays.agg(count("*"), F.sum("n_rows")).first()
    require_enough_essays(n_essays, n_folds)
    n_buckets = math.ceil(n_essays / BUCKET_ESSAYS)
    bucket = f"if(n_rows > {LARGE_ESSAY_SHARE * n_rows}, 0, pmod(draw, {n_buckets})) AS bucket"
    random_key = f"xxhash64({seed}, essay_id) AS draw"
    buckets = essays.selectExpr("*", random_key, bucket).groupBy("bucket")
    assigned = buckets.applyInArrow(
        lambda bucket: assign_bucket_folds(bucket, n_folds), _ESSAY_SCHEMA
    )
    rebalanced, excess = _rebalance_with_single_moves(
        materialize(assigned), n_folds, tolerance
    )
    return (
        _rebalance_with_move_chains(rebalanced, n_folds, tolerance)
        if excess
        else rebalanced
    ).drop("cells")


def _rebalance_with_single_moves(
    essays: DataFrame, n_folds: int, tolerance: BalanceTolerance
) -> tuple[DataFrame, int]:
    """Run rounds of single-essay moves and return the best assignment with its remaining excess."""
    best_assignment = essays
    min_excess = math.inf
    best_iteration = 0
    for iteration in itertools.count():
        strata = _compute_stratum_loads(essays, n_folds, tolerance)
        if (excess := _total_excess(strata)) < min_excess:
            best_assignment = essays
            min_excess = excess
            best_iteration = iteration
        if excess == 0 or iteration - best_iteration >= PATIENCE:
            return best_assignment, min_excess
        essays = _run_rebalance_round(essays, materialize(strata), n_folds, iteration)


def _rebalance_with_move_chains(
    essays: DataFrame, n_folds: int, tolerance: BalanceTolerance
) -> DataFrame:
    """Apply move chains until the excess is zero. Counts are exact, so it never increases."""
    search_all = essays.count() <= SEARCHED_ESSAYS
    n_hops = FIRST_HOPS
    previous_excess = math.inf
    for iteration in itertools.count():
        strata = materialize(_compute_stratum_loads(essays, n_folds, tolerance))
        if (excess := _total_excess(strata)) == 0:
            return essays
        if excess == previous_excess:
            if search_all or n_hops >= MAX_HOPS:
                worst = strata.orderBy(desc("excess"), "stratum").first()
                raise UnbalancedFoldsError(
                    f"the best folds miss the tolerance by {excess} rows: a stratum has"
                    f" {worst.per_fold} rows per fold instead of {worst.low} to {worst.high}"
                )
            n_hops *= 2
        log.info("searching chains of moves for an excess of %d rows", excess)
        candidates = (
            essays
            if search_all
            else _select_search_neighborhood(essays, strata, n_hops, iteration)
        )
        random_key = xxhash64(lit(iteration), "essay_id")
        with_loads = materialize(_with_stratum_loads(candidates, strata)).withColumn(
            "draw", random_key
        )
        rebalanced = materialize(
            with_loads.groupBy().applyInArrow(_search_move_chains, _ESSAY_SCHEMA)
        )
        unchanged = filter_by_keys(essays, rebalanced.select("essay_id"), "left_anti")
        essays = materialize(rebalanced.unionByName(unchanged))
        previous_excess = excess


def _select_search_neighborhood(
    essays: DataFrame, strata: DataFrame, n_hops: int, iteration: int
) -> DataFrame:
    """Select up to ``SEARCHED_ESSAYS`` essays by expanding breadth-first from unbalanced strata."""
    cells = essays.selectExpr(
        "essay_id",
        "kfold",
        f"xxhash64({iteration}, essay_id) draw",
        "explode(cells.stratum) stratum",
    )
    unbalanced = strata.filter("excess > 0").orderBy(
        xxhash64(lit(iteration), "stratum")
    )
    reached_strata = unbalanced.limit(MAX_SEARCH_STRATA)
    selected_ids = essays.select("essay_id").limit(0)
    row_number = F.row_number().over(
        Window.partitionBy("stratum", "kfold").orderBy("draw")
    )
    n_selected = 0
    for hop in range(n_hops):
        candidates = filter_by_keys(cells, reached_strata.select("stratum"))
        neighbors = (
            candidates.join(broadcast(selected_ids), "essay_id", "left_anti")
            .withColumn("place", row_number)
            .filter(col("place") <= ESSAYS_PER_HOP)
            .groupBy("essay_id", "draw")
            .agg(F.min("place").alias("place"))
            .orderBy("place", "draw")
            .limit((SEARCHED_ESSAYS - n_selected) // (n_hops - hop))
        )
        selected_ids = materialize(selected_ids.union(neighbors.select("essay_id")))
        if n_selected == (n_selected := selected_ids.count()):
            break
        reached_strata = cells.join(broadcast(selected_ids), "essay_id")
    return materialize(essays.join(broadcast(selected_ids), "essay_id"))


def _search_move_chains(essays: pa.Table) -> pa.Table:
    essays = essays.sort_by("draw")
    cells = [
        tuple((c["stratum"], c["n"]) for c in essay_cells)
        for essay_cells in essays["cells"].to_pylist()
    ]
    strata = {
        stratum["stratum"]: StratumLoad(
            stratum["per_fold"], stratum["low"], stratum["high"]
        )
        for essay_strata in essays["strata"]
        for stratum in essay_strata.as_py()
    }
    search = MoveChainSearch(cells, essays["kfold"].to_pylist(), strata)
    search.repair()
    projected = essays.select(["essay_id", "n_rows", "cells"])
    return projected.append_column("kfold", pa.array(search.folds, pa.int32()))


def _total_excess(strata: DataFrame) -> int:
    return strata.agg(F.sum("excess")).first()[0]


def _compute_stratum_loads(
    essays: DataFrame, n_folds: int, tolerance: BalanceTolerance
) -> DataFrame:
    """Compute each stratum's ``per_fold`` counts, their bounds and the ``excess`` outside them."""
    per_fold = ", ".join(f"sum(per_fold[{fold}])" for fold in range(n_folds))
    sizes = "sort_array(flatten(collect_list(array_repeat(n, int(least(n_essays, 2))))), false)"
    relative_tolerance = (
        f"if(stratum = {TOTAL_STRATUM}, {tolerance.total}, {tolerance.stratum})"
    )
    slack = f"""if(sizes[0] * {n_folds} > {tolerance.lopsided} * total, {LOPSIDED_SLACK} * total,
        {relative_tolerance} * due + {tolerance.essays} * coalesce(get(sizes, 1), 0))"""
    lower_bound = f"greatest(ceil(due - slack), if(stratum = {TOTAL_STRATUM}, 1, 0))"
    excess = "aggregate(per_fold, 0L, (sum, n) -> sum + greatest(n - high, low - n, 0))"
    return (
        essays.selectExpr("kfold", "inline(cells)")
        .groupBy("stratum", "n")
        .agg(sum_per_fold("n", n_folds), expr("count(*) AS n_essays"))
        .groupBy("stratum")
        .agg(
            expr(f"array({per_fold}) AS per_fold"),
            expr(f"{sizes} AS sizes"),
            expr("sum(n * n_essays) AS total"),
        )
        .selectExpr("*", f"total / {n_folds} AS due", f"{slack} AS slack")
        .selectExpr("*", f"{lower_bound} AS low", "floor(due + slack) AS high")
        .selectExpr(
            "* EXCEPT (sizes, due, slack)",
            "greatest(slack, 1) slack",
            f"{excess} excess",
        )
    )


def _with_stratum_loads(essays: DataFrame, strata: DataFrame) -> DataFrame:
    """Add each essay's loads as ``strata`` and its smallest unbalanced stratum as ``owner``."""
    cells = essays.selectExpr("* EXCEPT (cells)", "inline(cells)")
    load_struct = "struct(stratum, per_fold, slack, low, high, excess)"
    return (
        lookup_join(cells, strata, "stratum", count="total")
        .groupBy("essay_id", "n_rows", "kfold")
        .agg(
            expr("sort_array(collect_list(struct(stratum, n))) AS cells"),
            expr(f"sort_array(collect_list({load_struct})) AS strata"),
            expr("min(if(excess > 0, struct(total, stratum), NULL)) AS owner"),
        )
    )


def _run_rebalance_round(
    essays: DataFrame, strata: DataFrame, n_folds: int, iteration: int
) -> DataFrame:
    """Rebalance essays bucketed by their smallest unbalanced stratum, salting large strata."""
    with_loads = materialize(_with_stratum_loads(essays, strata))
    movable = with_loads.filter("owner IS NOT NULL")
    n_buckets = math.ceil(movable.count() / BUCKET_ESSAYS)
    salt = f"pmod(draw, owner.total div {BUCKET_ESSAYS} + 1)"
    rebalanced = (
        movable.selectExpr("*", f"xxhash64({iteration}, essay_id) AS draw")
        .selectExpr(
            "*",
            f"pmod(xxhash64({iteration}, owner.stratum, {salt}), {n_buckets}) AS bucket",
        )
        .groupBy("bucket")
        .applyInArrow(lambda bucket: rebalance_bucket(bucket, n_folds), _ESSAY_SCHEMA)
    )
    return materialize(
        rebalanced.unionByName(
            with_loads.filter("owner IS NULL").select(rebalanced.columns)
        )
    )
