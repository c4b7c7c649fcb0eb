"""Apply early stopping to validation loss logs.

An evaluation is an improvement if its loss is finite and at least ``min_gain`` below that of the
last improvement. A fit stops after ``patience`` consecutive evaluations without improvement. The
best loss is not the running minimum, so it requires a sequential scan instead of a window function.

A fit can log any number of evaluations, so its steps are split into blocks to avoid collecting an
unbounded array. To keep running, a fit must improve within the first ``patience`` evaluations of a
block, after which earlier history is irrelevant. A block can therefore be summarized by that many
*entries*, each holding an evaluation and the outcome of scanning the rest of the block if that
evaluation improves. Adjacent blocks are merged into wider blocks of the same form until few enough
entries remain to scan the fit in a single pass.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    size,
    struct,
    transform,
    when,
)

from spanlab import defaults
from spanlab.functions.probabilities import is_finite
from spanlab.operators.ordering import row_index

FIT_KEY = ("run_id", "fold")
EVAL_KEY = (*FIT_KEY, "step")
# Width of the smallest blocks in training steps, which also caps their number of evaluations.
BLOCK_STEPS = 2**20
BLOCKS_PER_MERGE = 2**12

# Early-stopping state before the first evaluation, and immediately after an improvement.
_INITIAL_STATE = """struct(bigint(NULL) AS best_step, double(NULL) AS best_loss,
    bigint(NULL) AS stop_step, 0L AS n_checks, 0 AS misses, bigint(NULL) AS last_step)"""
_STATE_AFTER_IMPROVEMENT = """struct(bigint(step) AS best_step, valid_loss AS best_loss,
    bigint(NULL) AS stop_step, 1L AS n_checks, 0 AS misses, bigint(step) AS last_step)"""


def get_latest_evaluations(log_df: DataFrame) -> DataFrame:
    """Return the latest evaluation for each fit and step, breaking ties by lowest loss.

    Non-finite losses become null.
    """
    negated_loss = when(is_finite("valid_loss"), -col("valid_loss")).alias("gain")
    return (
        log_df.groupBy(*EVAL_KEY)
        .agg(F.max(struct("logged_at", negated_loss)).alias("entry"))
        .selectExpr(*EVAL_KEY, "-entry.gain AS valid_loss", "entry.logged_at")
    )


def select_best_checkpoint(
    log_df: DataFrame,
    patience: int = defaults.PATIENCE,
    min_gain: float = defaults.MIN_GAIN,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Return ``best_step, best_loss, stop_step, n_checks`` for each fit under early stopping.

    The log is first deduplicated with :func:`get_latest_evaluations`.
    """
    if patience < 1:
        raise ValueError(f"patience must be positive, got {patience}")

    def update_state(state: Column, entry: Column) -> Column:
        should_skip = state.stop_step.isNotNull() | (entry.step <= state.last_step)
        is_improvement = entry.loss <= coalesce(state.best_loss - min_gain, entry.loss)
        improved_state = entry.outcome.withField(
            "n_checks", state.n_checks + entry.outcome.n_checks
        )
        unimproved_state = (
            state.withField("stop_step", when(state.misses + 1 >= patience, entry.step))
            .withField("n_checks", state.n_checks + 1)
            .withField("misses", state.misses + 1)
            .withField("last_step", entry.step)
        )
        return (
            when(should_skip, state)
            .when(is_improvement, improved_state)
            .otherwise(unimproved_state)
        )

    def scan_entries(entries: Column | str) -> Column:
        return aggregate(entries, expr(_INITIAL_STATE), update_state)

    def with_block_outcome(entry: Column, index: Column) -> Column:
        return entry.withField(
            "outcome", scan_entries(F.slice("entries", index + 1, size("entries")))
        )

    sorted_entries = expr("sort_array(collect_list(entry)) AS entries")
    block_entries = explode(
        transform(F.slice("entries", 1, patience), with_block_outcome)
    )
    entries_df = get_latest_evaluations(log_df).selectExpr(
        *FIT_KEY,
        f"struct(bigint(step) AS step, valid_loss AS loss, {_STATE_AFTER_IMPROVEMENT} AS outcome) AS entry",
    )
    for width in _iter_block_widths(log_df, block_steps):
        blocks_df = entries_df.groupBy(*FIT_KEY, expr(f"entry.step div {width}")).agg(
            sorted_entries
        )
        entries_df = blocks_df.select(*FIT_KEY, block_entries.alias("entry"))
    fits_df = entries_df.groupBy(*FIT_KEY).agg(sorted_entries)
    return fits_df.select(*FIT_KEY, inline(array(scan_entries("entries")))).drop(
        "misses", "last_step"
    )


def rank_runs(checkpoints_df: DataFrame) -> DataFrame:
    """Rank runs by the number of folds with a best checkpoint, then by those checkpoints' mean loss.

    Means are compared at nine decimal places so that floating-point summation order cannot break ties.
    """
    runs_df = (
        checkpoints_df.filter("best_loss IS NOT NULL")
        .groupBy("run_id")
        .agg(
            expr("int(count(*)) AS n_folds"),
            expr("avg(best_loss) AS cv_loss"),
            expr("max(best_loss) AS worst_loss"),
        )
    )
    sort_keys = [desc("n_folds"), F.round("cv_loss", 9), "run_id"]
    return row_index(runs_df, sort_keys, "position", unique=True).rows


def _iter_block_widths(log_df: DataFrame, width: int) -> Iterator[int]:
    """Yield increasing block widths, stopping once the width exceeds the range of logged steps."""
    min_step, max_step = log_df.selectExpr(
        "coalesce(min(step), 0)", "coalesce(max(step), 0)"
    ).first()
    while width <= max_step - min_step:
        yield width
        width *= BLOCKS_PER_MERGE
