"""Create a shuffled, stratified fold file and extend it incrementally as spans are uploaded."""

from pyspark.sql import DataFrame, SparkSession

from spanlab import defaults
from spanlab.execution import cleans_up, is_broadcastable, materialize, run_concurrently
from spanlab.operators.folds import (
    attach_folds,
    assign_new_essays,
    count_rows_per_essay,
)
from spanlab.operators.ordering import (
    count_row_copies,
    expand_with_shuffle_key,
    with_row_digest,
)
from spanlab.operators.stratified_folds import stratified_group_kfold
from spanlab.plans.inputs import extract_fold_table
from spanlab.plans.uploads import create_span_table, merge_uploads, span_table_at
from spanlab.sources.csv_files import read_folds, read_spans, write_folds
from spanlab.sources.stored_table import StoredTable
from spanlab.sources.tables import write_table
from spanlab.sources.uploads import read_upload_folder


@cleans_up
def make_fold_file(
    spark: SparkSession,
    span_file: str,
    output_folder: str,
    n_folds: int = defaults.N_FOLDS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Write ``train_folds``, overwriting any previous output, and read it back.

    Read in name order, its parts contain every input row once in a random order set by ``seed``.
    """
    spans = materialize(read_spans(spark, span_file))
    folds = stratified_group_kfold(spans, n_folds, seed)
    counts_with_folds = _count_with_folds(spans, folds)
    shuffled = expand_with_shuffle_key(counts_with_folds, seed).orderBy("shuffle_key")
    return read_folds(spark, write_folds(shuffled, output_folder))


@cleans_up
def extend_fold_file(
    spark: SparkSession, fold_file: str, upload_folder: str, store_folder: str
) -> DataFrame:
    """Assign folds to newly uploaded essays without changing existing assignments.

    This keeps the held-out sets of saved fold models valid. Writes the merged spans to the fold
    file ``train_folds`` and returns the ``essay_folds`` table.
    """
    return extend_folds(
        fold_file, read_upload_folder(spark, upload_folder), store_folder
    )


def extend_folds(fold_file: str, uploads: DataFrame, folder: str) -> DataFrame:
    """Like :func:`extend_fold_file` for a DataFrame; returns ``essay_id, kfold, n_rows, is_new``.

    The first run initializes the stored tables ``spans`` and ``folds`` from the fold file, and
    later runs update them incrementally. An essay keeps its fold even if it has no rows.
    """
    spark = uploads.sparkSession
    folds = StoredTable(
        spark, f"{folder}/folds", "essay_id string, kfold int, is_new boolean"
    )
    if folds.next_version() == 0:
        spans_with_folds = materialize(read_folds(spark, fold_file))
        initial_assignments = extract_fold_table(spans_with_folds).selectExpr(
            "*", "false AS is_new"
        )
        create_span_table(spans_with_folds.drop("kfold"), f"{folder}/spans")
        folds.replace(initial_assignments, 0)

    spans = merge_uploads(span_table_at(spark, f"{folder}/spans"), uploads)
    row_counts = materialize(count_rows_per_essay(spans))
    new_assignments = assign_new_essays(row_counts, folds.read()).selectExpr(
        "*", "true AS is_new"
    )
    folds.add(new_assignments, folds.next_version())
    assignments = folds.read()
    report = assignments.join(row_counts, "essay_id", "left").selectExpr(
        "essay_id", "kfold", "coalesce(n_rows, 0) AS n_rows", "is_new"
    )
    _, essay_folds = run_concurrently(
        lambda: write_folds(attach_folds(spans, assignments), folder),
        lambda: write_table(report, folder, "essay_folds"),
    )
    return essay_folds


def _count_with_folds(spans: DataFrame, folds: DataFrame) -> DataFrame:
    """Count identical rows and add their folds, joining on row digest if too large to broadcast."""
    if is_broadcastable(folds):
        return attach_folds(count_row_copies(spans), folds)
    digests = attach_folds(with_row_digest(spans).select("_digest", "essay_id"), folds)
    row_folds = materialize(digests.drop("essay_id")).dropDuplicates(["_digest"])
    return count_row_copies(spans).join(row_folds, "_digest")
