"""Export stored results as single, named CSV files for external tools.

Each export atomically replaces only its own file, so readers never see a partial write.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spanlab.execution import (
    cleans_up,
    collect_bounded,
    create_local_df,
    materialize,
    run_concurrently,
)
from spanlab.operators.folds import MAX_FOLDS
from spanlab.schemas import FOLD_FILE_SCHEMA, SCORE_COLUMNS, SPAN_COLUMNS
from spanlab.sources import csv_files, filesystem

FOLD_FILE_NAME = "train_folds.csv"


@cleans_up
def export_table(
    spark: SparkSession, table_folder: str, csv_file: str, order: Sequence[str]
) -> DataFrame:
    """Export a Parquet table of any size to a single CSV file, sorted ascending by ``order``."""
    csv_files.export_csv(spark.read.parquet(table_folder), order, csv_file)
    return _get_file_sizes(spark, [csv_file])


@cleans_up
def export_fold_file(
    spark: SparkSession, fold_file: str, output_folder: str
) -> DataFrame:
    """Merge a fold file's part files into ``train_folds.csv``, preserving the shuffled order."""
    spans_with_folds = materialize(
        csv_files.read_with_record_numbers(spark, fold_file, FOLD_FILE_SCHEMA)
    )
    # Sort by path length first because Spark's part numbers can exceed their zero-padded width.
    order = [length("file"), "file", "record_no"]
    path = f"{output_folder}/{FOLD_FILE_NAME}"
    csv_files.export_csv(
        spans_with_folds, order, path, [*SPAN_COLUMNS, "kfold"], unique=True
    )
    return _get_file_sizes(spark, [path])


@cleans_up
def export_predictions(
    spark: SparkSession,
    scoring_folder: str,
    output_folder: str,
    folds: Sequence[int] | None = None,
) -> DataFrame:
    """Export each fold's predictions to a single ``preds_<fold>.csv``, sorted by ascending id.

    ``folds`` defaults to all folds that have predictions.
    """
    scores = materialize(csv_files.read_fold_predictions(spark, scoring_folder))
    if folds is None:
        fold_rows = collect_bounded(
            scores.select("fold").distinct(), MAX_FOLDS, "folds"
        )
        folds = [row.fold for row in fold_rows]

    def export_fold(fold: int) -> str:
        predictions = csv_files.to_prediction_layout(scores.filter(scores.fold == fold))
        path = f"{output_folder}/preds_{fold}.csv"
        csv_files.export_csv(predictions, ["discourse_id"], path, unique=True)
        return path

    return _get_file_sizes(
        spark,
        run_concurrently(*(partial(export_fold, fold) for fold in sorted(set(folds)))),
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exported records with their ``file_name`` and ``position`` within the file."""
    metadata_columns = (
        "substring_index(file, '/', -1) AS file_name",
        "record_no AS position",
    )
    score_fields = ", ".join(f"{name} double" for name in SCORE_COLUMNS)
    schema = f"file_name string, position bigint, {FOLD_FILE_SCHEMA}, {score_fields}"
    tables = [create_local_df(spark, [], schema)]
    file_names = filesystem.list_names(spark, folder)
    if FOLD_FILE_NAME in file_names:
        spans_with_folds = csv_files.read_with_record_numbers(
            spark, f"{folder}/{FOLD_FILE_NAME}", FOLD_FILE_SCHEMA
        )
        tables.append(
            spans_with_folds.selectExpr(*metadata_columns, *SPAN_COLUMNS, "kfold")
        )
    if any(name.startswith("preds_") and name.endswith(".csv") for name in file_names):
        predictions = csv_files.read_with_record_numbers(
            spark, f"{folder}/preds_*.csv", csv_files.PREDICTION_SCHEMA
        )
        tables.append(
            predictions.selectExpr(
                *metadata_columns, "nvl(discourse_id, '') discourse_id", *SCORE_COLUMNS
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _get_file_sizes(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    sizes = [
        (path.rpartition("/")[2], filesystem.get_total_size(spark, path))
        for path in paths
    ]
    return create_local_df(spark, sizes, "file_name string, n_bytes bigint")
