"""Read and write span, fold and prediction files as CSV with a header, preserving text exactly.

Every reader uses an explicit schema and fails on a header or record that does not match it. Empty
fields are read as null; the literals ``NA`` and ``null`` remain strings. Files of any size are read
in parallel and may mix line endings; see :mod:`spanlab.sources.csv_scan`.
"""

import csv
import io
import logging
import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from spanlab.execution import create_local_df, temporary_tables
from spanlab.operators.ordering import range_sort
from spanlab.schemas import (
    CLASS_NAMES,
    FOLD_FILE_SCHEMA,
    SCORE_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    UNLABELLED_SCHEMA,
)
from spanlab.sources import filesystem
from spanlab.sources.csv_scan import CsvFiles
from spanlab.sources.single_file import concat_part_files, list_part_files

log = logging.getLogger(__name__)

FOLD_FILE = "train_folds"
FOLD_PREDICTIONS = "predictions"
PREDICTION_HEADER = ["discourse_id", *CLASS_NAMES]
PREDICTION_SCHEMA = ", ".join(
    ["discourse_id string", *(f"{name} double" for name in CLASS_NAMES)]
)

# The writer trims whitespace by default, which would turn distinct values into duplicates.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_spans(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Read spans from a CSV file or a folder of CSV files.

    Columns are matched by name and read as strings; extra columns are ignored.
    """
    schema = SPAN_SCHEMA if labelled else UNLABELLED_SCHEMA
    return read_with_record_numbers(spark, path, schema).drop("file", "record_no")


def read_with_record_numbers(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns by name, adding each record's ``file`` and ``record_no``."""
    files = CsvFiles(spark, path)
    parsed_schema = StructType.fromDDL(schema)
    return _apply_schema(
        files, require_columns(files.header(), parsed_schema.names, path), parsed_schema
    )


def require_columns(header: list[str], columns: Sequence[str], path: str) -> list[str]:
    """Validate that each of ``columns`` appears exactly once in the header; return the header."""
    if missing := [name for name in columns if name not in header]:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    if duplicates := [name for name in columns if header.count(name) > 1]:
        raise ValueError(f"the header of {path} repeats the columns {duplicates}")
    return header


def export_csv(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    path: str,
    columns: Sequence[str] | None = None,
    unique: bool = False,
) -> None:
    """Write ``columns`` (default: all) to a single CSV file with a header, overwriting ``path``.

    Tasks write sorted rows to a staging folder next to ``path``, and the merged file is committed
    atomically. Ties in ``sort_keys`` are broken by the output columns. Unless the keys are known to
    be ``unique``, the rows are materialized first so that duplicates can be spread across tasks.
    """
    spark, columns, header = df.sparkSession, list(columns or df.columns), io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(columns)
    fields = [col(f"`{name}`") for name in columns]
    # A null in a single-column file would be written as a blank line, which readers skip.
    output_columns = (
        fields if len(fields) > 1 else [coalesce(fields[0].cast("string"), lit(""))]
    )
    folder = posixpath.dirname(path) or "."
    with temporary_tables(spark), filesystem.temporary_folder(
        spark, folder
    ) as staging_folder:
        sorted_df = range_sort(
            df, sort_keys if unique else [*sort_keys, *fields], unique
        ).select(output_columns)
        _csv_writer(sorted_df).csv(
            f"{staging_folder}/parts", header=False, compression="none"
        )
        parts = list_part_files(spark, f"{staging_folder}/parts")
        concat_part_files(
            spark, header.getvalue().encode(), parts, f"{staging_folder}/whole"
        )
        filesystem.commit_file(spark, f"{staging_folder}/whole", path)
    log.info("wrote %s", path)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``<folder>/<name>`` with CSV part files, each with a header; return the path."""
    path = f"{folder}/{name}"
    _csv_writer(df).csv(path)
    log.info("wrote %s", path)
    return path


def write_folds(folded: DataFrame, folder: str) -> str:
    """Write the span columns and ``kfold`` to the fold file, preserving row order."""
    return write_csv(folded.select(*SPAN_COLUMNS, "kfold"), folder, FOLD_FILE)


def read_folds(spark: SparkSession, path: str) -> DataFrame:
    return read_with_record_numbers(spark, path, FOLD_FILE_SCHEMA).drop(
        "file", "record_no"
    )


def write_predictions(scores_df: DataFrame, folder: str, name: str) -> str:
    """Write a prediction file with the id and one score column named after each class."""
    return write_csv(to_prediction_layout(scores_df), folder, name)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file or template, lowercasing the class column names."""
    if (header := (files := CsvFiles(spark, path)).header()) != PREDICTION_HEADER:
        raise ValueError(f"the header of {path} is {header}, not {PREDICTION_HEADER}")
    return _parse_scores(files).drop("file", "record_no")


def write_fold_predictions(scores_df: DataFrame, folder: str) -> None:
    """Overwrite ``predictions/fold=<k>`` for each fold in ``scores_df``, keeping other partitions."""
    writer = _csv_writer(to_prediction_layout(scores_df, "fold")).partitionBy("fold")
    writer.option("partitionOverwriteMode", "dynamic").csv(
        f"{folder}/{FOLD_PREDICTIONS}"
    )
    log.info("wrote %s/%s", folder, FOLD_PREDICTIONS)


def write_empty_fold_predictions(
    spark: SparkSession, folder: str, folds: Iterable[int]
) -> None:
    """Write header-only files for folds with no rows to score."""
    for fold in folds:
        empty_df = create_local_df(spark, [], PREDICTION_SCHEMA)
        write_csv(empty_df, folder, f"{FOLD_PREDICTIONS}/fold={fold}")


def read_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all output of :func:`write_fold_predictions` in ``folder``, with a ``fold`` column."""
    fold_expr = (
        "bigint(substring_index(substring_index(file, '/fold=', -1), '/', 1)) AS fold"
    )
    scores_df = _parse_scores(CsvFiles(spark, f"{folder}/{FOLD_PREDICTIONS}"))
    return scores_df.selectExpr(
        fold_expr, "coalesce(discourse_id, '') AS discourse_id", *SCORE_COLUMNS
    )


def to_prediction_layout(scores_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id, one score column named after each class, and then ``extra_columns``."""
    class_columns = (
        col(column).alias(name) for column, name in zip(SCORE_COLUMNS, CLASS_NAMES)
    )
    return scores_df.select("discourse_id", *class_columns, *extra_columns)


def _parse_scores(files: CsvFiles) -> DataFrame:
    scores_df = _apply_schema(
        files, PREDICTION_HEADER, StructType.fromDDL(PREDICTION_SCHEMA)
    )
    return scores_df.withColumnsRenamed(dict(zip(CLASS_NAMES, SCORE_COLUMNS)))


def _apply_schema(files: CsvFiles, header: list[str], schema: StructType) -> DataFrame:
    def raise_malformed(reason: Column | str) -> Column:
        message = format_string(
            "MALFORMED record %d of %s: %s", "record_no", "file", reason
        )
        return raise_error(message)

    def parse_field(field: StructField) -> Column:
        raw_value = expr(f"nullif(get(fields, {header.index(field.name)}), '')")
        if field.dataType == StringType():
            return raw_value
        cast_error = raise_malformed(
            lit(f"{field.name} is no {field.dataType.simpleString()}")
        )
        return when(
            raw_value.isNotNull(),
            coalesce(raw_value.try_cast(field.dataType), cast_error),
        )

    valid_df = files.records(header).filter(
        isnull("reason") | raise_malformed("reason").cast("boolean")
    )
    return valid_df.select(
        *(parse_field(field).alias(field.name) for field in schema), "file", "record_no"
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**WRITE_OPTIONS)
