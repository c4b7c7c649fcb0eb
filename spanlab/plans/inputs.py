"""Load and validate an input folder.

The folder contains ``train.csv`` and ``test.csv`` for the spans (each a file or a folder of files),
``train/`` and ``test/`` for the essays, and ``sample_submission.csv`` as the prediction template.
A Parquet table such as ``train_essays.parquet`` takes precedence over the corresponding raw files
and scales better to a large number of essays.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spanlab.execution import TEXT_CODEC, cleans_up, materialize, run_concurrently
from spanlab.operators.corpus import union_with_source
from spanlab.operators.folds import NO_FOLD, group_kfold
from spanlab.operators.joins import lookup_join
from spanlab.operators.ordering import index_within_groups
from spanlab.operators.scores import match_template
from spanlab.operators.screening import ValidationResult, validate_spans
from spanlab.schemas import ESSAY_SCHEMA, SPAN_COLUMNS
from spanlab.sources.csv_files import (
    read_folds,
    read_predictions,
    read_spans,
    require_columns,
)
from spanlab.sources.csv_scan import INVALID_TEXT, CsvFiles
from spanlab.sources.filesystem import is_folder
from spanlab.sources.tables import (
    QUARANTINE_DIR,
    table_exists,
    quarantine_rejected_rows,
    read_table,
    write_table,
)
from spanlab.sources.text_folders import fetch_essays, read_essays

PARTS = ("train", "test")
TEMPLATE_FILE = "sample_submission.csv"


class Corpus(NamedTuple):
    spans: DataFrame
    essays: DataFrame

    def without_copies(self) -> "Corpus":
        """Deduplicate spans early, while rows are still small, to avoid redundant work."""
        return Corpus(self.spans.distinct(), self.essays)


class FoldedCorpus(NamedTuple):
    spans: DataFrame
    essays: DataFrame
    folds: DataFrame


def load_corpus(spark: SparkSession, input_folder: str, split: str) -> Corpus:
    """Load the spans and essays of the ``train`` or ``test`` split.

    Files are parsed once and materialized as Parquet because jobs scan the id columns repeatedly.
    """
    if table_exists(spark, input_folder, f"{split}_spans"):
        spans = read_table(spark, input_folder, f"{split}_spans")
    else:
        parsed = read_spans(spark, f"{input_folder}/{split}.csv", split == "train")
        spans = materialize(parsed, TEXT_CODEC)
    return Corpus(
        spans, load_essays(spans, resolve_essay_path(spark, input_folder, split))
    )


def resolve_essay_path(spark: SparkSession, input_folder: str, split: str) -> str:
    """Return the path of the split's essay table, falling back to its folder of text files."""
    name = (
        f"{split}_essays.parquet"
        if table_exists(spark, input_folder, f"{split}_essays")
        else split
    )
    return f"{input_folder}/{name}"


def load_essays(spans: DataFrame, path: str) -> DataFrame:
    """Load a full ``.parquet`` essay table, or only the files in a folder that spans reference."""
    if path.rstrip("/").endswith(".parquet"):
        return spans.sparkSession.read.schema(ESSAY_SCHEMA).parquet(path)
    return fetch_essays(spans, path)


def load_corpus_and_assign_folds(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    n_folds: int,
    strict: bool = False,
) -> FoldedCorpus:
    """Load the training corpus, assign size-balanced folds and quarantine invalid spans.

    Folds are computed from all rows, so fixing an invalid row later does not change assignments.
    """
    corpus = load_corpus(spark, input_folder, "train")
    _, folds = run_concurrently(
        lambda: quarantine_rejected_rows(
            validate_spans(*corpus), output_folder, f"{QUARANTINE_DIR}/train", strict
        ),
        lambda: group_kfold(corpus.spans, n_folds),
    )
    return FoldedCorpus(*corpus, folds)


def load_fold_file(
    spark: SparkSession,
    fold_file: str,
    essay_folder: str,
    output_folder: str,
    strict: bool = False,
) -> FoldedCorpus:
    """Load a corpus from a fold file, quarantining spans that are invalid or have no fold."""
    spans_with_folds = materialize(read_folds(spark, fold_file), TEXT_CODEC)
    folds, essays = run_concurrently(
        lambda: extract_fold_table(spans_with_folds),
        lambda: load_essays(spans_with_folds, essay_folder),
    )
    reason = expr("coalesce(reason, if(kfold >= 0, NULL, 'no_fold'))")
    validation = ValidationResult(
        validate_spans(spans_with_folds, essays).rows.withColumn("reason", reason)
    )
    quarantine_rejected_rows(
        validation, output_folder, f"{QUARANTINE_DIR}/train", strict
    )
    return FoldedCorpus(spans_with_folds.drop("kfold"), essays, folds)


def extract_fold_table(spans_with_folds: DataFrame) -> DataFrame:
    """Build a fold table from spans with a ``kfold``. Raise if an essay is in multiple folds."""
    kfold = f"coalesce(kfold, {NO_FOLD})"
    essays = materialize(
        spans_with_folds.filter("essay_id != ''")
        .groupBy("essay_id")
        .agg(
            *map(
                expr,
                ("count(*) AS n_rows", f"min({kfold}) kfold", f"max({kfold}) highest"),
            )
        )
    )
    if conflict := essays.filter("kfold < highest").first():
        raise ValueError(
            f"essay {conflict.essay_id} is in folds {conflict.kfold} and {conflict.highest}"
        )
    return essays.filter("kfold >= 0").drop("highest")


@cleans_up
def load_span_file(
    spark: SparkSession, span_file: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load a single CSV file of labelled spans, of any size, into the ``spans`` table.

    The file may contain appended batches with different line endings. All valid records are kept,
    including duplicates. ``position`` indexes them overall and ``span_no`` within each essay, both
    zero-based in file order; ``span_no`` is null if the essay id is missing. Records with invalid
    UTF-8, the wrong field count or no ``discourse_id`` go to ``quarantine/records``.
    """
    if is_folder(spark, span_file):
        raise IsADirectoryError(
            f"{span_file} is a folder, whose records have no one order"
        )
    files = CsvFiles(spark, span_file)
    header = require_columns(files.header(), SPAN_COLUMNS, span_file)
    records = files.records(header, key="discourse_id").selectExpr(
        "* EXCEPT (file, fields)",
        *(
            f"nullif(get(fields, {header.index(name)}), '') AS {name}"
            for name in SPAN_COLUMNS
        ),
        "if(reason IS NULL, NULL, fields) AS raw_fields",
    )
    records = materialize(records)
    validation = ValidationResult(records.select("record_no", "raw_fields", "reason"))
    quarantine_rejected_rows(
        validation, output_folder, f"{QUARANTINE_DIR}/records", strict
    )

    valid_records = records.filter("reason IS NULL")
    # There is one run per byte range of the file, so the unpartitioned window stays small.
    runs = valid_records.groupBy("run").agg(expr("count(*) AS n_rows"))
    runs = materialize(
        runs.selectExpr("*", "sum(n_rows) OVER (ORDER BY run) - n_rows AS n_before")
    )
    spans = lookup_join(valid_records, runs, "run", count="n_rows").selectExpr(
        "n_before + place AS position", *SPAN_COLUMNS
    )
    indexed_spans = index_within_groups(
        spans, ["essay_id"], ["position"], "span_no", unique=True
    )
    index_columns = ("position", "if(essay_id IS NULL, NULL, span_no) AS span_no")
    return write_table(
        indexed_spans.selectExpr(*index_columns, *SPAN_COLUMNS), output_folder, "spans"
    )


@cleans_up
def build_essay_table(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parts: Sequence[str] = PARTS,
) -> DataFrame:
    """Load folders containing one text file per essay into the ``essays`` table.

    Files that are not valid UTF-8 are listed in ``quarantine/essays`` instead.
    """
    readers = (
        partial(read_essays, spark, f"{input_folder}/{split}") for split in parts
    )
    essays_by_split = dict(zip(parts, run_concurrently(*readers)))
    reason = f"if(essay_text IS NULL, '{INVALID_TEXT}', NULL) AS reason"
    files = union_with_source(essays_by_split, "folder").selectExpr(
        "*", "length(essay_text) AS n_chars", reason
    )
    essays = quarantine_rejected_rows(
        ValidationResult(materialize(files)), output_folder, f"{QUARANTINE_DIR}/essays"
    )
    return write_table(essays, output_folder, "essays")


def check_template(template_file: str, spans: DataFrame) -> DataFrame:
    """Read a prediction template and compare its ids with those of the spans to be scored."""
    return match_template(read_predictions(spans.sparkSession, template_file), spans)


@cleans_up
def validate_input_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parts: Sequence[str] = PARTS,
    strict: bool = False,
) -> DataFrame:
    """Find all spans in an input folder that would fail preparation, with the rejection reason."""
    corpora = {split: load_corpus(spark, input_folder, split) for split in parts}
    return validate_corpora(corpora, output_folder, strict)


def validate_corpora(
    corpora: Mapping[str, Corpus], output_folder: str, strict: bool = False
) -> DataFrame:
    """Validate each corpus's spans and write them to ``accepted/<name>`` or ``quarantine/<name>``.

    Returns ``source, discourse_id, essay_id, reason`` for the quarantined rows. In ``strict`` mode,
    the first rejected row raises an error instead.
    """

    def validate_corpus(name: str) -> DataFrame:
        validation = validate_spans(*corpora[name])
        accepted = validation.strict() if strict else validation.accepted
        _, rejected = run_concurrently(
            lambda: write_table(accepted, output_folder, f"accepted/{name}"),
            lambda: write_table(
                validation.rejected, output_folder, f"{QUARANTINE_DIR}/{name}"
            ),
        )
        return rejected.select("discourse_id", "essay_id", "reason")

    rejections = run_concurrently(*(partial(validate_corpus, name) for name in corpora))
    return union_with_source(dict(zip(corpora, rejections)))
