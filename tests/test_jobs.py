"""Tests for the fold file, batch preparation, scoring with stored heads, and publishing."""

import csv
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from spanlab.operators.samples import unpack_ids
from spanlab.plans.fold_file import extend_fold_file, extend_folds, make_fold_file
from spanlab.plans.publishing import publish_ensemble_scores, publish_fold_scores
from spanlab.plans.scoring import score_with_heads
from spanlab.queries.evaluation import FOLD_PREDICTIONS_SQL, VALID_SCORES_SQL
from spanlab.schemas import SPAN_COLUMNS
from spanlab.sources.csv_files import read_folds, read_predictions
from spanlab.sources.tables import read_table
from tests import made_up, plain
from tests.support import assert_same_rows, snapshot_files, write_csv_file

PREDICTION_HEADER = ["discourse_id", "Ineffective", "Adequate", "Effective"]


@pytest.fixture
def inputs(awkward, tmp_path) -> str:
    return awkward.write_input_folder(tmp_path / "input")


def read_csv_parts(folder: Path, header: list[str]) -> list[list[str]]:
    """Read all CSV part files in filename order, asserting that each has the given header."""
    records = []
    for part in sorted(folder.glob("*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            part_header, *part_records = csv.reader(file)
        assert part_header == header
        records += part_records
    return records


def test_fold_file_is_stratified_shuffled_and_deterministic(
    spark, awkward, inputs, tmp_path
):
    spans = [
        {key: value or None for key, value in span.items()}
        for span in awkward["train_spans"]
    ]
    rows = make_fold_file(spark, f"{inputs}/train.csv", str(tmp_path)).collect()
    assert_same_rows([row[:-1] for row in rows], spans)
    folds = {row.essay_id: row.kfold for row in rows}
    assert all(row.kfold == folds[row.essay_id] for row in rows) and folds[None] == -1
    plain.assert_stratified(spans, folds)

    header = [*SPAN_COLUMNS, "kfold"]
    written = read_csv_parts(tmp_path / "train_folds", header)
    order = np.argsort([record[0] for record in written], kind="stable")
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.25

    reordered = (span.values() for span in reversed(spans))
    reordered_file = write_csv_file(tmp_path / "again.csv", SPAN_COLUMNS, reordered)
    make_fold_file(spark, reordered_file, str(tmp_path))
    assert read_csv_parts(tmp_path / "train_folds", header) == written


def write_fold_file(tables, folds: dict, folder: Path) -> str:
    rows = [
        (*span.values(), folds.get(span["essay_id"], -1))
        for span in tables["train_spans"]
    ]
    return write_csv_file(folder / "folds.csv", [*SPAN_COLUMNS, "kfold"], rows)


def test_extend_folds_assigns_new_essays_and_preserves_existing_assignments(
    spark, awkward, tmp_path
):
    fold_file = write_fold_file(awkward, plain.assign_essay_folds(awkward), tmp_path)
    uploads = read_table(spark, awkward.folder, "span_uploads")
    store_dir = str(tmp_path / "store")
    expected = plain.extend_essay_folds(awkward)
    assert_same_rows(extend_folds(fold_file, uploads, store_dir), expected)
    folds = {essay: fold for essay, fold, *_ in expected}
    merged = [
        (*(value or None for value in span[:-1]), folds.get(span[1], -1))
        for span in plain.upsert_uploaded_spans(awkward).values()
    ]
    assert_same_rows(read_folds(spark, f"{store_dir}/train_folds"), merged)

    (tmp_path / "later").mkdir()
    late_spans = [
        (f"late {n}", f"essay {n % 2}", "text", "Claim", "Adequate") for n in range(51)
    ]
    (tmp_path / "later" / "late.csv").write_text(made_up.csv_text(late_spans))
    loads = np.bincount(
        [row[1] for row in expected], [row[2] for row in expected]
    ).tolist()
    sizes = {"essay 0": 26, "essay 1": 25}
    assignments = plain.assign_folds_greedily(sizes, loads=loads)
    expected += [
        (essay, fold, sizes[essay], True) for essay, fold in assignments.items()
    ]
    for _ in range(2):
        extended = extend_fold_file(
            spark, fold_file, str(tmp_path / "later"), store_dir
        )
        assert_same_rows(extended, expected)


def test_score_with_heads_overwrites_only_requested_folds(
    spark, awkward, inputs, tmp_path
):
    scores = plain.compute_head_scores(awkward, "test")
    expected = {(fold, sample.id, *values) for sample, fold, values in scores}
    assert_same_rows(
        score_with_heads(spark, inputs, awkward.folder, str(tmp_path)), expected
    )
    assert read_csv_parts(tmp_path / "predictions" / "fold=7", PREDICTION_HEADER)

    snapshot = snapshot_files(tmp_path / "predictions" / "fold=0")
    assert_same_rows(
        score_with_heads(spark, inputs, awkward.folder, str(tmp_path), [7]), expected
    )
    write_csv_file(Path(inputs, "test.csv"), SPAN_COLUMNS[:-1], [])
    remaining = score_with_heads(spark, inputs, awkward.folder, str(tmp_path), [1])
    assert_same_rows(remaining, [row for row in expected if row[0] != 1])
    assert snapshot_files(tmp_path / "predictions" / "fold=0") == snapshot

    with pytest.raises(ValueError, match=r"folds \[3\]"):
        score_with_heads(spark, inputs, awkward.folder, str(tmp_path), [0, 3])


def test_publishing_one_fold_preserves_other_partitions(spark, awkward, tmp_path):
    scores = read_table(spark, awkward.folder, "span_scores")
    publish_fold_scores(scores, str(tmp_path))
    n_valid = len(awkward.database.sql(VALID_SCORES_SQL))
    quarantine_dir = str(tmp_path / "quarantine" / "scores")
    assert spark.read.parquet(quarantine_dir).count() == scores.count() - n_valid

    snapshot = snapshot_files(tmp_path / "predictions" / "fold=0")
    halved = scores.withColumn("effective", scores.effective / 2)
    expected = [
        (*row[:-1], row[-1] / 2) if row[0] == 1 else row
        for row in awkward.database.sql(FOLD_PREDICTIONS_SQL).fetchall()
    ]
    assert_same_rows(
        publish_fold_scores(halved, str(tmp_path), folds=[1]), expected, tolerance=0
    )
    assert snapshot_files(tmp_path / "predictions" / "fold=0") == snapshot
    assert spark.read.parquet(quarantine_dir).count() == scores.count() - n_valid


def test_publishing_clears_folds_without_valid_scores_and_preserves_empty_ids(
    spark, awkward, tmp_path
):
    scores = read_table(spark, awkward.folder, "span_scores")
    published = awkward.database.sql(FOLD_PREDICTIONS_SQL).fetchall()
    replaced_id = next(row[1] for row in published if row[0] == 0)
    publish_fold_scores(scores.replace(replaced_id, "", "discourse_id"), str(tmp_path))
    invalid = scores.filter("fold = 1").withColumn("adequate", -1 - scores.adequate**2)
    expected = [
        (k, "" if span_id == replaced_id else span_id, *rest)
        for k, span_id, *rest in published
        if k != 1
    ]
    assert_same_rows(publish_fold_scores(invalid, str(tmp_path)), expected)
    remaining = publish_fold_scores(invalid, str(tmp_path), folds=[0])
    assert_same_rows(remaining, [row for row in expected if row[0] != 0])


def test_publishing_ensemble_writes_submission_and_reports_unscored_spans(
    spark, awkward, tmp_path
):
    spans = read_table(spark, awkward.folder, "test_spans")
    ensemble = publish_ensemble_scores(
        spans, read_table(spark, awkward.folder, "span_scores"), str(tmp_path)
    )
    assert read_csv_parts(tmp_path / "submission", PREDICTION_HEADER)
    written = read_predictions(spark, str(tmp_path / "submission"))
    assert_same_rows(written, ensemble.drop("n_folds").collect(), tolerance=0)

    unscored = spark.read.parquet(str(tmp_path / "unscored")).select("discourse_id")
    assert not unscored.isEmpty()
    all_span_ids = {(span["discourse_id"],) for span in awkward["test_spans"]}
    assert_same_rows(unscored.union(written.select("discourse_id")), all_span_ids)
