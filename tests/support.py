"""Helpers to build small inputs and to compare results regardless of row order."""

import csv
import io
import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import create_local_df
from spanlab.schemas import CLASS_NAMES, SPAN_COLUMNS, SPAN_SCHEMA, TABLE_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class InputTables:
    """A directory of Parquet input tables, readable as lists of dicts or through DuckDB."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getitem__(self, name: str) -> list[dict]:
        return self._read(name).to_pylist()

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.from_arrow(self._read(name)).create(name)
        return connection

    def write_input_folder(self, folder: Path) -> str:
        """Export the tables as CSV and text files without using the library under test."""
        for split in ("train", "test"):
            (folder / split).mkdir(parents=True)
            spans = self[f"{split}_spans"]
            header = SPAN_COLUMNS if split == "train" else SPAN_COLUMNS[:-1]
            write_csv_file(
                folder / f"{split}.csv", header, (span.values() for span in spans)
            )
            for essay in self[f"{split}_essays"]:
                path = folder / split / f"{essay['essay_id']}.txt"
                path.write_bytes(essay["essay_text"].encode())
        template = (row.values() for row in self["submission_template"])
        write_csv_file(
            folder / "sample_submission.csv", ["discourse_id", *CLASS_NAMES], template
        )
        return str(folder)

    def _read(self, name: str):
        return pq.read_table(f"{self.folder}/{name}.parquet")


def write_csv_file(path: Path, header: Iterable, rows: Iterable[Iterable]) -> str:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def create_spans_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, SPAN_SCHEMA)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt mid-batch to force a retry."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: len(batch) // 2 + 1]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail")
            yield batch[len(batch) // 2 + 1 :]

    return df.mapInArrow(inject_failure, df.schema)


def snapshot_files(folder: Path) -> dict[str, tuple]:
    """Return the content and modification time of every file under ``folder``, keyed by path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path): (path.read_bytes(), path.stat().st_mtime_ns) for path in files}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dict):
        value = list(value.values())
    if hasattr(value, "tolist") and not isinstance(value, tuple):
        value = value.tolist()
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    def mask_floats(value):
        if isinstance(value, tuple):
            return tuple(map(mask_floats, value))
        return None if isinstance(value, float) else value

    return repr(mask_floats(row)), repr(row)


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
