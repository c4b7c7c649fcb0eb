"""Tests for data profiling, duplicate and label conflict detection, sketches and the audit job."""

from collections import Counter

import pytest

from spanlab.execution import create_local_df
from spanlab.operators import duplicates, profile, sketches
from spanlab.plans.audit import audit_span_file
from spanlab.queries import audit
from spanlab.schemas import SPAN_COLUMNS
from tests import plain
from tests.support import assert_same_rows, create_spans_df, write_csv_file

SPANS = [
    ("1", "e", "Buses help ", "Claim", "Adequate"),
    ("2", "e", "Buses help ", "Claim", "Effective"),
    ("3", "e", "Buses help ", "Lead", "Adequate"),
    ("4", "e", "Buses help", "Claim", "Ineffective"),
    ("5", "e", "Fares fell.", "Evidence", "Adequate"),
    ("6", "e", "Fares fell.", "Evidence", "Adequate"),
    ("7", "e", None, "Claim", "Adequate"),
    ("8", "e", None, "Claim", "Effective"),
    ("9", "e", "", "Claim", "Effective"),
]


def collect_span_ids(df) -> str:
    return "".join(sorted(row.discourse_id for row in df.collect()))


def test_finds_duplicates_and_label_conflicts(spark):
    spans_df = create_spans_df(spark, SPANS)
    assert collect_span_ids(duplicates.duplicate_rows(spans_df)) == "1235678"
    assert duplicates.find_label_conflicts(spans_df).collect() == [
        ("Claim", "Buses help ", 2)
    ]
    assert collect_span_ids(duplicates.conflict_rows(spans_df)) == "123"
    top_duplicates_df = duplicates.get_top_duplicates(spans_df, 10).select(
        "position", "discourse_id"
    )
    assert top_duplicates_df.collect() == list(enumerate("1235678"))


def test_numeric_profile_matches_known_statistics(spark):
    rows = [(0, None, None), (1, 7, None), (2, None, None), (2, None, None)]
    df = create_local_df(spark, rows, "four int, one int, none int")
    assert_same_rows(
        profile.describe_numeric(df, df.columns),
        [
            ("four", 4, 1.25, 0.957427, 0, 0.75, 1.5, 2, 2),
            ("one", 1, 7, None, 7, 7, 7, 7, 7),
            ("none", 0, *[None] * 7),
        ],
        tolerance=1e-6,
    )


def test_profiles_empty_table(spark):
    empty_df = create_local_df(spark, [], "text string")
    assert profile.column_info(empty_df).collect() == [("text", "string", 0, 0)]
    assert profile.describe_text(empty_df, ["text"]).collect() == [
        ("text", 0, 0, None, None)
    ]
    assert sketches.find_frequent_values(empty_df, "text", 0.1).isEmpty()


def test_approx_distinct_counts_are_exact_on_small_tables(spark, tables):
    exact_counts = tables.database.sql(
        """SELECT discourse_type, count(*), count(DISTINCT discourse_id), count(DISTINCT essay_id),
                  count(DISTINCT discourse_text)
           FROM train_spans WHERE discourse_type IS NOT NULL GROUP BY ALL"""
    )
    assert_same_rows(
        audit.approx_distinct_counts(spark, tables.folder), exact_counts.fetchall()
    )


def test_approx_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_distinct(df):
        return sketches.approx_distinct_counts(df, "kind", {"n": "value"}).first().n

    values_df = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "'x' AS kind", "string(id) value"
    )
    assert estimate_distinct(values_df) == pytest.approx(300_000, rel=0.03)
    assert estimate_distinct(values_df) == estimate_distinct(
        values_df.union(values_df.limit(99_000)).repartition(5)
    )


def test_approx_frequent_texts_match_exact_counts(spark, medium):
    texts = (span["discourse_text"] for span in medium["train_spans"])
    counts = Counter(text for text in texts if text is not None)
    expected = [
        (text, n) for text, n in counts.items() if n >= int(0.002 * counts.total())
    ]
    assert expected
    assert_same_rows(audit.approx_frequent_texts(spark, medium.folder), expected)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(0, 200_000, numPartitions=20).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'thin' WHEN id < 500 THEN 'early' ELSE string(id) END AS value"
    )
    frequent_df = sketches.find_frequent_values(values_df, "value", 0.002)
    assert_same_rows(frequent_df, [("thin", 400), ("early", 499)])


def test_audit_job(spark, awkward, tmp_path):
    rows = [
        tuple(value or None for value in span.values())
        for span in awkward["train_spans"]
    ]
    span_file = write_csv_file(tmp_path / "train.csv", SPAN_COLUMNS, rows)
    summary = audit_span_file(spark, span_file, str(tmp_path / "report"))

    text_counts = Counter(row[2] for row in rows)
    labelled_texts = {row[2:] for row in rows if None not in row[2:]}
    conflicts = [
        pair for pair, n in Counter(row[:2] for row in labelled_texts).items() if n > 1
    ]
    conflicting_rows = [
        row for row in rows if row[2] in {text for text, _ in conflicts}
    ]
    unknown_label_rows = [row for row in rows if row[4] not in plain.LABELS]
    expected = [
        ("non_null", "label", len(rows) - len(unknown_label_rows)),
        ("total", "rows", len(rows)),
        ("total", "duplicate_rows", sum(n for n in text_counts.values() if n > 1)),
        ("total", "conflicts", len(conflicts)),
        ("total", "conflict_texts", len({text for text, _ in conflicts})),
        ("total", "conflict_rows", len(conflicting_rows)),
        *(
            ("type", *item)
            for item in Counter(row[3] for row in rows if row[3]).items()
        ),
    ]
    for name, values in zip(SPAN_COLUMNS, zip(*rows)):
        non_null = list(filter(None, values))
        expected += [
            ("non_null", name, len(non_null)),
            ("distinct", name, len(set(non_null))),
        ]
    assert_same_rows(summary, expected)

    for name, expected_rows in {
        "conflict_rows": conflicting_rows,
        "unknown_labels": unknown_label_rows,
    }.items():
        report_df = spark.read.parquet(str(tmp_path / "report" / name))
        assert_same_rows(report_df.select(*SPAN_COLUMNS), expected_rows)
