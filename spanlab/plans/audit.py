"""Run data quality checks on a labelled span file before training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import (
    cleans_up,
    materialize,
    run_concurrently,
    repartition_if_needed,
)
from spanlab.operators.duplicates import (
    conflict_rows,
    conflict_texts,
    duplicate_rows,
    find_label_conflicts,
)
from spanlab.operators.profile import column_info, describe_text, value_counts
from spanlab.operators.screening import validate_labels, with_label
from spanlab.schemas import SPAN_COLUMNS
from spanlab.sources.csv_files import read_spans
from spanlab.sources.tables import write_table


@cleans_up
def audit_span_file(
    spark: SparkSession, span_file: str, report_folder: str
) -> DataFrame:
    """Write the audit report tables and return the ``summary`` table (``section, item, n``).

    The tables are ``column_info``, ``column_profile``, ``unknown_labels``, ``type_counts``,
    ``duplicate_rows``, ``conflicts``, ``conflict_texts`` and ``conflict_rows``.
    """
    spans = materialize(repartition_if_needed(read_spans(spark, span_file)))
    report: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        report[name] = write_table(df, report_folder, name)
        return report[name]

    def publish_duplicates_and_conflicts() -> None:
        # A conflict requires two rows with the same text, so only duplicates need to be checked.
        duplicates = publish("duplicate_rows", duplicate_rows(spans)).drop("n_same")
        conflicts = find_label_conflicts(duplicates)
        run_concurrently(
            lambda: publish(
                "conflict_texts", conflict_texts(publish("conflicts", conflicts))
            ),
            lambda: publish("conflict_rows", conflict_rows(duplicates)),
        )

    run_concurrently(
        publish_duplicates_and_conflicts,
        lambda: publish("column_info", column_info(with_label(spans))),
        lambda: publish("column_profile", describe_text(spans, SPAN_COLUMNS)),
        lambda: publish("unknown_labels", validate_labels(spans).rejected),
        lambda: publish("type_counts", value_counts(spans, "discourse_type")),
    )
    return publish("summary", _summarize(report))


def _summarize(report: dict[str, DataFrame]) -> DataFrame:
    tables_to_count = ("duplicate_rows", "conflicts", "conflict_texts", "conflict_rows")
    sections = [
        report["column_info"].selectExpr("'non_null'", "column_name", "n_non_null"),
        report["column_profile"].selectExpr("'distinct'", "column_name", "n_distinct"),
        report["type_counts"].selectExpr("'type'", "discourse_type", "n"),
        report["column_info"].selectExpr("'total'", "'rows'", "max(n_rows)"),
        *(
            report[name].selectExpr("'total'", f"'{name}'", "count(*)")
            for name in tables_to_count
        ),
    ]
    return reduce(DataFrame.union, sections).toDF("section", "item", "n")
