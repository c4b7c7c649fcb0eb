"""Data quality queries for labelled spans: profiling, duplicate texts and label conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spanlab.execution import run_concurrently
from spanlab.operators import duplicates, profile, sketches
from spanlab.operators.ordering import take_first_rows
from spanlab.operators.screening import with_label
from spanlab.schemas import SCORE_COLUMNS, SPAN_COLUMNS
from spanlab.sources.tables import read_table

LABEL_SQL = "list_position(['Ineffective', 'Adequate', 'Effective'], discourse_effectiveness) - 1"


def preview_spans(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` spans ordered by id, with their encoded labels."""
    return with_label(
        take_first_rows(read_table(spark, tables, "train_spans"), ["discourse_id"], n)
    )


PREVIEW_SPANS_SQL = f"""
SELECT (row_number() OVER (ORDER BY discourse_id) - 1)::INT AS position, *, {LABEL_SQL} AS label
FROM train_spans QUALIFY position < 5
"""


def column_info(spark: SparkSession, tables: str) -> DataFrame:
    """Return the data type and non-null count of each column."""
    return profile.column_info(with_label(read_table(spark, tables, "train_spans")))


COLUMN_INFO_SQL = f"""
SELECT column_name, if(column_name = 'label', 'int', 'string') AS data_type,
       count(*) AS n_rows, count(value) AS n_non_null
FROM (SELECT *, ({LABEL_SQL})::VARCHAR AS label FROM train_spans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
"""


def describe_text(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, distinct count, mode and mode frequency of each text column."""
    return profile.describe_text(read_table(spark, tables, "train_spans"), SPAN_COLUMNS)


DESCRIBE_TEXT_SQL = """
WITH counted AS (
    SELECT column_name, value, count(value) AS n_value
    FROM train_spans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name, sum(n_value)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY n_value DESC, value) AS top, nullif(max(n_value), 0) AS freq
FROM counted GROUP BY ALL
"""


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean, stddev, min, max and exact quartiles of the label and span length."""
    spans = with_label(read_table(spark, tables, "train_spans"))
    spans_with_length = spans.withColumn("text_length", length("discourse_text"))
    return profile.describe_numeric(spans_with_length, ["label", "text_length"])


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT ({LABEL_SQL})::DOUBLE AS label, length(discourse_text)::DOUBLE AS text_length
      FROM train_spans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (label, text_length))
GROUP BY ALL
"""


def describe_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Profile scores and logged losses: null and non-finite counts, moments and exact quartiles."""
    score_stats, loss_stats = run_concurrently(
        lambda: profile.describe_floats(
            read_table(spark, tables, "span_scores"), SCORE_COLUMNS
        ),
        lambda: profile.describe_floats(
            read_table(spark, tables, "validation_log"), ["valid_loss"]
        ),
    )
    return score_stats.union(loss_stats)


DESCRIBE_SCORES_SQL = """
SELECT column_name, count(finite) AS n, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (isinf(value)) AS n_infinite,
       avg(finite) AS mean, stddev_samp(finite) AS std, min(finite) AS min,
       quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50,
       quantile_cont(finite, 0.75) AS p75, max(finite) AS max
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS finite
    FROM (SELECT column_name, value FROM span_scores
          UNPIVOT INCLUDE NULLS (value FOR column_name IN (ineffective, adequate, effective))
          UNION ALL SELECT 'valid_loss', valid_loss FROM validation_log))
GROUP BY ALL
"""


def type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rank span types by frequency."""
    return profile.ranked_value_counts(
        read_table(spark, tables, "train_spans"), "discourse_type"
    )


TYPE_COUNTS_SQL = """
SELECT discourse_type, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, discourse_type) - 1)::INT AS position
FROM train_spans WHERE discourse_type IS NOT NULL GROUP BY discourse_type
"""


def duplicate_rows(
    spark: SparkSession, tables: str, flag: str = "A fair rule "
) -> DataFrame:
    """Return all spans with duplicate text, flagging those whose text equals ``flag``."""
    duplicate_spans = duplicates.duplicate_rows(
        read_table(spark, tables, "train_spans")
    )
    return duplicates.flag_matches(duplicate_spans, flag)


DUPLICATE_ROWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY discourse_text) AS n_same,
       discourse_text IS NOT DISTINCT FROM 'A fair rule ' AS flagged
FROM train_spans QUALIFY n_same > 1
"""


def top_duplicates(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` spans with duplicate text, ordered by text."""
    return duplicates.get_top_duplicates(read_table(spark, tables, "train_spans"), n)


TOP_DUPLICATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY discourse_text NULLS LAST, discourse_id) - 1)::INT AS position,
       * EXCLUDE (n_same, flagged)
FROM ({DUPLICATE_ROWS_SQL}) QUALIFY position < 10
"""


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find (span type, text) pairs with more than one distinct label."""
    return duplicates.find_label_conflicts(read_table(spark, tables, "train_spans"))


LABEL_CONFLICTS_SQL = """
SELECT discourse_type, discourse_text,
       count(DISTINCT discourse_effectiveness) AS nunique_discourse_effectiveness
FROM train_spans WHERE discourse_type IS NOT NULL AND discourse_text IS NOT NULL
GROUP BY ALL HAVING nunique_discourse_effectiveness > 1
"""


def conflict_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the texts that need relabelling, each with its number of span types in conflict."""
    return duplicates.conflict_texts(label_conflicts(spark, tables))


CONFLICT_TEXTS_SQL = f"""
SELECT discourse_text, count(*) AS n_types FROM ({LABEL_CONFLICTS_SQL}) GROUP BY ALL
"""


def conflict_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return all spans whose text appears in a label conflict."""
    return duplicates.conflict_rows(read_table(spark, tables, "train_spans"))


CONFLICT_ROWS_SQL = f"""
SELECT * FROM train_spans SEMI JOIN ({LABEL_CONFLICTS_SQL}) USING (discourse_text)
"""


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct span ids, essays and texts per span type."""
    columns_by_alias = {
        "n_spans": "discourse_id",
        "n_essays": "essay_id",
        "n_texts": "discourse_text",
    }
    spans = read_table(spark, tables, "train_spans")
    return sketches.approx_distinct_counts(spans, "discourse_type", columns_by_alias)


def approx_frequent_texts(
    spark: SparkSession, tables: str, min_share: float = 0.002
) -> DataFrame:
    """Find and count span texts with a relative frequency of at least ``min_share``."""
    spans = read_table(spark, tables, "train_spans")
    return sketches.find_frequent_values(spans, "discourse_text", min_share)
