"""Detect duplicate span texts and conflicting ratings among them.

Texts are matched exactly, using their SHA-256 digest as the grouping and join key. Counting thus
shuffles 32 bytes per text, and every join back to the rows is a skew-safe :func:`lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count_distinct, expr

from spanlab import defaults
from spanlab.functions.text import text_digest
from spanlab.operators.folds import attach_folds
from spanlab.operators.joins import lookup_join, materialize_with_stats
from spanlab.operators.ordering import take_first_rows
from spanlab.schemas import RATING_COLUMN

IS_RATED = f"discourse_type IS NOT NULL AND discourse_text IS NOT NULL AND {RATING_COLUMN} IS NOT NULL"


def duplicate_rows(spans_df: DataFrame) -> DataFrame:
    """Return all spans whose text occurs more than once, with the occurrence count as ``n_same``.

    Null texts are treated as equal.
    """
    hashed_df = _with_text_digest(spans_df)
    duplicates_df = (
        hashed_df.groupBy("_text").agg(expr("count(*) AS n_same")).filter("n_same > 1")
    )
    return lookup_join(
        hashed_df, materialize_with_stats(duplicates_df), "_text", count="n_same"
    ).drop("_text")


def flag_matches(spans_df: DataFrame, text: str) -> DataFrame:
    """Add a non-null ``flagged`` column indicating whether the span's text equals ``text``."""
    return spans_df.withColumn("flagged", col("discourse_text").eqNullSafe(text))


def get_top_duplicates(spans_df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` duplicate spans, ordered by text (nulls last) and then by ID.

    These spans must belong to the first ``n`` duplicate texts, so only those texts are broadcast,
    which avoids shuffling the span rows.
    """
    text_order = asc_nulls_last("discourse_text")
    top_texts_df = (
        spans_df.groupBy("discourse_text")
        .count()
        .filter("count > 1")
        .orderBy(text_order)
        .limit(n)
        .selectExpr("discourse_text AS leading_text")
    )
    matched_df = spans_df.join(
        broadcast(top_texts_df), expr("discourse_text <=> leading_text"), "left_semi"
    )
    return take_first_rows(matched_df, [text_order, "discourse_id"], n)


def find_label_conflicts(spans_df: DataFrame) -> DataFrame:
    """Return (type, text) pairs with multiple distinct ratings, along with the distinct count."""
    return (
        spans_df.filter(IS_RATED)
        .groupBy("discourse_type", "discourse_text")
        .agg(count_distinct(RATING_COLUMN).alias(f"nunique_{RATING_COLUMN}"))
        .filter(f"nunique_{RATING_COLUMN} > 1")
    )


def conflict_texts(conflicts_df: DataFrame) -> DataFrame:
    """Return each text from :func:`find_label_conflicts` with its number of conflicting types."""
    return conflicts_df.groupBy("discourse_text").agg(expr("count(*) AS n_types"))


def conflict_rows(spans_df: DataFrame) -> DataFrame:
    """Return all spans whose text has a label conflict.

    Conflicts are detected per type but joined back on text alone, so that a reviewer resolving one
    sees every occurrence of the text.
    """
    hashed_df = _with_text_digest(spans_df)
    conflicts_df = materialize_with_stats(
        _count_by_text_digest(hashed_df).filter("in_conflict").select("_text", "_n")
    )
    return lookup_join(hashed_df, conflicts_df, "_text", count="_n").drop("_text", "_n")


def with_text_kind(df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Replace ``text_digest`` with ``kind`` (conflict, duplicate or unique), based on ``spans_df``."""
    kinds_df = (
        _count_by_text_digest(_with_text_digest(spans_df))
        .filter("_n > 1")
        .selectExpr(
            "_text AS text_digest", "if(in_conflict, 'conflict', 'duplicate') AS kind"
        )
    )
    classified_df = lookup_join(
        df, materialize_with_stats(kinds_df), "text_digest", how="left"
    )
    return classified_df.drop("text_digest").fillna({"kind": "unique"})


def find_cross_fold_duplicates(
    spans_df: DataFrame, folds_df: DataFrame, n_folds: int = defaults.N_FOLDS
) -> DataFrame:
    """Return texts that occur in multiple folds and therefore leak from training into validation.

    Only duplicate texts can leak, so only their rows are joined to the folds and aggregated.
    """
    valid_df = spans_df.filter("discourse_text IS NOT NULL AND essay_id != ''")
    duplicates_df = materialize_with_stats(
        duplicate_rows(valid_df.select("essay_id", "discourse_text", RATING_COLUMN))
    )
    present_folds_sql = ", ".join(
        f"max(if(kfold = {fold}, kfold, NULL))" for fold in range(n_folds)
    )
    return (
        attach_folds(duplicates_df, folds_df)
        .filter("kfold >= 0")
        .groupBy("discourse_text")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT essay_id) AS n_essays"),
            expr(f"array_compact(array({present_folds_sql})) AS folds"),
            expr(f"count(DISTINCT {RATING_COLUMN}) AS n_labels"),
        )
        .filter("size(folds) > 1")
    )


def _count_by_text_digest(hashed_df: DataFrame) -> DataFrame:
    """Count rows per text digest as ``_n`` and flag conflicting ratings within any type."""
    rating_sql = f"if({IS_RATED}, {RATING_COLUMN}, NULL)"
    return (
        hashed_df.groupBy("_text", "discourse_type")
        .agg(
            expr("count(*) AS _n"),
            expr(f"count(DISTINCT {rating_sql}) > 1 AS in_conflict"),
        )
        .groupBy("_text")
        .agg(expr("sum(_n) AS _n"), expr("bool_or(in_conflict) AS in_conflict"))
    )


def _with_text_digest(spans_df: DataFrame) -> DataFrame:
    return spans_df.withColumn("_text", text_digest("discourse_text"))
