"""Validate spans and reject rows that would fail downstream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from spanlab.execution import is_broadcastable
from spanlab.functions.labels import encode_label
from spanlab.operators.joins import lookup_join, materialize_with_stats
from spanlab.schemas import PLACEHOLDER_RATING, RATING_COLUMN

# Rejection reasons and their SQL predicates, in order of precedence.
SPAN_REJECTION_RULES = {
    "no_essay_id": "essay_id IS NULL OR essay_id = ''",
    "missing_essay": "_missing",
    "no_type": "discourse_type IS NULL OR discourse_type = ''",
    "no_text": "discourse_text IS NULL OR discourse_text = ''",
    "unknown_label": "_label IS NULL",
}


class RejectedRowError(ValueError):
    """Raised when a row fails validation in strict mode."""


@dataclass(frozen=True)
class ValidationResult:
    """All input rows with a rejection ``reason`` column, which is null for valid rows."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").drop("reason")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL")

    def strict(self) -> DataFrame:
        """Return the accepted rows, or raise ``RejectedRowError`` if any row was rejected."""
        bad_row = self.rejected.first()
        if bad_row is not None:
            fields = ", ".join(
                f"{name}={value!r:.80}" for name, value in bad_row.asDict().items()
            )
            raise RejectedRowError(f"rejected row: {fields}")
        return self.accepted


def validate_spans(
    spans: DataFrame, essays: DataFrame, check_labels: bool = True
) -> ValidationResult:
    """Flag spans that cannot be prepared with the first matching rule in ``SPAN_REJECTION_RULES``.

    Ratings are validated only if ``check_labels`` is set and the rating column is present.
    """
    label = (
        encode_label() if check_labels and RATING_COLUMN in spans.columns else lit(0)
    )
    cases = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in SPAN_REJECTION_RULES.items()
    )
    return ValidationResult(
        _flag_missing_essays(spans, essays.select("essay_id"))
        .withColumn("_label", label)
        .select(*spans.columns, expr(f"CASE {cases} END AS reason"))
    )


def validate_labels(spans: DataFrame) -> ValidationResult:
    """Reject spans whose rating does not exactly match a class name."""
    return ValidationResult(
        spans.withColumn("reason", when(encode_label().isNull(), "unknown_label"))
    )


def with_label(spans: DataFrame) -> DataFrame:
    """Add ``label``, the class index of the rating, or null if the rating is unknown."""
    return spans.withColumn("label", encode_label())


def with_placeholder_rating(spans: DataFrame) -> DataFrame:
    """Add a constant rating so unlabelled spans can use the same pipeline as labelled ones."""
    return spans.withColumn(RATING_COLUMN, lit(PLACEHOLDER_RATING))


def _flag_missing_essays(spans: DataFrame, essay_ids: DataFrame) -> DataFrame:
    """Add ``_missing``, which is true for spans with no matching essay.

    If the essay ids are too large to broadcast, an anti join on distinct ids finds the missing ones
    to use as the lookup table instead. This avoids shuffling text unless many essays are missing.
    """
    if is_broadcastable(essay_ids):
        joined = lookup_join(
            spans, essay_ids.withColumn("_found", lit(True)), "essay_id", how="left"
        )
        return joined.withColumn("_missing", isnull("_found"))
    referenced_ids = spans.filter("essay_id IS NOT NULL").select("essay_id").distinct()
    missing_ids = referenced_ids.join(essay_ids, "essay_id", "left_anti").withColumn(
        "_missing", lit(True)
    )
    return lookup_join(
        spans, materialize_with_stats(missing_ids), "essay_id", how="left"
    )
