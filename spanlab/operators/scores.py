"""Select the latest class scores from fold models, join them to spans and average across folds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnull, lit, struct, when

from spanlab.execution import collect_bounded
from spanlab.functions.probabilities import probability_columns, normalize_scores
from spanlab.operators.folds import MAX_FOLDS
from spanlab.operators.screening import ValidationResult
from spanlab.schemas import SCORE_COLUMNS

SCORE_KEY = ("discourse_id", "fold")


def validate_scores(scores: DataFrame) -> ValidationResult:
    """Reject rows whose scores cannot be normalized to probabilities."""

    def any_score(predicate: str) -> str:
        return " OR ".join(predicate.format(column) for column in SCORE_COLUMNS)

    # Spark orders NaN above infinity, so one comparison catches both.
    reason = f"""
        CASE WHEN {any_score("{} IS NULL")} THEN 'missing_score'
             WHEN {any_score("abs({}) >= double('inf')")} THEN 'not_finite'
             WHEN {any_score("{} < 0")} THEN 'negative_score'
             WHEN NOT ({any_score("{} > 0")}) THEN 'zero_sum' END"""
    return ValidationResult(scores.withColumn("reason", expr(reason)))


def get_latest_scores(valid_scores: DataFrame) -> DataFrame:
    """Return the latest row for each span and fold, breaking ties by the highest scores."""
    latest = F.max(struct("scored_at", *SCORE_COLUMNS)).alias("latest")
    return (
        valid_scores.groupBy(*SCORE_KEY)
        .agg(latest)
        .select(
            *SCORE_KEY, *(f"latest.{name}" for name in (*SCORE_COLUMNS, "scored_at"))
        )
    )


def get_latest_valid_scores(scores: DataFrame) -> DataFrame:
    """Apply :func:`get_latest_scores` to valid rows only, so invalid rows never supersede them."""
    return get_latest_scores(validate_scores(scores).accepted)


def assemble_predictions(spans: DataFrame, scores: DataFrame) -> DataFrame:
    """Pair each span id with each fold in ``scores``, adding its scores and a ``scored`` flag."""
    folds = collect_bounded(scores.select("fold").distinct(), MAX_FOLDS, "folds")
    fold_literals = ", ".join(f"{row.fold}L" for row in sorted(folds))
    expected = _distinct_span_ids(spans).withColumn(
        "fold", expr(f"explode(cast(array({fold_literals}) AS array<bigint>))")
    )
    return expected.join(
        get_latest_valid_scores(scores), list(SCORE_KEY), "left"
    ).select(*SCORE_KEY, expr("scored_at IS NOT NULL AS scored"), *SCORE_COLUMNS)


def average_fold_scores(scores: DataFrame) -> DataFrame:
    """Return ``n_folds`` and the mean scores per span, after normalizing each row to sum to 1."""
    probabilities = normalize_scores([col(name) for name in SCORE_COLUMNS])
    return scores.groupBy("discourse_id").agg(
        expr("int(count(*)) AS n_folds"),
        *probability_columns([avg(p) for p in probabilities]),
    )


def average_scores_for_spans(spans: DataFrame, scores: DataFrame) -> ValidationResult:
    """Average the latest valid scores for each span id, rejecting ids that have none."""
    averaged = _distinct_span_ids(spans).join(
        average_fold_scores(get_latest_valid_scores(scores)), "discourse_id", "left"
    )
    return ValidationResult(
        averaged.withColumn("reason", when(isnull("n_folds"), "no_valid_score"))
    )


def match_template(template: DataFrame, spans: DataFrame) -> DataFrame:
    """Full outer join a prediction template to span ids; ``status`` shows where each id appears."""
    template_rows = template.dropDuplicates(["discourse_id"]).withColumn(
        "in_template", lit(True)
    )
    span_ids = _distinct_span_ids(spans).withColumn("in_spans", lit(True))
    status = (
        "CASE WHEN in_template AND in_spans THEN 'both'"
        " WHEN in_template THEN 'template_only' ELSE 'test_only' END AS status"
    )
    return template_rows.join(span_ids, "discourse_id", "full").selectExpr(
        "discourse_id", status, *SCORE_COLUMNS
    )


def _distinct_span_ids(spans: DataFrame) -> DataFrame:
    return spans.select("discourse_id").distinct()
