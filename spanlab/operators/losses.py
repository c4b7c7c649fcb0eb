"""Loss metrics for scores and logits against ground-truth ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit

from spanlab.functions.labels import encode_label
from spanlab.functions.probabilities import (
    class_values,
    cross_entropy,
    log_loss,
    softmax,
)
from spanlab.functions.text import text_digest
from spanlab.operators.duplicates import with_text_kind
from spanlab.operators.heads import average_logits, sound_head_logits
from spanlab.schemas import SCORE_COLUMNS


def get_span_labels(spans: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return ``discourse_id``, ``label`` and ``extra_columns`` once per span with a known rating."""
    labels = spans.select("discourse_id", encode_label().alias("label"), *extra_columns)
    return labels.filter("label IS NOT NULL").dropDuplicates(["discourse_id"])


def compute_score_losses(
    scores: DataFrame, spans: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Add ``label`` and ``log_loss`` to ``scores``, which must have one row per span and fold.

    Both sides are deduplicated before the join, so there are no hot keys.
    """
    labelled = scores.join(get_span_labels(spans, *extra_columns), "discourse_id")
    return labelled.withColumn("log_loss", log_loss(SCORE_COLUMNS, "label"))


def mean_log_loss(losses: DataFrame, *group_columns: str) -> DataFrame:
    """Return the row count ``n`` and mean ``log_loss`` for each group."""
    return losses.groupBy(*group_columns).agg(
        expr("count(*) AS n"), expr("avg(log_loss) AS log_loss")
    )


def log_loss_by_text_kind(scores: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the mean log loss for conflicting duplicates, other duplicates and unique texts."""
    losses = compute_score_losses(
        scores, spans, text_digest("discourse_text").alias("text_digest")
    )
    return mean_log_loss(with_text_kind(losses, spans), "kind")


def compute_forward_pass_losses(head_logits: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute three losses for each valid forward pass of a labelled span.

    ``loss`` is the training objective, the mean cross-entropy across heads. ``loss_of_mean`` is
    the cross-entropy of the mean logits. ``mll`` is the clipped log loss of the predicted
    probabilities, the softmax of the mean logits.
    """
    forward_passes = average_logits(
        sound_head_logits(head_logits).join(get_span_labels(spans), "discourse_id")
    )
    logits_per_head = col("logits").cast("array<array<double>>")
    total_loss = aggregate(
        logits_per_head,
        lit(0.0),
        lambda acc, logits: acc + cross_entropy(class_values(logits), "label"),
    )
    mean_logits = class_values("mean_logits")
    return forward_passes.withColumns(
        {
            "loss": total_loss / col("n_heads"),
            "loss_of_mean": cross_entropy(mean_logits, "label"),
            "mll": log_loss(softmax(mean_logits), "label"),
        }
    )
