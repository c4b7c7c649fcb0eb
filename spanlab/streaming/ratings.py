"""Track label counts and label conflicts in a stream of labelled spans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spanlab.execution import materialize
from spanlab.functions.text import text_digest
from spanlab.operators.duplicates import IS_RATED
from spanlab.operators.joins import filter_by_keys
from spanlab.schemas import RATING_COLUMN
from spanlab.sources.stored_table import StoredTable
from spanlab.streaming.runner import StreamingJob, deduplicate_stream, start


def track_label_counts(
    spans: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``label_counts``: the number of distinct spans per type and rating."""
    keys = ["discourse_type", RATING_COLUMN]
    schema = f"discourse_type string, {RATING_COLUMN} string, n_spans bigint"
    table = StoredTable(spans.sparkSession, f"{folder}/label_counts", schema, keys)
    rated_spans = spans.select("discourse_id", *keys).dropna(subset=keys)
    counts = (
        deduplicate_stream(rated_spans, ["discourse_id"])
        .groupBy(*keys)
        .agg(expr("count(*) n_spans"))
    )
    return start(counts, folder, table, table.add, interval)


def track_label_conflicts(
    spans: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Maintain ``conflicts``: the labels and row count of each (type, text) with multiple ratings.

    For non-conflicting texts, only a digest and its count per type and rating are stored.
    """
    spark = spans.sparkSession
    keys = ["digest", "discourse_type"]
    schema = "discourse_type string, discourse_text string, labels array<string>, n_rows bigint"
    table = StoredTable(
        spark, f"{folder}/conflicts", schema, ["discourse_type", "discourse_text"]
    )
    schema = f"digest binary, discourse_type string, {RATING_COLUMN} string, n bigint"
    rating_counts = StoredTable(
        spark,
        f"{folder}/ratings",
        schema,
        [*keys, RATING_COLUMN],
        sums=["n"],
        bucket_by="digest",
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        rated_spans = batch.withColumns(
            {"digest": text_digest("discourse_text"), "n": lit(1)}
        )
        rating_counts.add(rated_spans, version)
        conflicts = materialize(
            filter_by_keys(
                rating_counts.read(near=rated_spans), rated_spans.select(*keys)
            )
            .groupBy(*keys)
            .agg(
                expr(f"sort_array(collect_set({RATING_COLUMN})) AS labels"),
                expr("sum(n) AS n_rows"),
            )
            .filter("size(labels) > 1")
        )
        table.add(
            rated_spans.select(*keys, "discourse_text")
            .distinct()
            .join(conflicts, keys),
            version,
        )

    return start(spans.filter(IS_RATED), folder, table, process_batch, interval)
