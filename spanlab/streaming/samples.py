"""Prepare or score a stream of spans against a complete, static table of essays.

On first start, a job tokenizes the essays into a table in its directory, sorted by id. Each batch
reads only the essays it references, and restarts reuse the table. The directory is pinned to the
vocabulary used on first start.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from spanlab import defaults
from spanlab.execution import run_concurrently
from spanlab.functions.sequences import token_budget
from spanlab.functions.tokens import PIECE_BPE, Vocabulary
from spanlab.operators.samples import (
    get_referenced_essays,
    build_model_inputs,
    tokenize_essays,
)
from spanlab.operators.scores import average_fold_scores
from spanlab.operators.screening import validate_spans
from spanlab.plans.scoring import predict_head_probabilities
from spanlab.schemas import TABLE_SCHEMAS
from spanlab.sources.stored_table import StoredTable, indexed_copy
from spanlab.sources.tables import QUARANTINE_DIR
from spanlab.sources.vocabulary_files import pin_vocabulary
from spanlab.sources.weights import Heads
from spanlab.streaming.runner import StreamingJob, deduplicate_stream, start


def prepare_sample_stream(
    spans: DataFrame,
    essays: DataFrame,
    folder: str,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
    interval: str | None = None,
) -> StreamingJob:
    """Append each valid span's model input to ``samples``.

    Each row holds the packed ids with special tokens, the untruncated token count and the label.
    """
    vocabulary = vocabulary.pinned()
    schema = "discourse_id string, ids binary, n_tokens int, targets int"
    table = StoredTable(spans.sparkSession, f"{folder}/samples", schema)

    def prepare_batch(batch: DataFrame, batch_essays: DataFrame) -> DataFrame:
        return build_model_inputs(batch, batch_essays, vocabulary, max_len)

    tokenized_essays = _tokenize_with_pinned_vocabulary(
        folder, essays, vocabulary, max_len
    )
    return _start_span_append_job(
        spans, tokenized_essays, prepare_batch, folder, table, interval
    )


def score_span_stream(
    spans: DataFrame,
    essays: DataFrame,
    embeddings: np.ndarray,
    heads: Heads,
    folder: str,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
    interval: str | None = None,
) -> StreamingJob:
    """Append each valid span's class probabilities, averaged over all heads, to ``predictions``."""
    vocabulary, schema = vocabulary.pinned(), TABLE_SCHEMAS["submission_template"]
    table = StoredTable(spans.sparkSession, f"{folder}/predictions", schema)

    def score_batch(batch: DataFrame, batch_essays: DataFrame) -> DataFrame:
        scores = predict_head_probabilities(
            batch, batch_essays, embeddings, heads, vocabulary, max_len
        )
        return average_fold_scores(scores)

    tokenized_essays = _tokenize_with_pinned_vocabulary(
        folder, essays, vocabulary, max_len
    )
    return _start_span_append_job(
        spans, tokenized_essays, score_batch, folder, table, interval
    )


def _tokenize_with_pinned_vocabulary(
    folder: str, essays: DataFrame, vocabulary: Vocabulary, max_len: int
) -> DataFrame:
    pin_vocabulary(essays.sparkSession, folder, vocabulary.file, vocabulary.content())
    return tokenize_essays(essays, vocabulary, token_budget(max_len))


def _start_span_append_job(
    spans: DataFrame,
    essays: DataFrame,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    folder: str,
    table: StoredTable,
    interval: str | None,
) -> StreamingJob:
    """Transform each span once, reading only its batch's essays, and quarantine invalid spans."""
    quarantine_schema = f"{spans.schema.toDDL()}, reason string"
    quarantine_table = StoredTable(
        spans.sparkSession, f"{folder}/{QUARANTINE_DIR}", quarantine_schema
    )
    essay_table = indexed_copy(essays, f"{folder}/essays", "essay_id")

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_essays = get_referenced_essays(batch, essay_table.read(near=batch))
        run_concurrently(
            lambda: table.add(transform(batch, batch_essays), version),
            lambda: quarantine_table.add(
                validate_spans(batch, batch_essays).rejected, version
            ),
        )

    return start(
        deduplicate_stream(spans, ["discourse_id"]),
        folder,
        table,
        process_batch,
        interval,
    )
