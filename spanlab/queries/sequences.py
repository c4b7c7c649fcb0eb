"""Queries that convert spans and essays into token sequences and padded batches."""

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import new_scratch_path
from spanlab.functions.tokens import BYTE_BPE, VOCABULARIES, read_vocabulary
from spanlab.operators import batches, samples, sketches
from spanlab.operators.screening import validate_spans
from spanlab.plans.preparation import compare_vocabularies
from spanlab.sources.tables import quarantine_rejected_rows, read_corpus

LENGTH_PERCENTILES = (25, 50, 75, 90, 99)


def attach_context(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Join each span's prompt to the full text of its essay.

    Spans with a missing essay, type or text are quarantined, or raise an error in ``strict`` mode.
    """
    spans, essays = read_corpus(spark, tables, "train")
    validated = validate_spans(spans, essays, check_labels=False)
    quarantine_rejected_rows(
        validated, new_scratch_path(spark, "context"), strict=strict
    )
    return samples.attach_context(spans, essays)


ATTACH_CONTEXT_SQL = r"""
SELECT discourse_id, essay_id, discourse_type || ' ' || discourse_text AS prompt,
       regexp_replace(essay_text, '\r\n?', chr(10), 'g') AS essay_text
FROM train_spans JOIN train_essays USING (essay_id)
WHERE discourse_type != '' AND discourse_text != ''
"""


def tokenize_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return token ids, segment ids and labels for training spans, quarantining invalid ones."""
    _quarantine_invalid_spans(spark, tables, "train")
    records = samples.sample_records(*read_corpus(spark, tables, "train"))
    records_with_segments = samples.with_segment_ids(
        samples.unpack_ids(records, "input_ids")
    )
    return records_with_segments.select(
        "discourse_id", "input_ids", "token_type_ids", "label"
    )


def tokenize_pairs_byte_level(
    spark: SparkSession, tables: str, vocabulary: str = BYTE_BPE.file
) -> DataFrame:
    """Tokenize the unlabelled spans with the named vocabulary, quarantining invalid ones."""
    loaded_vocabulary = read_vocabulary(vocabulary)
    _quarantine_invalid_spans(spark, tables, "test")
    records = samples.sample_records(
        *read_corpus(spark, tables, "test"), loaded_vocabulary
    )
    projected = records.select("discourse_id", "input_ids", "n_prompt", "label")
    return samples.unpack_ids(projected, "input_ids", vocabulary=loaded_vocabulary)


def frame_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Build truncated model inputs with start and end tokens and an attention mask."""
    inputs = samples.build_model_inputs(*read_corpus(spark, tables, "train"))
    inputs_with_mask = samples.with_attention_mask(samples.unpack_ids(inputs, "ids"))
    return inputs_with_mask.select(
        "discourse_id", "ids", "mask", "targets", "truncated"
    )


def sort_by_length(spark: SparkSession, tables: str) -> DataFrame:
    """Index samples in order of token count to reduce padding when they are batched."""
    lengths = _compute_train_token_lengths(spark, tables).select(
        "discourse_id", "n_tokens"
    )
    return batches.sort_by_length(lengths).select("position", *lengths.columns)


def length_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Batch samples of similar length and report each batch's width and padding."""
    widths = batches.batch_widths(batches.cut_batches(sort_by_length(spark, tables)))
    return widths.drop("n_real")


def pad_left(spark: SparkSession, tables: str) -> DataFrame:
    """Left-pad each sample to the width of its batch."""
    return _build_padded_samples(spark, tables, "left")


def pad_right(spark: SparkSession, tables: str) -> DataFrame:
    """Right-pad each sample to the width of its batch."""
    return _build_padded_samples(spark, tables, "right")


def collate_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Collate the unlabelled spans into scoring batches of right-padded id and mask matrices."""
    inputs = batches.batched_inputs(*read_corpus(spark, tables, "test"), gather=True)
    return batches.as_matrices(batches.collate_batches(inputs))


def truncation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much text is truncated at the maximum sequence length, per span type."""
    return samples.build_truncation_report(_compute_train_token_lengths(spark, tables))


def padding_waste(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the padding overhead of length-sorted, id-sorted and fixed-width batches."""
    return batches.padding_waste(_compute_train_token_lengths(spark, tables))


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate token count quantiles per span type to help choose the maximum sequence length."""
    lengths = _compute_train_token_lengths(spark, tables)
    return sketches.approx_quantiles(
        lengths, "discourse_type", "n_tokens", LENGTH_PERCENTILES
    )


def vocabulary_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the labelled spans with each of the three vocabularies and compare their costs."""
    vocabularies = list(map(read_vocabulary, VOCABULARIES))
    return compare_vocabularies(
        spark, tables, new_scratch_path(spark, "inputs"), vocabularies
    )


def _compute_train_token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    return samples.compute_token_lengths(*read_corpus(spark, tables, "train"))


def _build_padded_samples(spark: SparkSession, tables: str, side: str) -> DataFrame:
    inputs = batches.batched_inputs(*read_corpus(spark, tables, "train"))
    padded = batches.padded_rows(inputs, side=side)
    return padded.select("position", "batch_id", "discourse_id", "ids", "mask")


def _quarantine_invalid_spans(spark: SparkSession, tables: str, part: str) -> None:
    quarantine_rejected_rows(
        validate_spans(*read_corpus(spark, tables, part)),
        new_scratch_path(spark, "samples"),
    )
