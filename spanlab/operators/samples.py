"""Join spans to their essays and convert the pairs into token sequences.

Each essay is tokenized once and truncated to the length the caller needs before it is joined to
its spans. Spans that :func:`~spanlab.operators.screening.validate_spans` would reject are dropped;
validate them first to identify those rows.

Token ids stay packed (see :mod:`spanlab.functions.sequences`) until :func:`unpack_ids` is called.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr
from pyspark.sql.types import ArrayType, StructType

from spanlab import defaults
from spanlab.execution import materialize, repartition_if_needed
from spanlab.functions import ragged
from spanlab.functions.sequences import (
    attention_mask,
    add_special_tokens,
    length_with_special_tokens,
    segment_ids,
    token_budget,
)
from spanlab.functions.text import normalize_newlines, span_prompt
from spanlab.functions.tokens import PIECE_BPE, Vocabulary, tokenize
from spanlab.operators.joins import filter_by_keys, lookup_join
from spanlab.operators.screening import with_label, with_placeholder_rating
from spanlab.schemas import ID_ARRAY_TYPE, ID_MATRIX_TYPE, RATING_COLUMN

HAS_PROMPT = "essay_id != '' AND discourse_type != '' AND discourse_text != ''"
# Unpacked ids use up to 4x the memory, so batches are split into chunks of about this size.
UNPACK_BYTES = 2**19


def get_referenced_essays(spans: DataFrame, essays: DataFrame) -> DataFrame:
    """Return the essays referenced by ``spans``, materialized so the corpus is scanned only once."""
    return materialize(filter_by_keys(essays, spans.select("essay_id")))


def attach_context(spans: DataFrame, essays: DataFrame) -> DataFrame:
    """Return ``discourse_id, essay_id, prompt, essay_text`` for spans with a prompt and an essay."""
    prompts = spans.filter(HAS_PROMPT).select(
        "discourse_id", "essay_id", span_prompt().alias("prompt")
    )
    texts = essays.select(
        "essay_id", normalize_newlines("essay_text").alias("essay_text")
    )
    return lookup_join(prompts, texts, "essay_id").select(
        *prompts.columns, "essay_text"
    )


def tokenize_prompts(
    spans: DataFrame, vocabulary: Vocabulary, keep: int | None
) -> DataFrame:
    """Replace text and rating with ``prompt_ids`` (at most ``keep``), ``n_prompt`` and ``label``.

    Unlabelled spans get the placeholder label.
    """
    rated = spans if RATING_COLUMN in spans.columns else with_placeholder_rating(spans)
    return (
        with_label(repartition_if_needed(rated))
        .filter(f"{HAS_PROMPT} AND label IS NOT NULL")
        .withColumn("_tokens", tokenize(span_prompt(), vocabulary, keep))
        .selectExpr(
            f"* EXCEPT (discourse_text, {RATING_COLUMN}, _tokens)",
            "_tokens.ids AS prompt_ids",
            "_tokens.n AS n_prompt",
        )
    )


def tokenize_essays(
    essays: DataFrame, vocabulary: Vocabulary, keep: int | None
) -> DataFrame:
    """Replace ``essay_text`` with ``essay_ids`` (at most ``keep``) and the full count ``n_essay``.

    Essays that are already tokenized are returned unchanged.
    """
    if "essay_ids" in essays.columns:
        return essays
    tokens = tokenize(normalize_newlines("essay_text"), vocabulary, keep)
    return (
        repartition_if_needed(essays)
        .withColumn("_tokens", tokens)
        .selectExpr(
            "* EXCEPT (essay_text, _tokens)",
            "_tokens.ids AS essay_ids",
            "_tokens.n AS n_essay",
        )
    )


def join_tokenized_pairs(prompts: DataFrame, essays: DataFrame) -> DataFrame:
    """Join tokenized prompts to tokenized essays and add the untruncated length ``n_tokens``."""
    pairs = lookup_join(prompts, essays, "essay_id")
    return pairs.withColumn("n_tokens", expr("n_prompt + n_essay"))


def build_token_pairs(
    spans: DataFrame,
    essays: DataFrame,
    vocabulary: Vocabulary = PIECE_BPE,
    keep: int | None = None,
) -> DataFrame:
    """Return one row per valid span with its tokenized prompt and essay columns."""
    return join_tokenized_pairs(
        tokenize_prompts(spans, vocabulary, keep),
        tokenize_essays(essays, vocabulary, keep),
    )


def compute_token_lengths(
    spans: DataFrame, essays: DataFrame, vocabulary: Vocabulary = PIECE_BPE
) -> DataFrame:
    """Return ``n_prompt``, ``n_essay`` and ``n_tokens`` per valid span without shuffling token ids."""
    return build_token_pairs(spans, essays, vocabulary, keep=0).drop(
        "prompt_ids", "essay_ids"
    )


def sample_records(
    spans: DataFrame, essays: DataFrame, vocabulary: Vocabulary = PIECE_BPE
) -> DataFrame:
    """Build untruncated samples with packed ``input_ids``: prompt then essay, with no separator."""
    return build_token_pairs(spans, essays, vocabulary).selectExpr(
        "* EXCEPT (prompt_ids, essay_ids)", "concat(prompt_ids, essay_ids) AS input_ids"
    )


def with_segment_ids(samples: DataFrame) -> DataFrame:
    """Add ``token_type_ids``: 0 for prompt tokens, followed by 1 for essay tokens."""
    return samples.withColumn("token_type_ids", segment_ids("n_prompt", "n_essay"))


def pair_input_ids(vocabulary: Vocabulary, max_len: int) -> Column:
    """Return the model input ids for a tokenized pair, truncating the essay before the prompt."""
    return add_special_tokens(concat("prompt_ids", "essay_ids"), vocabulary, max_len)


def build_model_inputs(
    spans: DataFrame,
    essays: DataFrame,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
) -> DataFrame:
    """Build packed ``ids`` with special tokens, plus ``n_ids``, ``targets`` and ``truncated``."""
    max_tokens = token_budget(max_len)
    input_columns = {
        "ids": pair_input_ids(vocabulary, max_len),
        "n_ids": length_with_special_tokens("n_tokens", max_len),
        "truncated": col("n_tokens") > max_tokens,
    }
    return (
        build_token_pairs(spans, essays, vocabulary, max_tokens)
        .withColumns(input_columns)
        .withColumnRenamed("label", "targets")
        .drop("prompt_ids", "essay_ids")
    )


def with_attention_mask(inputs: DataFrame) -> DataFrame:
    """Add an all-ones attention ``mask`` to unpadded model inputs."""
    return inputs.withColumn("mask", attention_mask("n_ids"))


def unpack_ids(
    df: DataFrame, *columns: str, vocabulary: Vocabulary = PIECE_BPE
) -> DataFrame:
    """Convert packed sequences to ``array<int>``, and lists of sequences to int64 matrices.

    Call this last: after all joins and shuffles, and after reading from storage.
    """
    schema, id_type = StructType(), vocabulary.id_type
    for field in df.schema:
        unpacked_type = (
            ID_MATRIX_TYPE if isinstance(field.dataType, ArrayType) else ID_ARRAY_TYPE
        )
        schema.add(
            field.name, unpacked_type if field.name in columns else field.dataType
        )

    def unpack(column: pa.Array, value_type: type = np.int32) -> pa.Array:
        if pa.types.is_list(column.type):
            offsets = column.offsets.to_numpy()
            return ragged.to_list_column(
                unpack(column.flatten(), np.int64), offsets - offsets[0]
            )
        ids, offsets = ragged.read_packed(column, id_type)
        return ragged.to_list_column(ids.astype(value_type), offsets)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(1, len(batch) * UNPACK_BYTES // (batch.nbytes or 1))
            for start in range(0, len(batch), chunk_size):
                chunk = dict(
                    zip(batch.schema.names, batch.slice(start, chunk_size).columns)
                )
                yield pa.record_batch(
                    chunk | {name: unpack(chunk[name]) for name in columns}
                )

    return df.mapInArrow(unpack_batches, schema)


def get_distinct_token_ids(inputs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``token_id`` in packed ``ids``, skipping the start and end tokens."""

    def find_partition_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary.n_ids, bool)
        bytes_per_id = vocabulary.id_type.itemsize
        for batch in batches:
            tokens = pc.binary_slice(batch["ids"], bytes_per_id, -bytes_per_id)
            seen[ragged.read_packed(tokens, vocabulary.id_type)[0]] = True
        yield pa.record_batch({"token_id": np.flatnonzero(seen)})

    return (
        inputs.select("ids")
        .mapInArrow(find_partition_token_ids, "token_id bigint")
        .distinct()
    )


def build_truncation_report(
    lengths: DataFrame, max_len: int = defaults.MAX_LEN
) -> DataFrame:
    """Count truncated rows and tokens per span type from :func:`compute_token_lengths` output."""
    max_tokens = token_budget(max_len)
    return lengths.groupBy("discourse_type").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if(n_tokens > {max_tokens}) AS n_cut"),
        expr(f"count_if(n_prompt > {max_tokens}) AS n_prompt_cut"),
        expr("sum(n_tokens) AS total_tokens"),
        expr(f"sum(greatest(n_tokens - {max_tokens}, 0)) AS lost_tokens"),
    )
