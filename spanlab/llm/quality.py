"""Score document quality by labelling every line good or bad with a linear-chain CRF.

Labels exist only per document, so each training line inherits its document's label. Documents are
concatenated into training chains so that labels change at document boundaries. The model then
learns to classify a line from its own and its neighbours' features instead of assigning one label
to the whole chain.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, posexplode

from spanlab import defaults
from spanlab.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_segment_indices,
    ranges,
    run_start_mask,
    segment_sums,
)
from spanlab.llm.chain_crf import ChainCrf, fit_chain_crf
from spanlab.llm.frames import (
    bounded_sample,
    prepare_for_udf,
    apply_text_udf,
    select_id_and_text,
    uniform_hash,
    with_struct_fields,
)
from spanlab.llm.words import STOP_WORDS, split_words, to_utf8_buffer

CHAIN_LINES = 32

# Character classes whose proportions are used as line features. The last covers all non-ASCII.
CHARACTER_KINDS = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0x100)),
)
N_FEATURES = len(CHARACTER_KINDS) + 7
_KIND_OF_BYTE = np.array(
    [
        next(
            (i for i, kind in enumerate(CHARACTER_KINDS) if byte in kind),
            len(CHARACTER_KINDS),
        )
        for byte in range(256)
    ],
    np.uint8,
)


class LineFeatures(NamedTuple):
    """Features of non-blank lines. The lines of text ``t`` start at ``offsets[t]``."""

    features: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


class QualityModel(NamedTuple):
    """A CRF over line features that are standardized by ``means`` and ``deviations``."""

    crf: ChainCrf
    means: np.ndarray
    deviations: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's quality score and the indices of its bad lines."""
        lines = extract_line_features(texts)
        inputs = add_context_features(
            (lines.features - self.means) / self.deviations, lines.offsets
        )
        p_good = self.crf.marginals(inputs, lines.offsets)
        lengths = np.maximum(segment_sums(lines.lengths, lines.offsets), 1)
        scores = np.minimum(
            segment_sums(p_good * lines.lengths, lines.offsets) / lengths, 1
        )
        bad_offsets = lengths_to_offsets(segment_sums(p_good < 0.5, lines.offsets))
        return scores, pa.ListArray.from_arrays(
            bad_offsets, lines.numbers[p_good < 0.5]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
    seed: int = defaults.SEED,
) -> QualityModel:
    """Fit on a random sample of at most ``max_documents`` documents and ``max_lines`` lines.

    Each document gets the same line quota, sampled evenly across its text, so that long documents
    do not dominate training.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, nulls and ids
    with no matching document are ignored. An id with conflicting labels is treated as bad. If
    there are no labelled lines, the model predicts a probability of 0.5 for every line.
    """
    docs = select_id_and_text(docs)
    sample_key = uniform_hash(seed, "doc_id")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(quality) AS good"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs, "doc_id", "left_semi"), sample_key, max_documents
    )

    def sample_line_features(texts: pa.Array) -> list[pa.Array]:
        lines = extract_line_features(texts)
        n_lines = np.diff(lines.offsets)
        n_sampled = np.minimum(n_lines, max(max_lines // max_documents, 1))
        text_idx = get_segment_indices(n_sampled)
        line_idx = (
            lines.offsets[text_idx]
            + ranges(0, n_sampled) * n_lines[text_idx] // n_sampled[text_idx]
        )
        packed = pa.array(
            [row.tobytes() for row in lines.features[line_idx]], pa.binary()
        )
        return [pa.ListArray.from_arrays(lengths_to_offsets(n_sampled), packed)]

    sample = docs.join(broadcast(sampled_labels), "doc_id").distinct()
    table = (
        with_struct_fields(
            sample, apply_text_udf("text", sample_line_features, "lines array<binary>")
        )
        .select("doc_id", "good", posexplode("lines").alias("number", "features"))
        .orderBy(sample_key, "number", "features")
        .limit(max_lines)
        .toArrow()
    )
    matrix = np.frombuffer(b"".join(table["features"].to_pylist())).reshape(
        -1, N_FEATURES
    )
    stats_input = matrix if len(matrix) else np.zeros((1, N_FEATURES))
    means = stats_input.mean(axis=0)
    deviations = np.maximum(stats_input.std(axis=0), 0.01)
    chain_offsets = np.append(np.arange(0, len(matrix), CHAIN_LINES), len(matrix))
    inputs = add_context_features((matrix - means) / deviations, chain_offsets)
    targets = np.array(table["good"].to_pylist(), float)
    return QualityModel(
        fit_chain_crf(inputs, targets, chain_offsets), means, deviations
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``bad_lines``, the zero-based indices of the lines classified as bad.

    The score is the length-weighted mean of each line's probability of being good. Blank lines are
    skipped, and a null or blank text scores 0. Each row is scored independently on its full text,
    without truncation, so identical texts get the same score, and duplicate rows and null ids need
    no special handling. Empty input gives empty output. Existing ``score`` and ``bad_lines``
    columns are overwritten.
    """
    return with_struct_fields(prepare_for_udf(docs), predict_quality(model))


def predict_quality(model: QualityModel) -> Column:
    """Return the columns added by :func:`with_quality` as a single struct column."""
    return apply_text_udf("text", model.judge, "score double, bad_lines array<long>")


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract character class proportions and seven word-based features per non-blank line."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    line_counts = pc.list_value_length(line_lists).to_numpy()
    lines = line_lists.flatten()
    words = split_words(lines)
    data, byte_offsets = to_utf8_buffer(lines)
    n_kinds = len(CHARACTER_KINDS) + 1
    bins = (
        np.repeat(np.arange(len(lines)) * n_kinds, np.diff(byte_offsets))
        + _KIND_OF_BYTE[data]
    )
    has_words = words.counts > 0
    kind_counts = np.bincount(bins, minlength=len(lines) * n_kinds).reshape(
        -1, n_kinds
    )[has_words, :-1]
    lengths = np.maximum(kind_counts.sum(axis=1), 1)
    n_words = words.counts[has_words]

    hashes = words.hashes()
    offsets = lengths_to_offsets(n_words)
    stop_words = split_words(pa.array(sorted(STOP_WORDS))).hashes()
    is_stop_word = pc.is_in(hashes, pa.array(stop_words)).to_numpy(zero_copy_only=False)
    word_keys = get_segment_indices(n_words).view(np.uint64) << 32 | hashes >> 32
    line_keys = (
        segment_sums(hashes, offsets)
        + get_segment_indices(line_counts)[has_words].view(np.uint64) * GOLDEN_GAMMA
    )
    _, inverse, key_counts = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )
    features = [
        np.sqrt(kind_counts / lengths[:, None]),
        np.log(n_words),
        np.log(lengths / n_words),
        segment_sums(is_stop_word, offsets) / n_words,
        segment_sums(~run_start_mask(word_keys), offsets) / n_words,
        segment_sums(run_start_mask(np.sort(word_keys)), offsets) / n_words,
        words.data[words.ends[offsets[1:] - 1] - 1] == ord("."),
        np.log(key_counts[inverse]),
    ]
    text_offsets = lengths_to_offsets(
        segment_sums(has_words, lengths_to_offsets(line_counts))
    )
    return LineFeatures(
        np.column_stack(features),
        lengths,
        ranges(0, line_counts)[has_words],
        text_offsets,
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, sequence boundary flags and a bias term."""
    lengths = np.diff(offsets)
    has_previous = ranges(0, lengths) > 0
    has_next = np.roll(has_previous, -1)
    previous = np.roll(features, 1, axis=0) * has_previous[:, None]
    following = np.roll(features, -1, axis=0) * has_next[:, None]
    bias = np.ones(len(features))
    return np.column_stack(
        [features, previous, following, ~has_previous, ~has_next, bias]
    )
