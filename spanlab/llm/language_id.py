"""Identify languages using averaged embeddings of hashed subwords (Joulin et al., 2017).

The model is trained by stochastic gradient descent on word windows of varying length, so it also
handles short texts. An extra class is trained on random buckets, which mimic the hashed subwords of
an unseen script. Mean pooling discards the amount of evidence, so a temperature that decreases with
text length is then fitted, along with the biases, on held-out documents. The top probability thus
estimates the chance that the prediction is correct, and a text is rejected if it is too low.

Softmax only ranks the known languages, so an unknown language in the same script can still score
highly. A text is therefore also rejected if its *vocabulary coverage*, the fraction of its words
seen in training, is too low. The threshold is calibrated by leaving out each language in turn and
measuring how well the remaining languages cover its words.
"""

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, octet_length, substring

from spanlab import defaults
from spanlab.execution import collect_bounded, collection_literal
from spanlab.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_segment_indices,
    ranges,
    segment_sums,
)
from spanlab.llm.frames import (
    prepare_for_udf,
    apply_text_udf,
    uniform_hash,
    with_struct_fields,
)
from spanlab.llm.words import (
    NON_LETTER_TRANSLATION,
    read_uint64_at,
    normalize_unicode,
    split_words,
)
from spanlab.training.passes import log_softmax

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
MIN_CONFIDENCE = 0.5

# Subword lengths. Subwords start at a word's leading space or any byte, and stop at the next space.
SUBWORD_BYTES = (2, 3, 4, 7)
BUCKET_BITS = 17
DIMENSIONS = 16

BATCH_EXAMPLES, FOREIGN_EXAMPLES = 32, 2
# Small samples get more passes than requested so that the embeddings converge.
MIN_STEPS_PER_LANGUAGE = 150
MAX_WINDOW_WORDS, MEAN_WINDOW_WORDS = 32, 8.5
# A matrix product with this few rows finishes faster than NumPy could split it across threads.
BLOCK_BUCKETS = 448
# Every example updates the output layer, so a higher learning rate would blur related languages.
EMBEDDING_RATE, OUTPUT_RATE = 2.0, 0.01
CALIBRATION_SHARE = 0.2
CALIBRATION_EXAMPLES = 4096
CALIBRATION_WORDS = 512
CALIBRATION_ROUNDS = 10
# A text is flagged as an unknown language only if its coverage is both below this fraction of the
# expected coverage and this many standard deviations below it, given the text's word count.
MAX_FOREIGN_FAMILIARITY = 0.6
FOREIGN_DEVIATIONS = 3.5
TEMPERATURES = np.geomspace(1 / 64, 16, 21)
# Larger than other operators' slices, since each distinct word of a slice is embedded once.
SLICE_BYTES = 2**21


class Subwords:
    """A text column as dictionary-encoded words, with the subword hash buckets of each word."""

    def __init__(self, texts: pa.Array):
        words = split_words(normalize_unicode(texts), NON_LETTER_TRANSLATION)
        encoded = pc.dictionary_encode(words.hashes())
        self.tokens = encoded.indices.to_numpy().astype(np.intp)
        self.text_offsets = words.offsets
        self.hashes = encoded.dictionary.to_numpy()
        occurrence_indices = np.empty(len(self.hashes), np.intp)
        occurrence_indices[self.tokens] = np.arange(len(self.tokens))
        n_starts = words.ends[occurrence_indices] - words.starts[occurrence_indices] + 1
        starts = ranges(words.starts[occurrence_indices] - 1, n_starts)
        ends = np.repeat(words.ends[occurrence_indices] + 1, n_starts)
        packed_bytes = read_uint64_at(words.data, starts, ends - starts)
        masks = np.array([2 ** (8 * length) - 1 for length in SUBWORD_BYTES], np.uint64)
        hashes = (packed_bytes[:, None] & masks) * GOLDEN_GAMMA >> (64 - BUCKET_BITS)
        self.buckets = hashes.view(np.intp).reshape(-1)
        self.sizes = n_starts * len(masks)
        self.word_offsets = lengths_to_offsets(self.sizes)

    def means(
        self, embeddings: np.ndarray, words: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the mean subword embedding of each segment of ``words``, or zeros if empty."""
        word_sums = (
            segment_sums(row[self.buckets], self.word_offsets) for row in embeddings
        )
        sums = [segment_sums(row.astype(float)[words], offsets) for row in word_sums]
        counts = segment_sums(self.sizes[words], offsets)
        return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None]

    def windows(
        self, text_indices: np.ndarray, max_words: int, rng: np.random.Generator
    ) -> tuple:
        """Sample a random word window from each text, returning the tokens and window offsets."""
        text_lengths = (
            self.text_offsets[text_indices + 1] - self.text_offsets[text_indices]
        )
        target_lengths = ((max_words + 1) ** rng.random(len(text_indices))).astype(int)
        lengths = np.minimum(target_lengths, text_lengths)
        starts = self.text_offsets[text_indices] + rng.integers(
            text_lengths - lengths + 1
        )
        return self.tokens[ranges(starts, lengths)], lengths_to_offsets(lengths)

    def buckets_of(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword buckets of ``words`` and the number of buckets in each segment."""
        sizes = self.sizes[words]
        return self.buckets[ranges(self.word_offsets[words], sizes)], segment_sums(
            sizes, offsets
        )


class VocabularyCoverage(NamedTuple):
    """Sorted training word hashes, with the expected and minimum coverage for each language."""

    words: np.ndarray
    usual: np.ndarray
    least: np.ndarray

    def is_foreign(self, subwords: Subwords, languages: np.ndarray) -> np.ndarray:
        """Return whether each text's vocabulary coverage is too low for its predicted language."""
        nearest_hashes = self.words.take(
            np.searchsorted(self.words, subwords.hashes), mode="clip"
        )
        tokens = subwords.tokens
        offsets = subwords.text_offsets
        n_in_vocab = segment_sums((nearest_hashes == subwords.hashes)[tokens], offsets)
        n_words = np.diff(offsets)
        is_unknown = n_in_vocab < n_words * self.least[languages]
        for i in np.flatnonzero(is_unknown):
            # Count distinct words, since repeats add no evidence.
            n_distinct = len(np.unique(tokens[offsets[i] : offsets[i + 1]]))
            expected = self.usual[languages[i]]
            margin = (
                FOREIGN_DEVIATIONS * np.sqrt(expected * (1 - expected) / n_distinct)
                + 1 / n_distinct
            )
            is_unknown[i] = n_in_vocab[i] < n_words[i] * (expected - margin)
        return is_unknown


class LanguageIdentifier(NamedTuple):
    """``embeddings`` has one column per bucket; ``output`` has one per language, plus "unknown".

    The softmax temperature for a text of ``n`` words is ``temperature + word_noise / n``.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    word_noise: float = 0.0
    familiarity: VocabularyCoverage | None = None

    def temperatures(self, word_offsets: np.ndarray) -> np.ndarray:
        return self.temperature + self.word_noise / np.maximum(np.diff(word_offsets), 1)

    def log_probabilities(
        self, hidden: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        logits = hidden @ self.output + self.bias
        return log_softmax(logits / self.temperatures(word_offsets)[:, None])

    def narrowed(self) -> "LanguageIdentifier":
        """Return an equivalent model with the output layer fused into the embeddings, if smaller."""
        if len(self.bias) >= len(self.embeddings):
            return self
        embeddings = (self.output.T @ self.embeddings).astype(np.float32)
        return self._replace(embeddings=embeddings, output=np.eye(len(self.bias)))

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's top language, its probability, and whether any language is plausible."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), has_letter
        subwords = Subwords(texts)
        hidden = subwords.means(self.embeddings, subwords.tokens, subwords.text_offsets)
        log_probs = self.log_probabilities(hidden, subwords.text_offsets)[:, :-1]
        predictions = np.array(self.languages, object)[log_probs.argmax(axis=1)]
        scores = np.exp(log_probs.max(axis=1)) * has_letter
        is_unknown = self.familiarity.is_foreign(subwords, log_probs.argmax(axis=1))
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            scores,
            has_letter & ~is_unknown,
        )


def fit_language_identifier(
    docs: DataFrame,
    sample_bytes: int = 2**22,
    passes: int = 1,
    seed: int = defaults.SEED,
) -> LanguageIdentifier:
    """Fit on a random sample of ``text`` and ``lang``; rows with a null in either are ignored.

    ``sample_bytes`` is split into equal quotas per language. Whole texts are sampled until the
    quota is reached, and a text is truncated only if it exceeds the quota by itself. Duplicate
    texts count once. Training draws as many words as ``passes`` epochs over the sample would, so
    its cost scales with the sample size.
    """
    labelled = docs.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select(
        "lang", "text"
    )
    # Sample by text hash so that a heavily duplicated text cannot dominate the sample.
    sample_key = uniform_hash(seed, "text")
    text_bytes = octet_length("text")
    lang_stats = labelled.groupBy("lang").agg(
        F.sum(text_bytes), approx_count_distinct(sample_key, 0.1)
    )
    lang_stats = collect_bounded(lang_stats, MAX_LANGUAGES, "languages")
    quota = max(sample_bytes // max(len(lang_stats), 1), 1)
    fractions = {
        lang: max(2 * quota / n_bytes, 16 / n_texts)
        for lang, n_bytes, n_texts in lang_stats
    }
    sample = (
        labelled.filter(
            sample_key
            < collection_literal(fractions, "map<string, double>")[col("lang")]
        )
        .withColumn("text", substring("text", 1, quota))
        .distinct()
        .withColumn(
            "before",
            F.sum(text_bytes).over(Window.partitionBy("lang").orderBy(sample_key))
            - text_bytes,
        )
        .filter(col("before") < quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("before", "ascending")])
    )
    return _train(sample, passes, np.random.default_rng(seed))


def with_language(
    docs: DataFrame, model: LanguageIdentifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A text is rejected unless its score exceeds ``min_confidence`` and its vocabulary coverage is
    high enough. Texts that are null or have no letters are labelled ``und``, score 0 and are
    rejected. A model with no languages labels every text ``und`` and rejects only null or
    letterless texts. Ties go to the language that sorts first. Each row is scored independently on
    its full text, so duplicate rows and null ids need no special handling. Empty input returns no
    rows. Existing columns with these three names are overwritten.
    """
    return with_struct_fields(
        prepare_for_udf(docs), _predict_language(model, min_confidence)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageIdentifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the rows that :func:`with_language` rejects, leaving the columns unchanged."""
    return prepare_for_udf(docs).filter(
        ~_predict_language(model, min_confidence)["rejected"]
    )


def _predict_language(model: LanguageIdentifier, min_confidence: float) -> Column:
    def predict_batch(texts: pa.Array) -> tuple:
        languages, scores, is_plausible = model.identify(texts)
        is_low_confidence = (scores <= min_confidence) & bool(model.languages)
        return languages, scores, is_low_confidence | ~is_plausible

    return apply_text_udf(
        "text",
        predict_batch,
        "lang_pred string, score double, rejected boolean",
        SLICE_BYTES,
    )


def _train(
    sample: pa.Table, passes: int, rng: np.random.Generator
) -> LanguageIdentifier:
    """Train and calibrate a model. ``sample`` must be sorted by language and shuffled within each."""
    sample_langs = np.array(sample["lang"].to_pylist(), object)
    languages, lang_starts, counts = np.unique(
        sample_langs, return_index=True, return_counts=True
    )
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    unknown_label = len(languages)
    output = rng.normal(size=(DIMENSIONS, unknown_label + 1))
    bias = np.zeros(unknown_label + 1)
    model = LanguageIdentifier(languages.tolist(), embeddings.T, output, bias)
    if not model.languages:
        return model
    subwords = Subwords(sample["text"])
    n_held_out = (counts * CALIBRATION_SHARE).astype(int)

    def sample_windows(
        labels: np.ndarray, max_words: int, starts: np.ndarray, n_texts: np.ndarray
    ) -> tuple:
        return subwords.windows(
            starts[labels] + rng.integers(n_texts[labels]), max_words, rng
        )

    train_split = (lang_starts + n_held_out, counts - n_held_out)
    label_cycle = cycle(range(len(languages)))
    # Token offsets per language: held-out words come first, then training words.
    bounds = subwords.text_offsets[
        np.column_stack([lang_starts, train_split[0], lang_starts + counts])
    ]
    n_steps = (
        passes * np.diff(bounds)[:, 1].sum() / (BATCH_EXAMPLES * MEAN_WINDOW_WORDS)
    )
    n_steps = max(round(n_steps), MIN_STEPS_PER_LANGUAGE * len(languages))
    for lr_scale in np.linspace(1, 0, n_steps, endpoint=False):
        noise_labels = rng.integers(len(languages), size=FOREIGN_EXAMPLES)
        labels = np.append(noise_labels, np.fromiter(label_cycle, int, BATCH_EXAMPLES))
        words, offsets = sample_windows(labels, MAX_WINDOW_WORDS, *train_split)
        buckets, sizes = subwords.buckets_of(words, offsets)
        labels[:FOREIGN_EXAMPLES], n_noise_buckets = (
            unknown_label,
            sizes[:FOREIGN_EXAMPLES].sum(),
        )
        buckets[:n_noise_buckets] = rng.integers(2**BUCKET_BITS, size=n_noise_buckets)
        blocks, sizes = (
            _build_count_blocks(buckets, sizes),
            np.maximum(sizes, 1)[:, None],
        )
        hidden = (
            sum(
                counts.T @ embeddings.take(bucket_ids, axis=0)
                for bucket_ids, counts in blocks
            )
            / sizes
        )
        logit_grads = np.exp(model.log_probabilities(hidden, offsets))
        logit_grads[np.arange(len(labels)), labels] -= 1
        updates = (EMBEDDING_RATE * lr_scale * logit_grads @ output.T / sizes).astype(
            np.float32
        )
        output -= OUTPUT_RATE * lr_scale * hidden.T @ logit_grads
        bias -= OUTPUT_RATE * lr_scale * logit_grads.sum(axis=0)
        for bucket_ids, counts in blocks:
            embeddings[bucket_ids] = (
                embeddings.take(bucket_ids, axis=0) - counts @ updates
            )

    # A language with too few texts for a held-out split is calibrated on a training text.
    coverage = _calibrate_coverage(subwords, bounds)
    model = model._replace(
        embeddings=embeddings.T.copy(), familiarity=coverage
    ).narrowed()
    labels = np.fromiter(label_cycle, int, CALIBRATION_EXAMPLES)
    words, offsets = sample_windows(
        labels, CALIBRATION_WORDS, lang_starts, np.maximum(n_held_out, 1)
    )
    return _calibrate(
        model, subwords.means(model.embeddings, words, offsets), offsets, labels
    )


def _build_count_blocks(
    buckets: np.ndarray, sizes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a bucket-by-example count matrix, split into ``(bucket_ids, counts)`` row blocks."""
    encoded = pc.dictionary_encode(buckets)
    bucket_ids = encoded.dictionary.to_numpy()
    row_offsets = encoded.indices.to_numpy() * len(sizes)
    counts = np.zeros((len(bucket_ids), len(sizes)), np.float32)
    np.add.at(counts.ravel(), row_offsets + get_segment_indices(sizes), np.float32(1))
    row_slices = (
        slice(start, start + BLOCK_BUCKETS)
        for start in range(0, len(bucket_ids), BLOCK_BUCKETS)
    )
    return [(bucket_ids[rows], counts[rows]) for rows in row_slices]


def _calibrate_coverage(subwords: Subwords, bounds: np.ndarray) -> VocabularyCoverage:
    """Set thresholds midway between expected coverage and the highest leave-one-out coverage."""
    held_out = [subwords.tokens[start:end] for start, end, _ in bounds]
    train_vocabs = [np.unique(subwords.tokens[start:end]) for _, start, end in bounds]
    langs_per_word = np.bincount(
        np.concatenate(train_vocabs), minlength=len(subwords.hashes)
    )
    expected = np.zeros(len(bounds))
    max_leave_one_out = 0
    for language, (words, vocab) in enumerate(zip(held_out, train_vocabs)):
        expected[language] = np.count_nonzero(langs_per_word[words]) / (len(words) + 1)
        n_in_other_vocabs = np.count_nonzero(
            langs_per_word[words] > np.isin(words, vocab)
        )
        max_leave_one_out = max(max_leave_one_out, n_in_other_vocabs / (len(words) + 1))
    thresholds = np.minimum(
        (expected + max_leave_one_out) / 2, MAX_FOREIGN_FAMILIARITY * expected
    )
    return VocabularyCoverage(
        np.sort(subwords.hashes[langs_per_word > 0]), expected, thresholds
    )


def _calibrate(
    model: LanguageIdentifier,
    hidden: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> LanguageIdentifier:
    """Minimize log loss by coordinate descent on the language biases and both temperature terms."""
    one_hot = labels[:, None] == np.arange(len(model.bias))

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -candidate.log_probabilities(hidden, offsets)[one_hot].mean()

    for _ in range(CALIBRATION_ROUNDS):
        probs = np.exp(model.log_probabilities(hidden, offsets))
        inv_temps = 1 / model.temperatures(offsets)
        # Damp the step so a few mislabelled texts cannot skew well-separated languages' biases.
        newton_step = (
            inv_temps
            @ (one_hot - probs)
            / (inv_temps**2 @ (probs * (1 - probs)) + len(labels))
        )[:-1]
        direction = np.append(newton_step - newton_step.mean(), 0)
        biases = [model.bias + step_size * direction for step_size in (0, 0.1, 0.5, 1)]
        model = min((model._replace(bias=bias) for bias in biases), key=log_loss)
        model = min(
            (model._replace(word_noise=value) for value in TEMPERATURES), key=log_loss
        )
        model = min(
            (model._replace(temperature=value) for value in TEMPERATURES), key=log_loss
        )
    return model
