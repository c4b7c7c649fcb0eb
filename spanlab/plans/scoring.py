"""Score the unlabelled spans in an input folder, writing one prediction file per fold.

Output is partitioned as ``predictions/fold=<k>``. Rescoring a fold overwrites only its partition.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spanlab import defaults
from spanlab.execution import cleans_up, materialize, run_concurrently
from spanlab.functions.tokens import PIECE_BPE, Vocabulary
from spanlab.operators.corpus import union_with_source
from spanlab.operators.features import encode_features
from spanlab.operators.heads import (
    linear_logits,
    require_class_logits,
    with_probabilities,
)
from spanlab.operators.inference import apply_model
from spanlab.operators.samples import build_model_inputs
from spanlab.operators.screening import validate_spans
from spanlab.plans.inputs import TEMPLATE_FILE, Corpus, load_corpus
from spanlab.sources import csv_files, filesystem
from spanlab.sources.onnx_models import make_onnx_loader
from spanlab.sources.tables import QUARANTINE_DIR, quarantine_rejected_rows, read_table
from spanlab.sources.weights import Heads, load_embeddings, load_heads
from spanlab.training.classifier import classifier_features, predict_proba
from spanlab.training.model_store import ModelStore


@cleans_up
def score_with_models(
    spark: SparkSession,
    input_folder: str,
    training_folder: str,
    output_folder: str,
    folds: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score with the classifiers in ``training_folder`` and read back all folds' predictions."""
    models = ModelStore(spark, training_folder).require(folds)
    corpus = load_test_corpus(spark, input_folder, strict)
    features = classifier_features(*corpus.without_copies(), models[0].settings)
    scores = predict_proba(features, models)
    return publish_corpus_scores(
        scores, corpus, [model.fold for model in models], output_folder
    )


@cleans_up
def score_with_heads(
    spark: SparkSession,
    input_folder: str,
    weights_folder: str,
    output_folder: str,
    folds: Sequence[int] | None = None,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
    strict: bool = False,
) -> DataFrame:
    """Score with the ``token_embeddings`` and ``head_weights`` tables in ``weights_folder``."""
    (embeddings, heads), corpus = run_concurrently(
        lambda: load_stored_weights(spark, weights_folder, vocabulary, folds),
        lambda: load_test_corpus(spark, input_folder, strict),
    )
    scores = predict_head_probabilities(
        *corpus.without_copies(), embeddings, heads, vocabulary, max_len
    )
    return publish_corpus_scores(scores, corpus, heads.folds, output_folder)


@cleans_up
def score_with_onnx(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    output_folder: str,
    folds: Sequence[int] | None = None,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
    batch_size: int = defaults.BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Score with the exported transformers ``fold_<k>.onnx``, which return one logit per class."""
    folds = (
        filesystem.list_folds(spark, model_folder, ".onnx") if folds is None else folds
    )
    loaders = {
        fold: make_onnx_loader(spark, f"{model_folder}/fold_{fold}.onnx")
        for fold in folds
    }
    if not loaders:
        raise FileNotFoundError(f"no file fold_<k>.onnx in {model_folder}")
    corpus = load_test_corpus(spark, input_folder, strict)
    sequences = build_model_inputs(*corpus.without_copies(), vocabulary, max_len)
    inputs = materialize(sequences.select("discourse_id", "ids"), compress=False)
    # Use a separate union branch per fold so that each task holds only one model in memory.
    logits_by_fold = {
        fold: apply_model(inputs, loader, "logits", vocabulary, batch_size)
        for fold, loader in loaders.items()
    }
    scores = with_probabilities(
        require_class_logits(union_with_source(logits_by_fold, "fold"))
    )
    return publish_corpus_scores(scores, corpus, folds, output_folder)


def load_stored_weights(
    spark: SparkSession,
    weights_folder: str,
    vocabulary: Vocabulary = PIECE_BPE,
    folds: Sequence[int] | None = None,
) -> tuple[np.ndarray, Heads]:
    """Load the shared embedding matrix and the heads for ``folds`` (all folds by default)."""
    weights = read_table(spark, weights_folder, "head_weights")
    embeddings, heads = run_concurrently(
        lambda: load_embeddings(
            read_table(spark, weights_folder, "token_embeddings"), vocabulary
        ),
        lambda: load_heads(
            weights if folds is None else weights.filter(weights.fold.isin(*folds))
        ),
    )
    if missing_folds := sorted(set(folds or ()) - set(heads.folds)):
        raise ValueError(f"there are no stored weights for folds {missing_folds}")
    return embeddings, heads


def predict_head_probabilities(
    spans: DataFrame,
    essays: DataFrame,
    embeddings: np.ndarray,
    heads: Heads,
    vocabulary: Vocabulary = PIECE_BPE,
    max_len: int = defaults.MAX_LEN,
) -> DataFrame:
    """Predict class probabilities from raw text, returning one row per valid span and ``fold``."""
    features = encode_features(spans, essays, embeddings, vocabulary, max_len)
    return with_probabilities(linear_logits(features, "features", heads))


def load_test_corpus(
    spark: SparkSession, input_folder: str, strict: bool = False
) -> Corpus:
    """Load the test spans and essays. A template, if present, must match the output schema.

    In ``strict`` mode, an invalid span raises an error before anything is written.
    """
    template_path = f"{input_folder}/{TEMPLATE_FILE}"
    if filesystem.exists(spark, template_path):
        csv_files.read_predictions(spark, template_path)
    corpus = load_corpus(spark, input_folder, "test")
    if strict:
        validate_spans(*corpus).strict()
    return corpus


def publish_corpus_scores(
    scores: DataFrame, corpus: Corpus, folds: Sequence[int], output_folder: str
) -> DataFrame:
    """Write the scores, quarantine invalid spans, and read back all folds' predictions."""
    spark = scores.sparkSession
    validated = validate_spans(*corpus)
    no_valid_spans, *_ = run_concurrently(
        validated.accepted.isEmpty,
        lambda: quarantine_rejected_rows(
            validated, output_folder, f"{QUARANTINE_DIR}/test"
        ),
        lambda: csv_files.write_fold_predictions(scores, output_folder),
    )
    if no_valid_spans:
        csv_files.write_empty_fold_predictions(spark, output_folder, folds)
    return csv_files.read_fold_predictions(spark, output_folder)
