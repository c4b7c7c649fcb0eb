"""Train a final classifier on all labelled spans, and release it for other applications to load."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from spanlab import defaults
from spanlab.execution import cleans_up, run_concurrently
from spanlab.functions.tokens import BYTE_BPE
from spanlab.operators.corpus import union_with_source
from spanlab.operators.joins import lookup_join
from spanlab.operators.screening import validate_spans
from spanlab.plans.inputs import PARTS, Corpus, load_corpus
from spanlab.schemas import SCORE_COLUMNS
from spanlab.sources import filesystem
from spanlab.sources.tables import QUARANTINE_DIR, quarantine_rejected_rows, write_table
from spanlab.training.estimator import SpanClassifier

MODEL = "model"


@cleans_up
def release_model(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    vocabulary_name: str = BYTE_BPE.file,
    max_len: int = defaults.MAX_LEN,
    seed: int = defaults.SEED,
    parts: Sequence[str] = PARTS,
    strict: bool = False,
) -> DataFrame:
    """Fit a classifier on all valid training spans and save the pipeline under ``model``.

    The vocabulary is saved with the model, so only this job needs the vocabulary file. Releases are
    never overwritten, so use a new folder for each. To verify the release, the model is reloaded
    and used to score the spans in ``parts``, as in :func:`score_with_release`.
    """
    if filesystem.exists(spark, model_path := f"{output_folder}/{MODEL}"):
        raise FileExistsError(f"{model_path} has been released before")
    corpora = _load_valid_corpora(
        spark, input_folder, output_folder, {"train", *parts}, strict
    )
    classifier = SpanClassifier(vocabulary=vocabulary_name, maxLen=max_len, seed=seed)
    Pipeline(stages=[classifier]).fit(_join_essays(corpora["train"])).save(model_path)
    return _publish_scores(
        model_path, {part: corpora[part] for part in parts}, output_folder
    )


@cleans_up
def score_with_release(
    spark: SparkSession,
    input_folder: str,
    released_model: str,
    output_folder: str,
    parts: Sequence[str] = PARTS,
    strict: bool = False,
) -> DataFrame:
    """Score raw spans with a released model, which may have been copied to another location.

    Writes and returns the ``scores`` table: one row per ``source`` and valid span, with
    ``n_tokens`` before truncation and the class probabilities. Fails if the model's vocabulary
    differs from the one it was trained with.
    """
    corpora = _load_valid_corpora(
        spark, input_folder, output_folder, set(parts), strict
    )
    return _publish_scores(released_model, corpora, output_folder)


def _load_valid_corpora(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parts: set[str],
    strict: bool,
) -> dict[str, Corpus]:
    def load_valid_corpus(part: str) -> Corpus:
        spans, essays = load_corpus(spark, input_folder, part)
        validated = validate_spans(spans, essays)
        return Corpus(
            quarantine_rejected_rows(
                validated, output_folder, f"{QUARANTINE_DIR}/{part}", strict
            ),
            essays,
        )

    return dict(
        zip(
            parts,
            run_concurrently(*(partial(load_valid_corpus, part) for part in parts)),
        )
    )


def _join_essays(corpus: Corpus) -> DataFrame:
    """Join spans to essays. Avoid shuffling the result, which repeats the essay for every span."""
    return lookup_join(corpus.spans, corpus.essays, "essay_id")


def _publish_scores(
    model_path: str, corpora: dict[str, Corpus], output_folder: str
) -> DataFrame:
    model = PipelineModel.load(model_path)
    probabilities = vector_to_array("probability")
    score_columns = (
        probabilities[label].alias(name) for label, name in enumerate(SCORE_COLUMNS)
    )
    columns = ["discourse_id", "n_tokens", *score_columns]
    scores_by_part = {
        part: model.transform(_join_essays(corpus.without_copies())).select(columns)
        for part, corpus in corpora.items()
    }
    return write_table(union_with_source(scores_by_part), output_folder, "scores")
