"""Spark ML Estimator and Model for the span classifier.

Each input row holds a span's type, its text and the essay text. A saved model is self-contained:
it includes the weights, class order, maximum sequence length and vocabulary file, so neither the
driver that loads it nor the executors need any other files.
"""

import io
from dataclasses import asdict, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, when
from pyspark.sql.types import StringType

from spanlab import defaults
from spanlab.execution import materialize, temporary_tables
from spanlab.functions.labels import encode_label
from spanlab.functions.text import is_non_empty, span_prompt
from spanlab.functions.tokens import PIECE_BPE, read_vocabulary
from spanlab.schemas import CLASS_NAMES, N_CLASSES, RATING_COLUMN
from spanlab.sources import filesystem
from spanlab.sources.vocabulary_files import compute_digest, verify_digest
from spanlab.training.classifier import (
    fit_final_classifier,
    text_features,
    text_probabilities,
)
from spanlab.training.model_store import FoldModel, Weights
from spanlab.training.settings import ClassifierSettings

WEIGHTS_FILE = "weights.npz"
VOCABULARY_FILE = "vocabulary"


def _make_string_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toString)


class _SpanColumnParams(HasProbabilityCol, HasPredictionCol):
    typeCol = _make_string_param("typeCol", "the column with the span's type")
    textCol = _make_string_param("textCol", "the column with the span's text")
    essayCol = _make_string_param(
        "essayCol", "the column with the whole text of the span's essay"
    )
    tokenCountCol = _make_string_param(
        "tokenCountCol", "the output column with the uncut token count"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            typeCol="discourse_type",
            textCol="discourse_text",
            essayCol="essay_text",
            tokenCountCol="n_tokens",
        )

    def _prompt_and_essay(self) -> tuple[Column, Column]:
        """Return the prompt and essay columns. The prompt is null if type or text is missing."""
        type_col, text_col, essay_col = map(
            self.getOrDefault, (self.typeCol, self.textCol, self.essayCol)
        )
        prompt = when(
            is_non_empty(type_col) & is_non_empty(text_col),
            span_prompt(type_col, text_col),
        )
        return prompt, col(essay_col).cast("string")


class SpanClassifier(
    Estimator,
    _SpanColumnParams,
    HasLabelCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits the span classifier on all valid rows until the training loss converges.

    ``labelCol`` holds class names or class indices. Rows with any other label, a missing type or
    text, or a null essay are skipped.
    """

    vocabulary = _make_string_param(
        "vocabulary", "a vocabulary file, by name, path or URI"
    )
    maxLen = Param(
        Params._dummy(), "maxLen", "the most ids of an input", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            labelCol=RATING_COLUMN,
            seed=defaults.SEED,
            vocabulary=PIECE_BPE.file,
            maxLen=defaults.MAX_LEN,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "SpanClassifierModel":
        vocabulary = read_vocabulary(self.getOrDefault(self.vocabulary))
        max_len = self.getOrDefault(self.maxLen)
        vocab_bytes = vocabulary.content()
        settings = ClassifierSettings(
            seed=self.getSeed(), vocabulary=vocabulary, max_len=max_len
        )
        label = col(self.getLabelCol())
        if dataset.select(label).schema[0].dataType == StringType():
            label = encode_label(self.getLabelCol())
        features = (
            dataset.filter(label.isin(*range(N_CLASSES)))
            .select(
                text_features(*self._prompt_and_essay(), settings, vocab_bytes),
                label.cast("int"),
            )
            .toDF("features", "label")
            .filter("features IS NOT NULL")
            .select("features.*", "label")
        )
        with temporary_tables(dataset.sparkSession):
            weights = fit_final_classifier(materialize(features), settings)
        return self._copyValues(SpanClassifierModel(weights, settings, vocab_bytes))


class SpanClassifierModel(Model, _SpanColumnParams, MLReadable, MLWritable):
    """Adds the untruncated token count, class probability vector and predicted class.

    All three are null for rows with a missing type or text, or a null essay. Rows are scored
    independently without a shuffle, so streaming DataFrames are supported. An essay is tokenized
    once for all of its spans in nearby rows.
    """

    classes = CLASS_NAMES

    def __init__(
        self, weights: Weights, settings: ClassifierSettings, vocabulary: bytes
    ):
        super().__init__()
        vocab_spec = settings.vocabulary
        self.vocabulary = verify_digest(vocabulary, vocab_spec.file, vocab_spec.digest)
        pinned_spec = replace(vocab_spec, digest=compute_digest(vocabulary))
        self.weights = weights
        self.settings = replace(settings, vocabulary=pinned_spec)

    @classmethod
    def from_fold_model(cls, model: FoldModel) -> "SpanClassifierModel":
        """Convert a stored fold model into a pipeline stage that produces the same scores."""
        return cls(model.weights, model.settings, model.settings.vocabulary.content())

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text_cols = self._prompt_and_essay()
        score_col = col(self.uid)
        probabilities = score_col["probabilities"]
        output_cols = {
            self.getOrDefault(self.tokenCountCol): score_col["n_tokens"],
            self.getProbabilityCol(): when(
                probabilities.isNotNull(), array_to_vector(probabilities)
            ),
            self.getPredictionCol(): array_position(
                probabilities, array_max(probabilities)
            )
            - 1.0,
        }
        score_expr = text_probabilities(
            *text_cols, self.weights, self.settings, self.vocabulary
        )
        return (
            dataset.withColumn(self.uid, score_expr)
            .withColumns(output_cols)
            .drop(self.uid)
        )


class _ModelWriter(MLWriter):
    def __init__(self, model: SpanClassifierModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        """Save the model, writing the metadata last so that a partial save cannot be loaded."""
        model, archive = self._model, io.BytesIO()
        np.savez(archive, **model.weights)
        filesystem.write_bytes(
            self.sparkSession, path, WEIGHTS_FILE, archive.getvalue()
        )
        filesystem.write_bytes(
            self.sparkSession, path, VOCABULARY_FILE, model.vocabulary
        )
        metadata = {"classes": model.classes, "settings": asdict(model.settings)}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, metadata)


class _ModelReader(MLReader):
    def load(self, path: str) -> SpanClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        if tuple(metadata["classes"]) != CLASS_NAMES:
            raise ValueError(
                f"the classes of {path} are {metadata['classes']}, not {CLASS_NAMES}"
            )
        archive, vocab_bytes = (
            filesystem.read_bytes(self.sparkSession, f"{path}/{name}")
            for name in (WEIGHTS_FILE, VOCABULARY_FILE)
        )
        settings = ClassifierSettings.from_record(metadata["settings"])
        model = SpanClassifierModel(
            dict(np.load(io.BytesIO(archive))), settings, vocab_bytes
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
