"""Load stored model weights into arrays that are small enough to send to every task."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanlab.execution import collect_bounded, create_local_df
from spanlab.functions import ragged
from spanlab.functions.tokens import Vocabulary

MAX_HEADS = 1024


@dataclass(frozen=True)
class Heads:
    """Per-fold classification and attention layers, stacked along the first axis."""

    folds: list[int]
    output_weight: np.ndarray
    output_bias: np.ndarray
    attention_weight: np.ndarray | None = None
    attention_bias: np.ndarray | None = None
    score_weight: np.ndarray | None = None
    score_bias: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The input dimension of the heads."""
        return self.output_weight.shape[-1]


def load_heads(head_weights: DataFrame) -> Heads:
    """Load heads from a table with one row per fold. The attention columns are optional."""
    rows = sorted(
        collect_bounded(head_weights, MAX_HEADS, "heads"), key=lambda row: row["fold"]
    )
    if not rows:
        raise ValueError("there are no stored heads to score with")
    layers = {
        name: np.array([row[name] for row in rows], dtype=np.float64)
        for name in head_weights.columns
        if name != "fold"
    }
    return Heads([row["fold"] for row in rows], **layers)


def build_class_layer_table(spark: SparkSession, heads: Heads) -> DataFrame:
    """Return the classification layers as a full-precision table for :func:`load_heads`."""
    rows = list(
        zip(heads.folds, heads.output_weight.tolist(), heads.output_bias.tolist())
    )
    schema = (
        "fold bigint, output_weight array<array<double>>, output_bias array<double>"
    )
    return create_local_df(spark, rows, schema)


def load_embeddings(token_embeddings: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Load the embedding matrix, bounded to one row per vocabulary id. Missing ids get zeros."""
    in_vocabulary = col("token_id").between(0, vocabulary.n_ids - 1)
    table = token_embeddings.filter(in_vocabulary).limit(vocabulary.n_ids + 1).toArrow()
    ids = table["token_id"].to_numpy()
    if len(ids) == 0 or len(np.unique(ids)) < len(ids):
        raise ValueError(
            "the embedding table must list some ids of the vocabulary, each once"
        )
    vectors = table["embedding"].combine_chunks()
    matrix = np.zeros((vocabulary.n_ids, len(vectors[0])))
    matrix[ids] = ragged.read_matrix(vectors, matrix.shape[1])
    return matrix
