"""Batch inference with a user-supplied model, such as a pretrained transformer.

Each task loads the model once and sorts each Arrow batch by sequence length, which reduces padding
without a shuffle. Token vectors are pooled within the task, so only pooled vectors are returned.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spanlab import defaults
from spanlab.functions import ragged
from spanlab.functions.tokens import PIECE_BPE, Vocabulary

# Takes right-padded int64 token ids and an attention mask, both of shape (batch, seq_len).
# Returns one vector per sequence or one vector per token.
Model = Callable[[np.ndarray, np.ndarray], np.ndarray]


def apply_model(
    inputs: DataFrame,
    load_model: Callable[[], Model],
    output_column: str = "features",
    vocabulary: Vocabulary = PIECE_BPE,
    batch_size: int = defaults.BATCH_SIZE,
) -> DataFrame:
    """Replace the packed ``ids`` with the model's output vector in ``output_column``.

    ``load_model`` is called on executors. Per-token outputs are mean-pooled, excluding padding.
    """

    def predict_batch(model: Model, sequences: pa.Array) -> np.ndarray:
        ids, mask = pad_sequences(sequences, vocabulary)
        output = np.asarray(model(ids, mask.astype(np.int64)))
        return (
            output.mean(1, np.float64, where=mask[:, :, None])
            if output.ndim == 3
            else output
        )

    @arrow_udf("array<double>")
    def predict_udf(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for sequences in arrow_batches:
            model = model or load_model()
            order = pc.sort_indices(pc.binary_length(sequences)).to_numpy()
            batches = np.split(order, range(batch_size, len(order), batch_size))
            outputs = np.concatenate(
                [predict_batch(model, sequences.take(batch)) for batch in batches]
            )
            yield ragged.to_tensor_column(outputs[np.argsort(order)].astype(np.float64))

    return inputs.withColumn(output_column, predict_udf("ids")).drop("ids")


def pad_sequences(
    sequences: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed sequences to a right-padded id matrix and a mask of non-padding positions."""
    values, offsets = ragged.read_packed(sequences, vocabulary.id_type)
    lengths = np.diff(offsets)
    mask = np.arange(lengths.max()) < lengths[:, None]
    ids = np.full(mask.shape, vocabulary.pad_id, np.int64)
    ids[mask] = values
    return ids, mask
