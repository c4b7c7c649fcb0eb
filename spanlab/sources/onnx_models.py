"""Load externally trained transformer models from ONNX files.

A model takes ``input_ids`` and, if it declares them, ``attention_mask`` and ``token_type_ids``. Only
its first output is used. Weights must be embedded in the file, and executors need ``onnxruntime``.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from spanlab.operators.inference import Model
from spanlab.sources import filesystem


def make_onnx_loader(spark: SparkSession, path: str) -> Callable[[], Model]:
    """Return a model loader for :func:`~spanlab.operators.inference.apply_model`.

    Tasks read the file directly from storage, so it is never broadcast.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"there is no model {path}")
    uri = filesystem.qualified_uri(spark, path)
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load_model() -> Model:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = n_threads
        store, model_path = filesystem.open_store(uri)
        with store.open_input_stream(model_path) as file:
            providers = onnxruntime.get_available_providers()
            session = onnxruntime.InferenceSession(file.read(), options, providers)
        input_names = [model_input.name for model_input in session.get_inputs()]
        output_name = session.get_outputs()[0].name

        def run_inference(
            input_ids: np.ndarray, attention_mask: np.ndarray
        ) -> np.ndarray:
            # Prepared batches have no segment ids, so a model trained on them has only seen zeros.
            feeds = {
                "input_ids": input_ids,
                "attention_mask": attention_mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            return session.run(
                [output_name], {name: feeds[name] for name in input_names}
            )[0]

        return run_inference

    return load_model
