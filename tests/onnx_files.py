"""Serialize a small ONNX classifier directly, so that only ONNX Runtime is required.

The numeric tags in each message are field numbers from the ONNX protobuf schema.
"""

from pathlib import Path

import numpy as np

ELEMENT_TYPES = {"int64": 7, "float64": 11}
# (operator, inputs, output): masked mean pooling of the embeddings, then a linear classifier.
NODES = [
    ("Gather", ["embeddings", "input_ids"], "states"),
    ("Gather", ["zero_and_one", "attention_mask"], "counted"),
    ("ReduceSum", ["counted", "second_axis"], "n_ids"),
    ("Div", ["counted", "n_ids"], "shares"),
    ("Unsqueeze", ["shares", "second_axis"], "share_rows"),
    ("MatMul", ["share_rows", "states"], "pooled_rows"),
    ("Squeeze", ["pooled_rows", "second_axis"], "pooled"),
    ("Gemm", ["pooled", "weight", "bias"], "logits"),
]


def write_classifier(
    path: Path, embeddings: np.ndarray, weight: list, bias: list
) -> None:
    initializers = {
        "embeddings": embeddings,
        "weight": np.array(weight).T,
        "bias": np.array(bias),
        "zero_and_one": np.array([0.0, 1.0]),
        "second_axis": np.array([1]),
    }
    graph = _encode_message(
        *((1, _encode_node(*node)) for node in NODES),
        (2, "classifier"),
        *((5, _encode_tensor(name, values)) for name, values in initializers.items()),
        (11, _encode_value_info("input_ids", "int64")),
        (11, _encode_value_info("attention_mask", "int64")),
        (12, _encode_value_info("logits", "float64")),
    )
    path.write_bytes(_encode_message((1, 8), (7, graph), (8, _encode_message((2, 17)))))


def _encode_node(operator: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, operator))


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    dims = ((1, size) for size in values.shape)
    return _encode_message(
        *dims, (2, ELEMENT_TYPES[values.dtype.name]), (8, name), (9, values.tobytes())
    )


def _encode_value_info(name: str, element_type: str) -> bytes:
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, ELEMENT_TYPES[element_type]))))),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
