"""Minimal ONNX model serialization, since ONNX Runtime has no API for building models.

Protobuf field numbers follow the published ``onnx.proto``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

_IR_VERSION, _OPSET_VERSION = 8, 13
_FLOAT_TENSOR = 1
_INT_ATTRIBUTE, _INTS_ATTRIBUTE = 2, 7

Shape = Sequence[int | str]


def encode_node(
    op_type: str, inputs: Sequence[str], output: str, **attributes: int | list[int]
) -> bytes:
    """Serialize one graph operation as a ``NodeProto``."""
    encoded_attributes = [
        (
            _encode_message({1: name, 8: value, 20: _INTS_ATTRIBUTE})
            if isinstance(value, list)
            else _encode_message({1: name, 3: value, 20: _INT_ATTRIBUTE})
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        {1: list(inputs), 2: output, 4: op_type, 5: encoded_attributes}
    )


def encode_model(
    nodes: Sequence[bytes],
    constants: Mapping[str, np.ndarray],
    inputs: Mapping[str, Shape],
    outputs: Mapping[str, Shape],
) -> bytes:
    """Serialize a model with float32 tensors. A string in a shape denotes a dynamic dimension."""
    initializers = [
        _encode_message(
            {
                1: [*array.shape],
                2: _FLOAT_TENSOR,
                8: name,
                9: array.astype("<f4").tobytes(),
            }
        )
        for name, array in constants.items()
    ]
    graph = {
        1: list(nodes),
        2: "network",
        5: initializers,
        11: _encode_value_infos(inputs),
        12: _encode_value_infos(outputs),
    }
    return _encode_message(
        {
            1: _IR_VERSION,
            7: _encode_message(graph),
            8: _encode_message({2: _OPSET_VERSION}),
        }
    )


def _encode_value_infos(shapes: Mapping[str, Shape]) -> list[bytes]:
    value_infos = []
    for name, shape in shapes.items():
        dims = [
            _encode_message({2 if isinstance(dim, str) else 1: dim}) for dim in shape
        ]
        tensor_type = _encode_message({1: _FLOAT_TENSOR, 2: _encode_message({1: dims})})
        value_infos.append(
            _encode_message({1: name, 2: _encode_message({1: tensor_type})})
        )
    return value_infos


def _encode_message(fields: Mapping[int, int | str | bytes | list]) -> bytes:
    parts = []
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(field_number << 3), _encode_varint(value)]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(field_number << 3 | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
