"""Serialise minimal ONNX models manually, since the ``onnx`` package is not a dependency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

FLOAT, INT64 = 1, 7


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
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


def make_node(
    output: str, op_type: str, *inputs: str, **attributes: int | str
) -> bytes:
    """Serialise an ONNX node for a single operator call."""
    encoded_attrs = [
        _encode_message(
            (1, name),
            *(
                [(3, value), (20, 2)]
                if isinstance(value, int)
                else [(4, value), (20, 3)]
            ),
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        *[(1, name) for name in inputs],
        (2, output),
        (4, op_type),
        *[(5, attr) for attr in encoded_attrs],
    )


def model(
    inputs: Mapping[str, int],
    constants: Mapping[str, np.ndarray],
    nodes: Sequence[bytes],
    output: str,
) -> bytes:
    """Serialise an ONNX model with typed inputs, float constants and one float output."""

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    def encode_tensor(name: str, values: np.ndarray) -> bytes:
        return _encode_message(
            *[(1, dim) for dim in values.shape],
            (2, FLOAT),
            (8, name),
            (9, values.astype("<f4").tobytes()),
        )

    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "graph"),
        *[(5, encode_tensor(*constant)) for constant in constants.items()],
        *[(11, encode_value_info(*input_spec)) for input_spec in inputs.items()],
        (12, encode_value_info(output, FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
