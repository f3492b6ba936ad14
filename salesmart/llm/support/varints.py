"""Varint (LEB128) encoding for lists of mostly small integers, to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from salesmart.llm.support.ragged import lengths_to_offsets, segment_sums

_CONTINUATION_BIT = 0x80


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of non-negative 32-bit integers as one binary value."""
    shifts = np.arange(
        0, max(int(values.max(initial=0)).bit_length(), 1), 7, dtype=values.dtype
    )
    shifted = values[:, None] >> shifts
    is_needed = (shifted > 0) | (shifts == 0)
    data = (
        shifted | (shifted >= _CONTINUATION_BIT) * np.uint8(_CONTINUATION_BIT)
    ).astype(np.uint8)[is_needed]
    byte_offsets = lengths_to_offsets(is_needed.sum(axis=1))[offsets].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into the original values and offsets."""
    blobs = encoded.to_pylist()
    data = np.frombuffer(b"".join(blobs), np.uint8)
    is_last_byte = data < _CONTINUATION_BIT
    starts = np.flatnonzero(np.roll(is_last_byte, 1))
    byte_positions = np.arange(len(data)) - np.repeat(
        starts, np.diff(starts, append=len(data))
    )
    values = np.add.reduceat((data % _CONTINUATION_BIT) << (7 * byte_positions), starts)
    return values, lengths_to_offsets(
        segment_sums(is_last_byte, lengths_to_offsets([len(blob) for blob in blobs]))
    )
