"""Transpose integers into byte or bit planes, which compress far better than the raw values."""

from __future__ import annotations

import numpy as np

BIT, BYTE = 1, 8


def to_planes(values: np.ndarray, plane_bits: int = BYTE) -> np.ndarray:
    """Split little-endian values into one row per byte or bit plane, least significant first."""
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    )
    if plane_bits == BIT:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def from_planes(
    buffer: bytes, count: int, dtype: np.dtype, plane_bits: int = BYTE
) -> np.ndarray:
    """Reconstruct ``count`` values from the concatenated planes in ``buffer``."""
    planes = np.frombuffer(buffer, np.uint8).reshape(
        dtype.itemsize * 8 // plane_bits, -1
    )
    if plane_bits == BIT:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.stack(planes, axis=1).view(dtype).reshape(count)
