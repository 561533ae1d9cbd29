"""Columns of numbers as one compressed value, for tables that hold a task's results in few rows."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Compress columns of any lengths; bytes of the same weight are put side by side, which suits small numbers."""
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns]
    sizes = np.array([len(c) for c in columns], "u8").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(sizes + b"".join(planes))


def unpack(data: bytes, *types: str) -> list[np.ndarray]:
    """The columns, given their types."""
    data = zstandard.ZstdDecompressor().decompress(data)
    at, out = 8 * len(types), []
    for size, dtype in zip(np.frombuffer(data, "u8", len(types)).tolist(), map(np.dtype, types), strict=True):
        planes = np.frombuffer(data, np.uint8, size * dtype.itemsize, at).reshape(dtype.itemsize, size)
        out.append(np.ascontiguousarray(planes.T).view(dtype).reshape(size))
        at += size * dtype.itemsize
    return out
