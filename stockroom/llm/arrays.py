"""Number arrays as compact binary values of a DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_codec = pa.Codec("zstd", 1)


def packed(values: np.ndarray) -> bytes:
    """The array's bytes, compressed; bytes of equal rank lie together."""
    if not len(values):
        return bytes(8)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    data = np.ascontiguousarray(planes).tobytes()
    return len(data).to_bytes(8, "little") + _codec.compress(data, asbytes=True)


def unpacked(data: bytes, dtype) -> np.ndarray:
    """The array that ``packed`` was given."""
    size, dtype = int.from_bytes(data[:8], "little"), np.dtype(dtype)
    if not size:
        return np.zeros(0, dtype)
    planes = np.frombuffer(_codec.decompress(data[8:], size), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).view(dtype).ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit numbers, of which only the steps are kept."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    """The numbers that ``packed_sorted`` was given."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)
