"""Compress 64-bit integer arrays to bytes, for tables and shuffles with thousands of values per row."""

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers at the narrowest width that fits them all, byte-shuffled so that small values compress well."""
    unsigned = (
        numbers
        if numbers.dtype.kind == "u"
        else numbers.astype(np.int64, copy=False).view(np.uint64)
    )
    width = np.min_scalar_type(unsigned.max(initial=0)).itemsize
    byte_planes = unsigned.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode an array encoded by ``pack``."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return byte_planes.T.ravel().view(f"<u{width}").astype(dtype, copy=False)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Delta-encode an ascending array, then compress it with ``pack``."""
    return pack(np.diff(numbers, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode an array encoded by ``pack_sorted``."""
    return unpack(packed).cumsum()
