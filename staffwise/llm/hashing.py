"""Hashes of many spans of a byte array at once, and a compact form for sorted hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard

BASE = 0x9E3779B97F4A7C15
CODES = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, dtype=np.uint64)
# Bytes whose running sums are held at once.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values spread evenly over 64 bits, distinct ones staying distinct."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of raw[start:end] for every span; starts and ends both ascend.

    A span's hash is a difference of running sums of random byte codes times powers of
    an odd base, so its cost doesn't depend on its length.
    """
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        part = raw[low : int(ends[b - 1])]
        up, down = _powers(max(PIECE, 1 << len(part).bit_length()) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CODES[part] * up[: len(part)], out=sums[1:])
        first = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[first]) * down[first]
        a = b
    return mixed(out)


def pack(values: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit values as compressed gaps, like bytes of all gaps together."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return zstandard.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    """Signed 64-bit values in any order, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()
