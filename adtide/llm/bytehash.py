"""Rolling hashes over UTF-8 bytes, computed with numpy for many positions at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest input seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def cover(cls, n: int) -> None:
        if len(cls.up) <= n:
            size = max(n + 1, 1 << 16)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


class Rolling:
    """Hashes of any stretches of one byte array; equal stretches have equal hashes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        _Powers.cover(n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * _Powers.down[:n], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * _Powers.up[start])

    def every(self, length: int, count: int) -> np.ndarray:
        """Hashes of the stretches of one length that start at 0, 1, ... count - 1."""
        return mixed((self._sums[length : length + count] - self._sums[:count]) * _Powers.up[:count])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets between its values; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """The array in order, in slices of about so many bytes; one long text is a slice of its own."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(len(texts), max(end, start + 1))
        yield texts.slice(start, end - start)
        start = end
