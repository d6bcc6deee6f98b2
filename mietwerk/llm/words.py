"""Word and window hashes of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Hashes are
64 bits wide, so equal hashes are taken as equal words or windows: among a
billion different windows the chance of any false match is about 3 %, and of
one between two given documents far below 1e-12.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93 | 1)
_SLICE_BYTES = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, giving Arrow's free memory back after each task: Spark keeps idle workers, which would hold on to it."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
    return tidied


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand; those for a very long text are not kept."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(1 << n.bit_length(), self.base, np.uint64)
            steps[0] = 1
            up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            down = np.cumprod(steps, dtype=np.uint64)
            if n > 4 * _SLICE_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_bytes, _words = _Powers(_BASE), _Powers(_WORD_BASE)


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions, ``sums`` the running sums that hashes are taken from.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word, or of the whole word if shorter."""
        stop = np.minimum(self.start + size, self.end)
        return mix((self.sums[stop] - self.sums[self.start]) * _bytes.get(len(self.sums))[1][self.start] + np.uint64(size << 32))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, at


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of texts of about ``most`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    raw, at = _buffers(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, raw[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def split_words(data: np.ndarray, at: np.ndarray, lower: bool, more: np.ndarray | None = None, space: np.ndarray = _IS_SPACE) -> Words:
    """Words and word hashes of texts laid end to end in ``data`` with offsets ``at``.

    A word also ends at the positions ``more``.  ``space`` marks the bytes that are in no word.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64), none, none, np.zeros(1, np.uint64))
    inside = ~space[data]
    cut = np.zeros(n + 1, bool)
    cut[at] = True
    if more is not None:
        cut[more] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    up, down = _bytes.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, at), start, end, total)


def runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``start``, one run after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes; callers leave out windows that cross texts."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.uint64)
    up, down = _words.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=total[1:])
    return mix((total[length:] - total[:n - length + 1]) * down[:n - length + 1] + np.uint64(length))
