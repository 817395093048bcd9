"""Vectorised word hashing for Arrow string columns.

Words are runs of bytes other than the ASCII white space characters (space and
0x09 to 0x0D). Everything works on slices of half a megabyte, so memory follows the
slice and not the batch; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False


class Roller:
    """Polynomial hashes modulo 2**64 of any stretch of a sequence.

    With prefix sums of ``value * base**i`` the hash of ``[start, end)`` is one
    subtraction and one multiplication by the inverse power of ``start``.
    """

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.inverse = np.uint64(pow(base, -1, 1 << 64))
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = max(n, 2 * len(self._up), 4096)
            self._up = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, self.base))))
            self._down = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, self.inverse))))
        return self._up, self._down

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTES = Roller(0x9E3779B97F4A7C15)
_ITEMS = Roller(0xD6E8FEB86659FD93)
_ITEMS_AGAIN = Roller(0xA0761D6478BD642F)
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, width: int, again: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``width`` words inside one text."""
        n = len(self.hashes)
        if n < width:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        starts = np.flatnonzero(left >= width)
        return starts, self.spans(starts, starts + width, again)

    def spans(self, starts: np.ndarray, ends: np.ndarray, again: bool = False) -> np.ndarray:
        """Hashes of word runs; ``again`` gives a second, independent hash."""
        return (_ITEMS_AGAIN if again else _ITEMS).hashes(self.hashes, starts, ends)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1


def words_of(texts: pa.Array) -> Words:
    """Hashes of all words of a string array; null and empty texts have none."""
    parts = [_words_of_slice(part.column(0)) for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")]
    if len(parts) == 1:
        return parts[0]
    before = np.cumsum([0, *(len(part.hashes) for part in parts)])
    return Words(
        np.concatenate([np.empty(0, dtype=np.uint64), *(part.hashes for part in parts)]),
        np.concatenate([np.zeros(1, dtype=np.int64), *(part.first[1:] + n for part, n in zip(parts, before))]),
    )


def _words_of_slice(texts: pa.Array) -> Words:
    texts = texts.cast(pa.large_string())
    _, ends_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(ends_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    size = int(bounds[-1] - bounds[0])
    if not size:
        return Words(np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(data_buffer, dtype=np.uint8, count=size, offset=int(bounds[0]))
    cuts = bounds - bounds[0]
    inside = _WORD_BYTE[data]
    edges = np.zeros(size + 1, dtype=bool)
    edges[cuts] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    hashes = _BYTES.hashes(_BYTE_VALUES[data], starts, ends)
    return Words(hashes, np.searchsorted(starts, cuts).astype(np.int64))


def slices(batch: pa.RecordBatch, column: str, field: str | None = None, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where its texts add up to ``size`` bytes; at least one row each.

    The texts are a column, or a field of a struct column.
    """
    texts = batch.column(column).field(field) if field else batch.column(column)
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if i > start and total + n > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)
