"""Whole texts inside Spark tasks: bounded pieces of Arrow batches and 64-bit word hashes.

Hashing works on the UTF-8 bytes of many texts at once.  A running sum of
``value(byte) * BASE**position`` (modulo 2**64) gives the hash of every word,
or of any part of it, as a difference of two sums, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once in a task; a single longer text is handled alone.
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5


def byte_class(pattern_bytes: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


#: Anything but ASCII white space.
NOT_SPACE = ~byte_class([0x20, *range(0x09, 0x0E)])
#: Letters: ASCII letters and every byte of a non-ASCII character.
LETTERS = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]  # A-Z count as a-z
    return values


_VALUES = _byte_values()
def _powers(base: int, size: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64."""
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of several texts: ``of(i)`` is the slice of text ``i`` in ``hashes``."""

    def __init__(self, texts: list[bytes | None], word_bytes: np.ndarray = NOT_SPACE):
        data = b" ".join([t or b"" for t in texts] + [b""])
        raw = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = word_bytes[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self._inverse = _powers(pow(_BASE, -1, 2**64), len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw] * _powers(_BASE, len(raw) + 1)[:-1], out=self._sums[1:])
        lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.bounds = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(lengths)]))

    @property
    def hashes(self) -> np.ndarray:
        """One hash per word, equal for words that differ only in the case of A-Z."""
        return self.part(self.starts, self.ends)

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``starts`` to ``ends``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of(self, i: int) -> slice:
        return slice(self.bounds[i], self.bounds[i + 1])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and each text's bounds in them.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(size, len(hashes))):
        rolled[: len(hashes) - k] = mix(rolled[: len(hashes) - k] * np.uint64(31) + hashes[k:] + np.uint64(k + 1))
    keep = np.ones(len(hashes), dtype=bool)
    for k in range(1, size):  # the last words of a text start no full shingle
        keep[bounds[1:][counts >= size] - k] = False
    for i in np.flatnonzero((counts < size) & (counts > 0)):
        short = np.zeros(1, dtype=np.uint64)
        for k, h in enumerate(hashes[bounds[i] : bounds[i + 1]]):
            short = mix(short * np.uint64(31) + h + np.uint64(k + 1))
        keep[bounds[i] : bounds[i + 1]] = False
        keep[bounds[i]] = True
        rolled[bounds[i]] = mix(short + np.uint64(counts[i]))[0]
    return rolled[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``size`` bytes, or a single longer text."""
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + size
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary() if batch.column(column).type == pa.string() else pa.large_binary()).to_pylist()
