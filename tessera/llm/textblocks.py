"""Vectorised word work on Arrow string columns, for use inside Spark tasks.

A column is handled as one UTF-8 buffer with offsets and walked in pieces of
about ``PIECE_BYTES``, always whole texts, so memory follows the piece and the
longest text, not the Arrow batch.  Words are maximal runs of bytes other than
ASCII white space (0x20, 0x09-0x0D); a null text counts as empty.  Hashes are
64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Kinds of bytes; a word is a run of one kind other than 0.
NOT_BLANK = np.ones(256, np.uint8)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = 0
#: The same with marks (ASCII other than letters and digits) as words of their own.
LETTERS_AND_MARKS = NOT_BLANK.copy()
for _byte in range(0x21, 0x7F):
    if not chr(_byte).isalnum():
        LETTERS_AND_MARKS[_byte] = 2

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_POWERS[0]) < n:
        size = max(n, PIECE_BYTES * 2)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


@dataclass
class Texts:
    """Whole texts side by side: ``data`` bytes, text ``i`` at ``offsets[i]:offsets[i+1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a :class:`Texts`: byte ranges, hashes, and ``bounds`` of each text's words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, in pieces of whole texts of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """A hash of each byte range; equal bytes give equal hashes wherever they stand."""
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    coded = (_FOLDED_CODE if fold_case else _BYTE_CODE)[data]
    coded *= power[:-1]
    np.cumsum(coded, out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def words(texts: Texts, fold_case: bool = False, kinds: np.ndarray = NOT_BLANK) -> Words:
    """All words of the piece; ``fold_case`` treats A-Z as a-z."""
    n = len(texts.data)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = kinds[texts.data]
    edge = kind[1:] != kind[:-1]
    edge[texts.offsets] = True
    start, end = np.flatnonzero(edge & (kind[1:] > 0)), np.flatnonzero(edge & (kind[:-1] > 0))
    return Words(start, end, run_hashes(texts.data, start, end, fold_case), np.searchsorted(start, texts.offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the bounds of each text's runs.

    A text of fewer words gives its whole sequence as one run, a text without
    words none.
    """
    code = found.hash
    total = len(code)
    joined = np.zeros(total, np.uint64)
    for k in range(min(width, total)):
        joined[: total - k] += mix(code[k:] + np.uint64(k + 1))
    counts = np.diff(found.bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], runs)
    out = mix(joined[at])
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = found.bounds[i], found.bounds[i + 1]
        with np.errstate(over="ignore"):
            own = sum((mix(code[a + k: a + k + 1] + np.uint64(k + 1)) for k in range(b - a)), np.zeros(1, np.uint64))
        out[bounds[i]] = mix(own + np.uint64(width * 31 + (b - a)))[0]
    return out, bounds
