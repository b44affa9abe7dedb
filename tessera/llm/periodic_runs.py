"""Stretches of a text that repeat one phrase over and over, and the text without the repeats.

A run is a longest stretch of words in which words ``period`` apart are equal,
for its smallest such period, at least four periods and six words long.

Runs are found block by block.  At the scale of ``L`` words (2, 4, 8, ...) a run
of a period from about 2L/3 to 4L/3 holds a whole aligned block of L words and
the same words again one period later.  A block is therefore compared with the
window behind it: the sum of squared differences at every distance comes from
one convolution, done exactly in integers modulo a prime.  Distances where it is
zero are extended word by word.  Two kinds of blocks need no convolution: those
with a word that doesn't return soon enough, and those deep inside a run that a
smaller scale has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.textblocks import Texts, pieces, words

LEAST_WORDS, LEAST_PERIODS = 6, 4
#: 15 * 2^27 + 1: products of two residues fit 64 bits, and it has roots of unity for every power of two up to 2^27.
PRIME, GENERATOR = 2013265921, 31
#: Values held by one convolution step.
STEP = 1 << 18

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _powers(root: int, n: int) -> np.ndarray:
    """root^0 to root^(n-1) modulo the prime, for n a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; their length is a power of two."""
    count, n = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    prime = np.uint64(PRIME)
    # Stockham's form: the result comes out in order, with whole-array steps only.
    x, half, stride = rows.astype(np.uint64).reshape(count, n, 1), n // 2, 1
    while half:
        twiddle = _powers(pow(root, stride, PRIME), half)[None, :, None]
        low, high = x[:, :half], x[:, half:]
        x = np.stack([(low + high) % prime, (low + prime - high) % prime * twiddle % prime], axis=2).reshape(count, half, 2 * stride)
        half, stride = half // 2, stride * 2
    x = x.reshape(count, n)
    return x * np.uint64(pow(n, -1, PRIME)) % prime if inverse else x


def matches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block's words stand in its window: true at an offset if no word differs (modulo the prime)."""
    size, width = blocks.shape[1], windows.shape[1]
    n = 1 << (width - 1).bit_length()
    prime = np.uint64(PRIME)
    blocks, windows = blocks.astype(np.uint64), windows.astype(np.uint64)
    padded = np.zeros((2, len(blocks), n), np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, :width] = windows
    both = transform(padded.reshape(-1, n)).reshape(padded.shape)
    product = transform(both[0] * both[1] % prime, inverse=True)[:, size - 1: width]
    squares = np.zeros((len(blocks), width + 1), np.uint64)
    np.cumsum(windows * windows % prime, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % prime).sum(axis=1) % prime
    return (own[:, None] + squares[:, size:] - squares[:, :-size]) % prime == product * np.uint64(2) % prime


def _extend(code: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch of ``code[low:high]`` around ``at`` in which words ``period`` apart are equal."""
    reach, start, end = 64, at, at
    while True:
        a, b = max(low, at - reach), min(high - period, at + reach)
        same = code[a:b] == code[a + period:b + period]
        left, right = np.flatnonzero(~same[:at - a]), np.flatnonzero(~same[at - a:])
        start, end = a + left[-1] + 1 if len(left) else a, at + right[0] if len(right) else b
        if (len(left) or a == low) and (len(right) or b == high - period):
            return int(start), int(end + period)
        reach *= 4


def find_runs(code: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of all runs; ``code`` numbers equal words alike, texts begin at ``bounds``."""
    total = len(code)
    if total < LEAST_WORDS:
        return []
    _, code = np.unique(code, return_inverse=True)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Distance to the next same word of the text; words are ordered by value, then place.
    order = np.argsort(code, kind="stable")
    returns = np.full(total, total, np.int64)
    again = (code[order[1:]] == code[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    returns[order[:-1][again]] = (order[1:] - order[:-1])[again]
    covered = np.zeros(total, np.int64)
    found: dict[tuple[int, int], int] = {}
    longest, size = int(np.diff(bounds).max()), 2
    while True:
        # A run of these periods holds a whole aligned block and its copy, wherever the run starts.
        least, most = (2 * size + 1) // 3, (4 * size + 1) // 3 - 1
        if max(LEAST_WORDS, LEAST_PERIODS * least) > longest:
            break
        at = np.arange(0, total - size + 1, size)
        soon = np.concatenate([[0], np.cumsum(returns <= most)])
        at = at[soon[at + size] - soon[at] == size]
        # Copies inside a run of a shorter phrase only show that phrase again.
        at = at[covered[at] < np.minimum(at + size + most, bounds[text[at] + 1])]
        span = size + most - least
        done: dict[int, int] = {}
        own: dict[tuple[int, int], int] = {}
        for first in np.split(at, range(max(1, STEP // span), len(at), max(1, STEP // span))) if len(at) else ():
            windows = np.minimum(first[:, None] + least + np.arange(span), total - 1)
            row, offset = np.nonzero(matches(code[first[:, None] + np.arange(size)], code[windows]))
            ends = bounds[text[first[row]] + 1]
            for place, period, high in zip(first[row].tolist(), (offset + least).tolist(), ends.tolist()):
                if place + size + period > high or place + size + period <= max(done.get(period, 0), covered[place]):
                    continue
                start, end = _extend(code, place, period, int(bounds[text[place]]), high)
                done[period] = end
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    own[start, end] = min(period, own.get((start, end), period))
        # A stretch found at a smaller scale repeats a shorter phrase: keep that.
        found = own | found
        for start, end in own:
            covered[start:end] = np.maximum(covered[start:end], end)
        size *= 2
    return sorted((start, end, period) for (start, end), period in found.items())


def _collapse(texts: Texts) -> Iterator[tuple[list[dict], bytes]]:
    """Runs of each text and its words without the repeats."""
    found = words(texts)
    kept = np.ones(len(found.hash), bool)
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    for start, end, period in find_runs(found.hash, found.bounds):
        kept[start + period:end] = False
        i = int(np.searchsorted(found.bounds, start, "right")) - 1
        runs[i].append({"start": start - int(found.bounds[i]), "length": end - start, "period": period})
    data = texts.data.tobytes()
    for i, own in enumerate(runs):
        parts = data[texts.offsets[i]:texts.offsets[i + 1]].split()
        keep = kept[found.bounds[i]:found.bounds[i + 1]]
        yield sorted(own, key=lambda r: (r["start"], r["period"])), b" ".join(parts if keep.all() else [w for w, k in zip(parts, keep) if k])


def collapse(text: Column | str) -> Column:
    """``struct<runs, collapsed>`` of a text column.

    ``runs`` lists start (word number from 0), length and period, by start and
    period.  ``collapsed`` is the text's words, one blank apart, without those
    that lie in a run after its first period.  Words are parted by ASCII white
    space; null, empty and blank texts have no run and collapse to ''.
    """
    result = pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])

    @F.arrow_udf(f"struct<runs:{RUN_TYPE},collapsed:string>")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in (list(_collapse(piece)) for piece in pieces(batch)):
                runs = pa.array([r for r, _ in rows], result.field("runs").type)
                yield pa.StructArray.from_arrays([runs, pa.array([t for _, t in rows], pa.binary()).cast(pa.string())], fields=list(result))

    return collapsed(text)


def report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one repeated most often, and digests of all runs and of the collapsed text.

    Most often means greatest length by period; on ties the first, then the
    shortest period.  Documents without runs have nulls there.
    """
    rows = docs.select("doc_id", collapse("text").alias("c")).select("doc_id", "c.runs", "c.collapsed")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("times"), r["start"].alias("start"),
                                                    r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    top = rows.withColumns({"top": F.array_min(ranked), "listed": F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")})
    return top.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
                      F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                      F.sha2("listed", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
