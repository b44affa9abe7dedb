"""Texts cut at places where tokenizers of running text cut as well.

A text is cut before every blank (U+0020) that follows a character other than
white space.  Byte-level BPE splits there, and so does any piece vocabulary in
which blanks only lead, so a unit has the same tokens wherever it stands.
Texts repeat their units, which a task therefore tokenizes once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Units remembered at once by a task, and bytes of text handled at once.
REMEMBERED, SLICE_BYTES = 350_000, 1 << 20

_BLANK_AFTER_SPACE = re.compile(r"\s ").search
_CUT = re.compile(r"(?<=\S) ").split


def cut(text: str) -> list[str]:
    """The units of a text; a blank stood before each but the first."""
    return _CUT(text) if text[:1] == " " or _BLANK_AFTER_SPACE(text) else text.split(" ")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order as lists of about ``limit`` bytes; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield pc.fill_null(texts.slice(at, to - at), "").to_pylist()
        at = to


def bounds(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of the given lengths begins, and the end of the last."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


class Runs:
    """Runs of values (one or more columns side by side), picked by number."""

    def __init__(self, counts: np.ndarray, *columns: np.ndarray):
        self.start, self.counts, self.columns = bounds(counts)[:-1], np.asarray(counts, np.int64), columns

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """The columns of the runs ``rows``, one run after the other."""
        counts = self.counts[rows]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[rows] - ends + counts, counts)
        return tuple(column[at] for column in self.columns)

    def joined(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.counts, other.counts]), *(np.concatenate(c) for c in zip(self.columns, other.columns)))


class Memory:
    """Numbers of units seen lately, and what ``learn`` found out about each."""

    def __init__(self, learn: Callable[[list], object]):
        self.learn, self.known, self.facts = learn, {}, None

    def numbers(self, units: list[Hashable]) -> np.ndarray:
        """Numbers of ``units`` in ``facts``, good until the next call."""
        if len(self.known) > REMEMBERED:
            self.known, self.facts = {}, None
        new = [u for u in set(units) if u not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            facts = self.learn(new)
            self.facts = facts if self.facts is None else self.facts.joined(facts)
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
