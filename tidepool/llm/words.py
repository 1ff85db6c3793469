"""Words of whole texts as 64-bit hashes, many texts at a time.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidepool.llm.texts import text_slices

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes words from running sums: value times base to the power of its place."""

    def __init__(self):
        self._powers(0)

    def _powers(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            factors = np.full(size + 1, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)
        self.power, self.inverse = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def hashes(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of a byte array: their hashes and where they start."""
        parts, at = [], 0
        while at < len(text):
            end = min(at + _PIECE, len(text))
            while end < len(text) and not _SEPARATOR[text[end]]:
                gap = np.flatnonzero(_SEPARATOR[text[end:end + _PIECE]])
                end = end + int(gap[0]) if len(gap) else min(end + _PIECE, len(text))
            found, starts = self._piece(text[at:end])
            parts.append((found, starts + at))
            at = end
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _piece(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(text) >= len(self.power):
            self._powers(2 * len(text))
        inside = np.zeros(len(text) + 2, np.int8)
        inside[1:-1] = ~_SEPARATOR[text]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((_LOWER[text] + np.uint64(1)) * self.power[:len(text)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts]), starts


def hashed_texts(batches: Iterator[pa.RecordBatch], chars: int = _PIECE) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids of some (id, text) rows, all their word hashes, and where each row's words end."""
    hasher = WordHasher()
    for ids, texts in text_slices(batches, chars):
        encoded = [text.encode() for text in texts]
        hashes, starts = hasher.hashes(np.frombuffer(b" ".join(encoded), np.uint8))
        ends = np.cumsum([len(text) + 1 for text in encoded])
        yield ids, hashes, np.searchsorted(starts, ends)


def shingle_sets(hashes: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``size`` words for each text.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i, factor in enumerate(factors):
        whole += hashes[i:i + len(whole)] * factor
    whole = mixed(whole)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= size:
            sets.append(np.unique(whole[start:end - size + 1]))
        elif end > start:
            few = (hashes[start:end] * factors[:end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            sets.append(mixed(np.array([few])))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets
