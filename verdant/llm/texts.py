"""Whole texts of an Arrow batch as numpy arrays: their bytes, words and word hashes.

A word is a run of bytes other than the space and the characters 9 to 13. Work goes in slices of a few
megabytes, so memory stays bounded however many rows a batch holds; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACES = [0x20, *range(0x09, 0x0E)]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[_SPACES] = False
IN_TERM = np.zeros(256, dtype=bool)  # ASCII letters and digits, and all bytes of other characters
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of words from the words' own hashes, the same wherever the run stands."""
    up, down = _powers(len(hashes) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)) * up[:-1])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` of a batch: their bytes and where each row's text begins and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, lower: bool = False, within: np.ndarray = _IN_WORD) -> Words:
        """The words, or the runs of the bytes that ``within`` marks; ``lower`` changes A-Z only."""
        data = _LOWER[self.data] if lower else self.data
        inside = within[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        at = self.offsets[:-1][filled]
        opens[at] = inside[at]
        at = self.offsets[1:][filled] - 1
        closes[at] = inside[at]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of a slice by start and end byte; row ``i`` has the words ``rows[i]`` to ``rows[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the given byte ranges."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self._sums[ends] - self._sums[starts]) * _powers(len(self.data) + 1)[1][starts])

    @cached_property
    def _sums(self) -> np.ndarray:
        """Sums of the bytes' codes, each times a rising power, before every byte."""
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(len(self.data) + 1)[0][:-1], out=sums[1:])
        return sums


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; a null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, positions, data = column.buffers()
    offsets = np.frombuffer(positions, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lower_terms(column: pa.Array) -> pa.Array:
    """The column in lower case, for every script."""
    return pc.utf8_lower(column)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``width`` words.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    hashes = words.hashes()
    runs = hashes * np.uint64(3)
    for k in range(1, min(width, len(hashes))):
        runs[: len(hashes) - k] = mix(runs[: len(hashes) - k]) + hashes[k:] * np.uint64(2 * k + 3)
    runs = mix(runs)
    out = []
    for a, b in zip(words.rows[:-1], words.rows[1:]):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole]))[0] ^ h
            out.append(mix(np.array([whole])))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
