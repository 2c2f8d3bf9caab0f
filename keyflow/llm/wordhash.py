"""Words of Arrow text columns as 64-bit hashes, computed on whole byte buffers.

Tokenising with NumPy over the UTF-8 buffer of a batch costs a few nanoseconds per
byte, where splitting every text in Python costs tens.  Bytes of 0x80 and above only
occur inside non-ASCII characters, so a class of ASCII delimiters never cuts one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 2 << 20

# Space and the control characters from tab to carriage return separate words.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])

# ASCII other than digits and lower-case letters separates words, once A-Z is folded.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of rows ``first`` .. ``first + len(ends) - 1`` of a column.

    Row r's words are ``hashes[ends[r - 1]:ends[r]]`` (from 0 for the first row);
    ``starts`` and ``stops`` are the words' byte positions within their text.
    """

    first: int
    ends: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def rows(self) -> Iterator[tuple[int, int, int]]:
        """(row, first word, end word) of every row."""
        begin = 0
        for i, end in enumerate(self.ends.tolist()):
            yield self.first + i, begin, end
            begin = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[:1] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _byte_values(delimiters: bytes, fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte, 0 for delimiters; A-Z like a-z when folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[list(set(delimiters) - (set(range(65, 91)) if fold_case else set()))] = 0
    return values


def hashed_words(texts: pa.Array, delimiters: bytes = WHITESPACE,
                 fold_case: bool = True) -> Iterator[Words]:
    """Every word of every text, slice by slice; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    values = _byte_values(delimiters, fold_case)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[first:last + 1] - offsets[first]
        v = values[data[offsets[first]:offsets[last]]]
        inside = v != 0
        before = np.zeros(len(v), bool)
        before[1:] = inside[:-1]
        before[bounds[:-1][bounds[:-1] < len(v)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(v), bool)
        after[:-1] = inside[1:]
        inner = bounds[1:-1]
        after[inner[inner > 0] - 1] = False
        stops = np.flatnonzero(inside & ~after) + 1
        if len(starts):
            up, down = powers(len(v))
            hashes = mix(np.add.reduceat(v * up, starts) * down[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        ends = np.searchsorted(starts, bounds[1:])
        base = np.repeat(bounds[:-1], np.diff(ends, prepend=0))
        yield Words(first, ends, hashes, starts - base, stops - base)
        first = last


def span_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each of ``begins`` up to, not including, the same one of ``ends``."""
    up, down = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])
