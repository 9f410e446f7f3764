"""Words and word shingles of Arrow text columns, hashed without Python objects per word.

A text is treated as its UTF-8 bytes with A-Z lower-cased; words are runs of
bytes other than space and 0x09-0x0D. Every word becomes a 64-bit hash, so a
batch of documents turns into a few numpy arrays. Two different words share a
hash with a probability of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; numpy needs about 60 bytes of memory for each.
SLICE_BYTES = 1 << 20
# Rows handled at once take this many bits; a shingle's hash keeps the other 52.
ROW_BITS = 12

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def salts(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE_CODES = salts(256)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)


@dataclass
class Words:
    """The words of consecutive rows: ``doc`` is the row of each word within the slice."""

    first_row: int
    n_docs: int
    data: np.ndarray  # lower-cased bytes of all the rows
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def row_slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``max_bytes``; a longer text stands alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        to = min(max(to, at + 1), n, at + (1 << ROW_BITS))
        yield at, to
        at = to


def words_of(column: pa.Array) -> Iterator[Words]:
    """The hashed words of a text column, slice by slice."""
    offsets, data = text_buffers(column)
    for at, to in row_slices(offsets):
        bounds = offsets[at : to + 1] - offsets[at]
        text = LOWER[data[offsets[at] : offsets[to]]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = ~SPACE[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        powers, inverses = _POWERS, _INVERSES
        if len(text) > SLICE_BYTES:
            powers, inverses = _powers(_BASE, len(text) + 1), _powers(_BASE_INVERSE, len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[text] * powers[: len(text)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * inverses[start])
        doc = np.searchsorted(bounds, start, side="right") - 1
        yield Words(at, to - at, text, start, end, doc, hashes)


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles as sorted (row in slice, hash) arrays.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    coefficients = salts(width, seed=2)
    n = len(words.hash)
    counts = words.counts()
    hashed = np.zeros(max(n - width + 1, 0), np.uint64)
    for k in range(width):
        hashed += words.hash[k : k + len(hashed)] * coefficients[k]
    whole = words.doc[: len(hashed)] == words.doc[width - 1 :] if len(hashed) else np.zeros(0, bool)
    doc, hashed = words.doc[: len(hashed)][whole], mix(hashed[whole])
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        rest = np.full(len(short), width, np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            rest[has] += words.hash[firsts[short[has]] + k] * coefficients[k]
        doc, hashed = np.concatenate([doc, short]), np.concatenate([hashed, mix(rest ^ counts[short].astype(np.uint64))])
    row_at = np.uint64(64 - ROW_BITS)
    keys = np.sort((doc.astype(np.uint64) << row_at) | (hashed >> np.uint64(ROW_BITS)))
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    return (keys >> row_at).astype(np.int64), keys << np.uint64(ROW_BITS)
