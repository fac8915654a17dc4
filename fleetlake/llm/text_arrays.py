"""Many texts as numpy arrays: words, word hashes and shingle hashes.

Arrow hands a string column over as one byte buffer with row offsets. The
functions here work on that buffer whole, a few array operations per slice of
texts instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: For steps that count nothing per slice: arrays take about forty times the bytes of their texts.
SMALL_SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Texts of one slice: UTF-8 bytes and the offset at which each row starts."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order: byte range of each, and words per row."""

    start: np.ndarray
    end: np.ndarray
    per_row: np.ndarray


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts a batch into runs of rows with about ``limit`` text bytes; a longer
    text is a slice of its own. A null text is empty."""
    text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    raw = text.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row), Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(texts: Texts, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separator; none spans two rows."""
    data, offsets = texts
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(start, offsets)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or its inverse, modulo 2^64."""
    if len(_powers[name]) < n:
        base = np.full(max(n, SLICE_BYTES + 1), _BASE if name == "up" else _BASE_INVERSE)
        base[0] = 1
        _powers[name] = np.multiply.accumulate(base)
    return _powers[name][:n]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial hash of
    the whole buffer; with ``fold_case``, A-Z hash as a-z."""
    value = _BYTE_VALUE[FOLD_CASE] if fold_case else _BYTE_VALUE
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * _power("up", len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power("down", len(data) + 1)[start])


def rolling_hashes(words: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
    """A function of (starts, length) that hashes runs of any length of ``words``,
    each from two values of one running hash."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _power("up", len(words)), dtype=np.uint64)])
    down = _power("down", len(words) + 1)
    return lambda start, length: (total[start + length] - total[start]) * down[start]


def shingle_hashes(words: np.ndarray, per_row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of a row, and how many each row has.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    ends = np.cumsum(per_row)
    short = np.flatnonzero((per_row > 0) & (per_row < width))
    count = np.where(per_row >= width, per_row - width + 1, per_row > 0)
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    whole = np.zeros(len(words), np.uint64)
    for k in range(width):
        whole = whole * _BASE + padded[k : k + len(words)]
    left = ends.repeat(per_row) - np.arange(len(words))
    for row in short:
        first = ends[row] - per_row[row]
        value = per_row[row : row + 1].astype(np.uint64)
        for word in words[first : ends[row]]:
            value = value * _BASE + word
        whole[first] = value[0]
    keep = left >= width
    keep[ends[short] - per_row[short]] = True
    return mix(whole[keep]), count
