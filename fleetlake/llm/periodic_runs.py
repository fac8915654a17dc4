"""Stretches of a text in which the same words repeat over and over.

A run of period q is a maximal stretch whose words equal those q words further
on. All runs of a text come from a harmonic grid: for each period p, a run long
enough to matter holds a multiple of 3p together with the word p further on.
Extending such a pair of positions both ways gives the whole run.

How far two positions agree is their longest common extension. Only suffixes
at positions of a difference cover are sorted: any two positions reach two of
those after the same few words, and from there the least common prefix between
their places in the sorted order answers, through a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import find_words, range_hashes, slices

#: Every distance modulo the span is the difference of two positions of the cover.
COVER_SPAN = 7
COVER = (0, 1, 3)
#: Grid points looked at together.
GRID_BLOCK = 1 << 20

RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _steps_to_cover() -> np.ndarray:
    """Words that two positions, given modulo the span, are away from the cover together."""
    steps = np.zeros((COVER_SPAN, COVER_SPAN), np.int64)
    for i in range(COVER_SPAN):
        for j in range(COVER_SPAN):
            steps[i, j] = next(k for k in range(COVER_SPAN) if {(i + k) % COVER_SPAN, (j + k) % COVER_SPAN} <= set(COVER))
    return steps


STEPS_TO_COVER = _steps_to_cover()


class Extensions:
    """Longest common extensions over ``words``, numbers from 0 whose last is unique."""

    def __init__(self, words: np.ndarray):
        self.words = words
        in_cover = np.isin(np.arange(COVER_SPAN), COVER)
        at = np.flatnonzero(in_cover[np.arange(len(words)) % COVER_SPAN])
        self.place = np.zeros(len(words) + COVER_SPAN, np.int64)
        self.place[at] = np.arange(len(at))
        padded = np.concatenate([words, np.full(COVER_SPAN, -1)]) + 1
        rank = padded[at]
        for k in range(1, COVER_SPAN):
            rank = self._ranked(rank, padded[at + k])
        # The cover repeats every span, so ranks of twice the length come from two known ranks.
        ranks, width = [rank], COVER_SPAN
        while len(at) and rank.max() + 1 < len(at):
            later = at + width
            rank = self._ranked(rank, np.where(later < len(words), rank[self.place[np.minimum(later, len(words) - 1)]] + 1, 0))
            ranks.append(rank)
            width *= 2
        self.rank = rank
        order = np.empty(len(at), np.int64)
        order[rank] = at
        self.table = [self._common_prefixes(order, ranks)]
        while 2 ** len(self.table) <= len(at):
            half, last = 2 ** (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]

    def _common_prefixes(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted suffix shares with the one before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(ranks) - 1, -1, -1):
            equal = ranks[level][self.place[a]] == ranks[level][self.place[b]]
            a[equal] += COVER_SPAN << level
            b[equal] += COVER_SPAN << level
        equal = np.ones(len(a), bool)
        for _ in range(COVER_SPAN - 1):
            equal &= self.words[a] == self.words[b]
            a[equal] += 1
            b[equal] += 1
        return np.concatenate([[0], b - order[1:]])

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` on equal those from ``j`` on; no ``i`` may be its ``j``."""
        away = STEPS_TO_COVER[i % COVER_SPAN, j % COVER_SPAN]
        length = np.zeros(len(i), np.int64)
        equal = np.ones(len(i), bool)
        for k in range(COVER_SPAN):
            step = np.flatnonzero(equal & (away > k))
            same = self.words[i[step] + k] == self.words[j[step] + k]
            length[step[same]] += 1
            equal[step[~same]] = False
        x, y = (self.rank[self.place[z[equal] + away[equal]]] for z in (i, j))
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        for one in np.unique(level):
            now = level == one
            row = self.table[one]
            length[np.flatnonzero(equal)[now]] += np.minimum(row[low[now]], row[high[now] - 2**one + 1])
        return length


class Runs(NamedTuple):
    """Runs ordered by text, start and period; starts count from the text's first word."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _grid(starts: np.ndarray, counts: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period of every grid point, in blocks."""
    periods = counts // repeats
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    stride = period * (repeats - 1)
    points = -(-(counts[text] - period) // stride)
    total = np.cumsum(points)
    cuts = np.searchsorted(total, np.arange(GRID_BLOCK, total[-1] if len(total) else 0, GRID_BLOCK))
    for block in np.split(np.arange(len(text)), cuts):
        n = points[block]
        which = np.repeat(block, n)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        yield text[which], starts[text[which]] + nth * stride[which], period[which]


def find_runs(words: np.ndarray, counts: np.ndarray, repeats: int = 4, least: int = 6) -> Runs:
    """All runs of at least ``repeats`` periods and ``least`` words in texts of
    ``counts`` words each, whose words follow each other in ``words``."""
    ends = np.cumsum(counts)
    found = []
    for text, at, period in _grid(ends - counts, counts, repeats):
        keep = words[at] == words[at + period]
        text, at, period = text[keep], at[keep], period[keep]
        # A run holds its grid point, and the words one period apart from it, ``repeats`` times in a row.
        in_row = np.ones(len(at), np.int64)
        for step in (period, -period):
            equal = np.ones(len(at), bool)
            for k in range(1, repeats - 1):
                one, two = at + k * step, at + k * step + period
                inside = (one >= 0) & (two < len(words))
                equal &= inside & (words[np.where(inside, one, 0)] == words[np.where(inside, two, 0)])
                in_row += equal
        keep = in_row >= repeats - 1
        found.append((text[keep], at[keep] - (ends - counts)[text[keep]], period[keep]))
    text, at, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found, strict=True))
    if not len(text):
        return Runs(text, at, text, period)
    # Texts with such a point stand in one sequence, each between marks found nowhere else.
    used = np.unique(text)
    size = counts[used] + 1
    first = np.cumsum(size) - size + 1
    sequence = np.arange(size.sum() + 1) + len(words)
    inner = np.repeat(first, counts[used]) + np.arange(counts[used].sum()) - np.repeat(np.cumsum(counts[used]) - counts[used], counts[used])
    source = inner - np.repeat(first - (ends - counts)[used], counts[used])
    sequence[inner] = words[source]
    sequence = np.unique(sequence, return_inverse=True)[1]
    at = at + first[np.searchsorted(used, text)]
    ahead = Extensions(sequence)(at, at + period)
    behind = Extensions(sequence[::-1].copy())(len(sequence) - at, len(sequence) - at - period)
    start, length = at - behind - first[np.searchsorted(used, text)], behind + ahead + period
    keep = length >= np.maximum(least, repeats * period)
    # Multiples of the smallest period give the same stretch again.
    order = np.lexsort([x[keep] for x in (period, length, start, text)])
    text, start, length, period = (x[keep][order] for x in (text, start, length, period))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    order = np.lexsort([x[fresh] for x in (period, start, text)])
    return Runs(*(x[fresh][order] for x in (text, start, length, period)))


def _without_repeats(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> Iterator[bytes]:
    """The words outside all runs, and the first period of each run that no other run drops."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    return compress(words, np.cumsum(edges)[:-1] == 0)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """Finds the periodic runs of each text and the text without their repeats.

    Words are runs of anything but white space and compare exactly. ``runs``
    lists start (in words, from 0), length and smallest period of every run of
    at least ``repeats`` periods and ``least`` words, by start, then period.
    ``collapsed`` holds the text's words joined by single spaces; of each run,
    only the first period stays.

    One row comes back per input row, with ``doc_id``; null ids stay null.
    Null and empty texts have no runs and collapse to an empty text. Other
    columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, 1):
                words = find_words(texts)
                codes = np.unique(range_hashes(texts.data, words.start, words.end), return_inverse=True)[1]
                runs = find_runs(codes, words.per_row, repeats, least)
                bounds = np.searchsorted(runs.text, np.arange(rows.num_rows + 1))
                raw = texts.data.tobytes()
                collapsed = []
                for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    kept = raw[texts.offsets[row] : texts.offsets[row + 1]].split()
                    if high > low:
                        kept = _without_repeats(kept, *(x[low:high] for x in runs[1:]))
                    collapsed.append(b" ".join(kept).decode("utf-8", "replace"))
                listed = pa.StructArray.from_arrays([pa.array(x) for x in runs[1:]], ["start", "length", "period"])
                listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed)
                yield pa.RecordBatch.from_arrays([rows.column(0), listed, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
