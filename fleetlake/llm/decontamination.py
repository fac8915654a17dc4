"""Finds benchmark passages in documents by greedy string tiling.

Documents and benchmark items that share runs of words (seeds) are compared.
Their longest common runs are marked first, each word once, until no run of
the shortest length is left. Each pass finds the runs of one length by a rolling
(Karp-Rabin) hash, so repetitive texts take no more memory than others. The
marked share of an item does not depend on the order of the runs, so passages
with sentences moved around count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text_arrays import LETTERS, find_words, range_hashes, rolling_hashes, shingle_hashes, slices

#: Benchmark text, in characters, that one pass over the documents is compared with.
BLOCK_CHARS = 1 << 24
#: Items of fewer words say too little to tell a leak from everyday language.
FEWEST_WORDS = 3
_FILTER_SIZE = 1 << 22
_SEPARATOR = ~LETTERS
_SEPARATOR[ord("0") : ord("9") + 1] = False
#: Scripts written without spaces, where each character counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


class Seeds(NamedTuple):
    """Every run of ``width`` words of some items: sorted hashes, and the word at which each run starts."""

    width: int
    keys: np.ndarray
    first: np.ndarray
    at: np.ndarray
    #: Whether any seed has these low bits; spares most lookups.
    maybe: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are seeds, and the seed of each of those."""
        hits = np.flatnonzero(self.maybe[hashes & np.uint64(_FILTER_SIZE - 1)])
        place = np.minimum(np.searchsorted(self.keys, hashes[hits]), len(self.keys) - 1)
        known = self.keys[place] == hashes[hits]
        return hits[known], place[known]


class Items(NamedTuple):
    """One block of benchmark items: the word hashes of all, where each item starts, and their seeds."""

    ids: list
    words: np.ndarray
    start: np.ndarray
    seeds: list[Seeds]

    def size(self, item: int) -> int:
        return int(self.start[item + 1] - self.start[item])


class Match(NamedTuple):
    """An item found in a row, and how many of its words are covered."""

    row: int
    item: int
    matched: int


def _plain(texts: pa.Array) -> pa.Array:
    """Lower-case texts with white space for foreign punctuation and around characters that are words."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    foreign = pc.invert(pc.string_is_ascii(texts))
    if not pc.any(foreign).as_py():
        return texts
    some = pc.replace_substring_regex(texts.filter(foreign), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")
    return pc.replace_with_mask(texts, foreign, pc.replace_substring_regex(some, _UNSPACED, r" \1 "))


def _word_hashes(batch: pa.RecordBatch, column: int):
    done = 0
    for part in slices(batch, column):
        plain = pa.RecordBatch.from_arrays([_plain(part[0].column(column))], ["text"])
        for rows, texts in slices(plain, 0):
            words = find_words(texts, _SEPARATOR)
            yield done, range_hashes(texts.data, words.start, words.end), words.per_row
            done += rows.num_rows


def _seeds(words: np.ndarray, per_item: np.ndarray, width: int) -> Seeds:
    hashes, count = shingle_hashes(words, per_item, width)
    starts = np.cumsum(per_item) - per_item
    at = np.arange(len(hashes)) + np.repeat(starts - (np.cumsum(count) - count), count)
    whole = np.repeat(per_item >= width, count)
    hashes, at = hashes[whole], at[whole]
    order = np.argsort(hashes, kind="stable")
    keys, first = np.unique(hashes[order], return_index=True)
    maybe = np.zeros(_FILTER_SIZE, bool)
    maybe[keys & np.uint64(_FILTER_SIZE - 1)] = True
    return Seeds(width, keys, np.append(first, len(hashes)), at[order], maybe)


def index_items(ids: list, texts: list[str | None], shortest: int) -> Items:
    """Items by their runs of ``shortest`` words, and shorter items by their whole sequence."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    found = [(hashes, per_row) for _, hashes, per_row in _word_hashes(batch, 0)]
    words = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
    per_item = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
    widths = {int(w) for w in np.unique(np.minimum(per_item, shortest)) if w >= min(FEWEST_WORDS, shortest)}
    start = np.concatenate([[0], np.cumsum(per_item)])
    seeds = []
    for width in sorted(widths):
        mine = np.minimum(per_item, shortest) == width
        seed = _seeds(words[np.repeat(mine, per_item)], per_item[mine], width)
        # Positions among the chosen items' words become positions among all words.
        seeds.append(seed._replace(at=np.flatnonzero(np.repeat(mine, per_item))[seed.at]))
    return Items(ids, words, start, seeds)


def _free(used: np.ndarray, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` words of which none is used."""
    total = np.concatenate([[0], np.cumsum(used)])
    return np.flatnonzero(total[length:] == total[:-length])


def tile(item: np.ndarray, text: np.ndarray, shortest: int, gaps: np.ndarray | None = None) -> int:
    """How many words of ``item`` greedy tiling with runs from ``text`` covers.

    Runs have at least ``shortest`` words. Longer runs are marked first, of
    equal ones the first in ``text``, and every word of either side belongs to
    one run at most. No run covers a word of ``text`` marked in ``gaps``.
    """
    item, text = np.asarray(item, np.uint64), np.asarray(text, np.uint64)
    used_item, used_text = np.zeros(len(item), bool), np.zeros(len(text), bool) if gaps is None else gaps.copy()
    item_runs, text_runs = rolling_hashes(item), rolling_hashes(text)

    def common(length: int):
        """Free runs of one length: in the item, and those of the text that equal one of them."""
        ours, theirs = _free(used_item, length), _free(used_text, length)
        keys, code = np.unique(item_runs(ours, length), return_inverse=True)
        if not len(keys) or not len(theirs):
            return ours, code, theirs[:0], code[:0]
        hashes = text_runs(theirs, length)
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        same = keys[place] == hashes
        return ours, code, theirs[same], place[same]

    longest = min(len(item), len(text))
    while longest >= shortest:
        # If no run of some length is left, neither is a longer one.
        low, high = shortest - 1, longest
        length = high
        while low < high:
            if len(common(length)[2]):
                low = length
            else:
                high = length - 1
            length = (low + high + 1) // 2
        if low < shortest:
            break
        ours, code, theirs, place = common(low)
        while len(theirs):
            i, j = theirs[0], ours[code == place[0]][0]
            used_text[i : i + low] = used_item[j : j + low] = True
            free = np.abs(ours - j) >= low
            ours, code = ours[free], code[free]
            left = (theirs >= i + low) & np.isin(place, code)
            theirs, place = theirs[left], place[left]
        longest = low - 1
    return int(used_item.sum())


def _likely(items: Items, seeds: Seeds, found: np.ndarray, coverage: float) -> np.ndarray:
    """Items that the ``found`` seeds could cover well enough, were each free to use."""
    at = np.sort(np.concatenate([seeds.at[seeds.first[s] : seeds.first[s + 1]] for s in np.unique(found)]))
    # Seeds do not reach into the next item, so neither do the words each adds.
    adds = np.minimum(seeds.width, np.diff(at, append=at[-1] + seeds.width))
    item, first = np.unique(np.searchsorted(items.start, at, "right") - 1, return_index=True)
    return item[np.add.reduceat(adds, first) >= coverage * (items.start[item + 1] - items.start[item])]


def _matches(batch: pa.RecordBatch, column: int, items: Items, coverage: float) -> Iterator[Match]:
    for done, hashes, per_row in _word_hashes(batch, column):
        first_word = np.cumsum(per_row) - per_row
        for seeds in items.seeds:
            runs, count = shingle_hashes(hashes, per_row, seeds.width)
            hits, found = seeds.find(runs)
            ends = np.cumsum(count)
            rows = np.searchsorted(ends, hits, "right")
            whole = per_row[rows] >= seeds.width
            hits, found, rows = hits[whole], found[whole], rows[whole]
            bounds = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                row = rows[low]
                likely = _likely(items, seeds, found[low:high], coverage)
                if not len(likely):
                    continue
                # Only words under a seed can be covered.
                at = hits[low:high] - (ends[row] - count[row])
                change = np.zeros(per_row[row] + 1, np.int32)
                change[at] += 1
                change[at + seeds.width] -= 1
                under = np.cumsum(change[:-1]) > 0
                # One word after each stretch stays as a gap between it and the next.
                near = under | np.concatenate([[False], under[:-1]])
                text = hashes[first_word[row] : first_word[row] + per_row[row]][near]
                for item in likely.tolist():
                    matched = tile(items.words[items.start[item] : items.start[item + 1]], text, seeds.width, ~under[near])
                    if matched >= coverage * items.size(item):
                        yield Match(done + int(row), item, matched)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, shortest: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    n = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id").collect()
        yield index_items([r.item_id for r in rows], [r.text for r in rows], shortest)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = 5,
    coverage: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it gives away.

    Words are runs of letters and digits, compared without case; in scripts
    without spaces, each character is a word. Returns ``doc_id``, ``item_id``,
    ``item_words``, ``matched_words`` and ``coverage`` for items of which runs of
    ``shortest`` or more words cover at least the share ``coverage``. An item of
    fewer words must occur as a whole, and one of fewer than ``FEWEST_WORDS``
    matches nothing, like null and empty texts. Repeated rows are each reported.
    Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items_type = benchmark.schema[item_col].dataType
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items_type.simpleString()}, item_words long, matched_words long, coverage double"
    found = None
    for block in _blocks(benchmark, item_col, item_text_col, shortest):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def report(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = list(_matches(batch, 1, shared.value, coverage))
                size = [shared.value.size(m.item) for m in matches]
                ids = batch.column(0).take(pa.array([m.row for m in matches], pa.int64()))
                items = pa.array([shared.value.ids[m.item] for m in matches])
                matched = [m.matched for m in matches]
                share = [m / s for m, s in zip(matched, size, strict=True)]
                columns = [ids, items, pa.array(size, pa.int64()), pa.array(matched, pa.int64()), pa.array(share, pa.float64())]
                if matches:
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "item_words", "matched_words", "coverage"])

        part = docs.mapInArrow(report, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", shortest: int = 5, coverage: float = 0.5
) -> DataFrame:
    """``docs`` without the rows that ``benchmark_matches`` reports. Rows with a null or empty text stay."""
    column = docs.columns.index(text_col)
    schema = docs.schema
    for block in _blocks(benchmark, "item_id", "text", shortest):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m.row for m in _matches(batch, column, shared.value, coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, schema)
    return docs
