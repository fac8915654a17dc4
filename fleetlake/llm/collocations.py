"""Phrases whose words occur together more often than their parts suggest.

Phrases are first counted by short hash codes: words and word pairs, then the
longer phrases whose pairs are all frequent. Only phrases whose codes may be
frequent are written out and counted exactly. The counts are then kept in two streams, ordered by a phrase's beginning and by its end, and merged
with the frequent phrases side by side: the first stream gives the count of a
phrase's left part, the second that of its right part, and the phrases' own
extensions by one word tell which of them are only pieces of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.text_arrays import FOLD_CASE, Texts, find_words, mix, range_hashes, slices
from fleetlake.sources.storage import stored

#: Codes of frequent words and pairs set bits in a table of this many bits. A
#: full table lets more phrases through to the exact count, but changes no result.
FILTER_BITS = 1 << 26
#: Codes a task counts at once before it sends them on.
COUNTED_AT_ONCE = 1 << 23

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09]] = True
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class Phrases(NamedTuple):
    """Lower-cased texts with single spaces between words, and their phrases by length."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    #: For each phrase length from 1, the words at which a phrase of that length starts.
    of_length: list[np.ndarray]

    def range_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        first = self.of_length[length - 1]
        return self.start[first], self.end[first + length - 1]

    def codes(self, length: int, salts: np.ndarray) -> np.ndarray:
        """A 64-bit code of each phrase's characters and its row's salt."""
        return mix(range_hashes(self.data, *self.range_of(length)) ^ salts[self.row[self.of_length[length - 1]]])


def find_phrases(texts: Texts, most: int) -> Phrases:
    """The phrases of up to ``most`` words; none holds a break between its words."""
    words = find_words(texts, SPACE | BREAK)
    piece = np.cumsum(BREAK[texts.data], dtype=np.int64)[words.start] if len(words.start) else words.start
    row = np.repeat(np.arange(len(words.per_row)), words.per_row)
    keep = ~(SPACE | BREAK)[texts.data]
    data = FOLD_CASE[texts.data]
    after = words.end[words.end < len(data)]
    after = after[~keep[after]]
    data[after] = 0x20
    keep[after] = True
    moved = np.cumsum(keep) - keep
    start = moved[words.start]
    of_length = [np.arange(len(start))]
    for length in range(2, most + 1):
        first = np.arange(max(len(start) - length + 1, 0))
        last = first + length - 1
        of_length.append(first[(piece[first] == piece[last]) & (row[first] == row[last])])
    return Phrases(data[keep], start, start + words.end - words.start, row, of_length)


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Byte ranges as an array of strings."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at].tobytes())).cast(pa.string())


def _salts(rows: pa.RecordBatch) -> np.ndarray:
    """A number per row that keeps the codes of different languages apart."""
    return rows.column(1).to_numpy().view(np.uint64)


def _short_codes(phrases: Phrases, length: int, salts: np.ndarray) -> np.ndarray:
    return (phrases.codes(length, salts) >> np.uint64(32)).astype(np.uint32)


def _marked(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = codes & np.uint32(FILTER_BITS - 1)
    return (table[at >> 6] >> (at & np.uint32(63)).astype(np.uint64) & np.uint64(1)).astype(bool)


def _keep_frequent_pairs(phrases: Phrases, salts: np.ndarray, table: np.ndarray) -> None:
    """Drops the phrases of three or more words with a pair that ``table`` does not mark."""
    marked = np.zeros(len(phrases.start), bool)
    marked[phrases.of_length[1]] = _marked(_short_codes(phrases, 2, salts), table)
    for length in range(3, len(phrases.of_length) + 1):
        first = phrases.of_length[length - 1]
        for k in range(length - 1):
            first = first[marked[first + k]]
        phrases.of_length[length - 1] = first


def _frequent_codes(rows: DataFrame, least: int, lengths: range, known: Broadcast | None = None) -> np.ndarray:
    """A table of bits, set for the codes of phrases of the given lengths that
    occur at least ``least`` times in a language. With a ``known`` table of
    pairs, phrases with other pairs are not counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int32)), pa.array(n.astype(np.int32))], ["code", "n"])

        held, size = [], 0
        for batch in batches:
            for part, texts in slices(batch, 2):
                phrases, salts = find_phrases(texts, lengths[-1]), _salts(part)
                if known:
                    _keep_frequent_pairs(phrases, salts, known.value)
                for length in lengths:
                    held.append(_short_codes(phrases, length, salts))
                    size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    # Tasks have combined their counts already, so the codes are only summed after the shuffle.
    codes = rows.mapInArrow(count, "code int, n int").repartition("code").groupBy("code").agg(F.sum("n").alias("n"))
    slot = F.col("code").bitwiseAND(FILTER_BITS - 1)
    bits = codes.where(F.col("n") >= least).select(F.floor(slot / 64).alias("at"), F.expr("shiftleft(1L, code & 63)").alias("bit"))
    found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(rows: DataFrame, least: int, most_words: int) -> DataFrame:
    """Exact counts of every phrase of up to ``most_words`` words with at least
    ``least`` occurrences in its language (``lang``, ``phrase``, ``n``). The
    empty phrase counts all words of a language."""
    share = rows.sparkSession.sparkContext.broadcast
    pairs = _frequent_codes(rows, least, range(1, 3))
    longer = _frequent_codes(rows, least, range(3, most_words + 1), share(pairs)) if most_words > 2 else 0
    shared = share(pairs | longer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, 2, 2 << 20):
                phrases, salts = find_phrases(texts, most_words), _salts(part)
                _keep_frequent_pairs(phrases, salts, shared.value)
                for length in range(1, most_words + 1):
                    first = phrases.of_length[length - 1]
                    first = first[_marked(_short_codes(phrases, length, salts), shared.value)]
                    phrases.of_length[length - 1] = first
                    _, once, n = np.unique(phrases.codes(length, salts), return_index=True, return_counts=True)
                    start, end = phrases.range_of(length)
                    langs = part.column(0).take(pa.array(phrases.row[first[once]]))
                    yield pa.RecordBatch.from_arrays([langs, _cut(phrases.data, start[once], end[once]), pa.array(n)], ["lang", "phrase", "n"])
                words = pa.array(np.bincount(phrases.row, minlength=part.num_rows))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([""] * part.num_rows, pa.string()), words], ["lang", "phrase", "n"])

    counts = rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, most_words: int = 4, absorbed: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase has 2 to ``most_words`` words within one piece of a text, occurs
    ``a >= least`` times, and is cut where its parts' counts ``l`` and ``r``
    give the lowest ``score``, ``2000000 * a / (l + r)`` rounded down. A phrase
    is left out if a longer one that holds it occurs at least ``absorbed``
    percent as often. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``; ties go to the more
    frequent phrase, then to the first by its bytes.

    A-Z count as a-z. Null languages are ``und``. Null and empty texts hold no
    phrases; repeated rows count as often as they occur. Other columns are not
    read.
    """
    lang = F.coalesce(lang_col, F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_col).alias("text"))
    counts = stored(count_phrases(rows, least, most_words), "phrase_counts")
    phrases = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.col("n").alias("a"), F.size(F.split("phrase", " ")).alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    cuts = cuts.join(counts.toDF("lang", "first", "l").hint("merge"), ["lang", "first"])
    cuts = cuts.join(counts.toDF("lang", "rest", "r").hint("merge"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    # What a much longer phrase absorbs, its own part with one word more absorbs too.
    parts = F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")
    longer = phrases.where("words > 2").select("lang", "a", F.explode(parts).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")
