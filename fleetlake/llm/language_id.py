"""Language identification, word first.

A known word counts with its log frequency in each language. A word not seen
in training falls back to the longest of its character n-grams that were.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.sources.storage import stored
from fleetlake.llm.text_arrays import LETTERS, SLICE_BYTES, SMALL_SLICE_BYTES, Texts, Words, find_words, mix, range_hashes, slices

UNDETERMINED = "und"
#: Characters of the n-grams that unseen words fall back to, longest first.
WIDTHS = (5, 4, 3, 2, 1)
#: The model keeps at most this many words and n-grams of each language, its most frequent ones.
MOST_ENTRIES = 1 << 16


class Model(NamedTuple):
    """Log frequencies by language, found through a hash table without chains."""

    languages: list[str]
    keys: np.ndarray
    entry: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and the entries of those."""
        slot = keys & np.uint64(len(self.keys) - 1)
        known = self.keys[slot] == keys
        return known, self.entry[slot[known]]


def _lowered(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[tuple[Texts, Words]]:
    text = pc.utf8_lower(pc.fill_null(batch.column(column), ""))
    for _, texts in slices(pa.RecordBatch.from_arrays([text], ["text"]), 0, limit):
        yield texts, find_words(texts, ~LETTERS)


def _grams(texts: Texts, start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``width`` characters inside words, and the word of each."""
    begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
    first, last = np.searchsorted(begins, start), np.searchsorted(begins, end)
    count = np.maximum(0, last - first - width + 1)
    word = np.repeat(np.arange(len(start)), count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word]
    begins = np.append(begins, len(texts.data))
    return _key(range_hashes(texts.data, begins[at], begins[at + width]), width), word


def _key(hashes: np.ndarray, width: int) -> np.ndarray:
    """Words (width 0) and n-grams of equal letters have different keys."""
    return mix(hashes + np.uint64(width))


def train(labelled: DataFrame, most_docs: int = 10_000) -> Model:
    """Learns from the ``text`` and non-null ``lang`` of ``labelled``.

    At most about ``most_docs`` rows of each language are used, chosen by a hash
    of their text; that many give every frequent word, and rare languages keep
    all their rows. Nothing else in this module samples.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    shares = labelled.groupBy("lang").agg((most_docs / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    labelled = labelled.join(shares, "lang").where(place < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            languages = batch.column(0).to_numpy(zero_copy_only=False)
            names, code = np.unique(languages.astype(str), return_inverse=True)
            for texts, words in _lowered(batch, 1):
                rows = np.repeat(np.arange(len(words.per_row)), words.per_row) + done
                done += len(words.per_row)
                parts = [(_key(range_hashes(texts.data, words.start, words.end), 0), np.arange(len(rows)), 0)]
                parts += [(*_grams(texts, words.start, words.end, w), w) for w in WIDTHS]
                for keys, word, width in parts:
                    for k, name in enumerate(names):
                        key, n = np.unique(keys[code[rows[word]] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(key), pa.string()), pa.array([width] * len(key), pa.int32()), pa.array(key.astype(np.int64)), pa.array(n)],
                            ["lang", "width", "key", "n"],
                        )

    counts = labelled.mapInArrow(count, "lang string, width int, key long, n long").groupBy("width", "key", "lang").agg(F.sum("n").alias("n"))
    counts = stored(counts, "language_counts")
    totals = counts.groupBy("lang", "width").agg(F.sum("n").alias("total")).toPandas()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "width", "key"))
    frequent = counts.withColumn("place", place).where(F.col("place") <= MOST_ENTRIES).select("width", "key").distinct()
    kept = counts.join(frequent, ["width", "key"], "left_semi").toArrow().to_pandas()
    return _model(kept, totals)


def _model(kept: pd.DataFrame, totals: pd.DataFrame) -> Model:
    languages = sorted(totals["lang"].unique())
    total = np.ones((1 + max(WIDTHS), len(languages)))
    total[totals["width"], np.searchsorted(languages, totals["lang"])] = totals["total"]
    code, first, entry = np.unique(kept["key"].to_numpy(np.int64).astype(np.uint64), return_index=True, return_inverse=True)
    counts = np.zeros((len(code), len(languages)))
    counts[entry, np.searchsorted(languages, kept["lang"])] = kept["n"]
    size = total[kept["width"].to_numpy(np.int64)[first]]
    # Frequent entries first; what occurs once tells little.
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    order = order[counts.sum(axis=1)[order] > 1]
    code, counts, size = code[order], counts[order], size[order]
    slots = 1 << (8 * len(code) + 1).bit_length()
    keys, entry = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
    slot = code & np.uint64(slots - 1)
    # Written from rare to frequent, so a shared slot keeps the more frequent entry.
    keys[slot[::-1]], entry[slot[::-1]] = code[::-1], np.arange(len(code), dtype=np.int32)[::-1]
    return Model(languages, keys, entry, np.log((counts + 0.1) / size).astype(np.float32))


def _score_words(texts: Texts, words: Words, model: Model) -> np.ndarray:
    """Each word's log frequency per language; 0 for a word without any known part."""
    scores = np.zeros((len(words.start), len(model.languages)), np.float32)
    known, entry = model.find(_key(range_hashes(texts.data, words.start, words.end), 0))
    scores[known] = model.scores[entry]
    open_words = np.flatnonzero(~known)
    for width in WIDTHS:
        if not len(open_words):
            break
        keys, word = _grams(texts, words.start[open_words], words.end[open_words], width)
        known, entry = model.find(keys)
        word = word[known]
        found = np.bincount(word, minlength=len(open_words))
        seen = found > 0
        for k in range(len(model.languages)):
            total = np.bincount(word, model.scores[entry, k], len(open_words))
            scores[open_words[seen], k] = total[seen] / found[seen]
        open_words = open_words[~seen]
    return scores


def predict(batch: pa.RecordBatch, column: int, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and posterior probability of each text of a batch."""
    names, best = [], []
    for texts, words in _lowered(batch, column, SMALL_SLICE_BYTES):
        ends = np.cumsum(words.per_row)
        total = np.zeros((len(ends) + 1, len(model.languages)))
        running = np.concatenate([np.zeros((1, total.shape[1])), np.cumsum(_score_words(texts, words, model), axis=0, dtype=float)])
        total = running[ends] - running[ends - words.per_row]
        for row, scores in enumerate(total):
            text = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            has_letter = words.per_row[row] > 0 and (_ASCII_LETTER[text].any() or any(map(str.isalpha, text.tobytes().decode())))
            if not has_letter or not len(scores):
                names.append(UNDETERMINED)
                best.append(0.0)
            else:
                names.append(model.languages[int(scores.argmax())])
                best.append(1 / np.exp(scores - scores.max()).sum())
    return names, np.array(best, float)


_ASCII_LETTER = LETTERS.copy()
_ASCII_LETTER[128:] = False


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text.

    Returns ``doc_id``, ``lang_pred`` (a language of the model) and ``score``, its
    probability from 0 to 1. A text that is null or has no letter is ``und`` with
    score 0, as is every text under a model without languages. Equal scores go
    to the first language in code-point order. One row comes back per input
    row; other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch, 1, shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` without rows whose language is undetermined or less likely than ``min_score``."""
    column = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch, column, shared.value)
            yield batch.filter(pa.array((np.array(names) != UNDETERMINED) & (scores >= min_score), pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
