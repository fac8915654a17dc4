"""Selects documents that read like a target text, by importance resampling.

Two generative models over hashed word n-grams, one of target text and one of
the whole corpus, give each document an importance weight: how much likelier
the target model makes it. Adding Gumbel noise to the log weights and keeping the
largest draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.storage import stored
from fleetlake.llm.text_arrays import find_words, range_hashes, shingle_hashes, slices

#: Words and word pairs share this many hash buckets.
BUCKETS = 1 << 14
_BINS = 4096


def _buckets(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and pairs of a slice of rows, and the row of each, from 0."""
    for _, texts in slices(batch, column):
        words = find_words(texts)
        hashes = range_hashes(texts.data, words.start, words.end, fold_case=True)
        pairs, count = shingle_hashes(hashes, words.per_row, 2)
        rows = np.arange(len(count))
        found = np.concatenate([hashes, pairs]) & np.uint64(BUCKETS - 1)
        yield found.astype(np.int64), np.concatenate([rows.repeat(words.per_row), rows.repeat(count)])


def log_ratios(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share of target text over its share of all text."""
    marked = docs.join(F.broadcast(target_ids.withColumn("target", F.lit(True))), "doc_id", "left")
    marked = marked.select(F.coalesce("target", F.lit(False)).alias("target"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            done = 0
            for (found, row), (part, _) in zip(_buckets(batch, 1), slices(batch, 1), strict=True):
                total[0] += np.bincount(found, minlength=BUCKETS)
                total[1] += np.bincount(found[target[row + done]], minlength=BUCKETS)
                done += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], ["bucket", "raw", "target"])

    counts = marked.mapInArrow(count, "bucket long, raw long, target long")
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    shares = np.ones((2, BUCKETS))
    shares[:, counts["bucket"]] += counts[["raw", "target"]].to_numpy(float).T
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The exact ``k``-th largest value of a column of finite numbers.

    Counts values in equal bins and looks again into the bin that holds the
    place, so only bin counts reach the driver. None if there are fewer than ``k``.
    """
    low, high, total = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or k > total:
        return None
    while low < high:
        place = F.least(F.floor((F.col(column) - low) / (high - low) * _BINS), F.lit(_BINS - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        for _, n, low, high in sorted(inside.agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if k <= n:
                break
            k -= n
    return low


def resample(
    docs: DataFrame, target_ids: DataFrame, share: float = 0.85, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """Draws the share ``share`` of documents by how much they read like the target.

    ``target_ids`` (``doc_id``) names target documents; it is sent to every task and must be
    a bounded sample. Returns one row per input row: ``doc_id``, ``log_weight``,
    ``priority`` (the log weight with noise that depends on the id only) and ``selected``. Rows
    that tie for the last place are all selected. Texts that are null or
    have no words weigh as much as under either model, log weight 0.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, target_ids.select("doc_id").distinct()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for (found, row), (part, _) in zip(_buckets(batch, 1), slices(batch, 1), strict=True):
                parts.append(np.bincount(row, ratios.value[found], part.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts))], ["doc_id", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weighed = docs.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")
    weighed = stored(weighed.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))), "resampling")
    least = kth_largest(weighed, "priority", round(share * weighed.count()))
    return weighed.withColumn("selected", F.lit(False) if least is None else F.col("priority") >= least)
