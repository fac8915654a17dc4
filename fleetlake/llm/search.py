"""Exact top-k search by BM25 over sharded inverted indexes.

Each shard holds some megabytes of text as postings. A task goes through its
shards with many queries at once and keeps the best documents of each. Rare
words are added up from their postings. The largest scores of common words in a
block of documents then bound what the block can reach, and blocks that cannot
beat the k-th best score found so far are skipped. Document frequencies and
lengths are those of the whole collection, so results of tasks merge exactly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.sources.storage import stored
from fleetlake.llm.text_arrays import find_words, range_hashes, slices

SHARD_BYTES = 8 << 20
SHARD_DOCS = 1 << 12
#: Shards per file: readers and writers hold the large rows of a file together.
SHARDS_PER_FILE = 4
BLOCK_DOCS = 64
#: Queries that go over the index together, and about how many distinct words they have in all.
QUERY_BLOCK = 4096
QUERY_TERMS = 1 << 21
#: Words in at least one of so many documents of a shard are common.
COMMON_ONE_IN = 16
#: Scores and postings that a task works on at once.
_AT_ONCE = 1 << 19
#: Sums taken in another order may differ in the last digits.
_DIGITS = 9
K1, B = 1.2, 0.75


class Shard(NamedTuple):
    """``term_start`` points into the postings (``doc``, ``count``) of each term."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    term_start: np.ndarray
    doc: np.ndarray
    count: np.ndarray

    def packed(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Shard:
        return cls(**np.load(io.BytesIO(data)))


class Queries(NamedTuple):
    """Queries as ranges (``start``) of ``term``, which points into the sorted ``terms``."""

    start: np.ndarray
    term: np.ndarray
    terms: np.ndarray


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of several sorted columns starts a new value."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def build_shard(ids: np.ndarray, words: np.ndarray, per_row: np.ndarray) -> Shard:
    """The inverted index of some documents, from the hashes of their words."""
    doc = np.repeat(np.arange(len(ids), dtype=np.int32), per_row)
    order = np.argsort(words, kind="stable")
    words, doc = words[order], doc[order]
    posting = _changes(words, doc)
    count = np.diff(np.append(posting, len(words)))
    words, doc = words[posting], doc[posting]
    term_start = _changes(words)
    return Shard(ids, per_row.astype(np.int32), words[term_start], np.append(term_start, len(words)), _compact(doc), _compact(count))


def _compact(numbers: np.ndarray) -> np.ndarray:
    """Counts and positions in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _flat(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of several ranges."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _shared(asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two sorted arrays share stand in each."""
    at = np.searchsorted(asked, held)
    at[at == len(asked)] = 0
    same = np.flatnonzero(asked[at] == held) if len(asked) else at[:0]
    return at[same], same


class Best:
    """The best ``k`` documents of each query so far; equal scores rank by id."""

    def __init__(self, n_queries: int, k: int):
        self.score = np.zeros((n_queries, k))
        self.ids = np.zeros((n_queries, k), np.int64)

    def least(self, rows: slice) -> np.ndarray:
        """What a document must reach to enter, less the rounding."""
        return self.score[rows, -1:] - 10.0**-_DIGITS

    def add(self, rows: slice, score: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores of further documents, one row per query."""
        k = self.score.shape[1]
        enough = np.broadcast_to(self.least(rows), (len(score), 1))
        fits = (score > 0) & (score >= enough)
        many = np.flatnonzero(np.count_nonzero(fits, axis=1) > k)
        if len(many):
            fits[many] &= score[many] >= np.partition(score[many], -k, axis=1)[:, -k, None] - 10.0**-_DIGITS
        row, at = np.nonzero(fits)
        changed = np.unique(row)
        old, place = np.nonzero(self.score[rows][changed])
        row = np.concatenate([changed[old], row])
        ids = np.concatenate([self.ids[rows][changed[old], place], ids[at]])
        score = np.concatenate([self.score[rows][changed[old], place], np.round(score[fits], _DIGITS)])
        order = np.lexsort((ids, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < k
        self.score[rows.start + row[kept], rank[kept]] = score[order[kept]]
        self.ids[rows.start + row[kept], rank[kept]] = ids[order[kept]]


def search_shard(shard: Shard, queries: Queries, weight: np.ndarray, mean: float, best: Best) -> None:
    """Adds the documents of a shard to the ``best`` of all queries."""
    n_docs = len(shard.ids)
    asked, held = _shared(queries.terms, shard.terms)
    if not len(held):
        return
    start, end = np.zeros((2, len(queries.terms)), np.int64)
    start[asked], end[asked] = shard.term_start[held], shard.term_start[held + 1]
    posting = _flat(start[asked], end[asked])
    score = np.zeros(len(shard.doc))
    score[posting] = shard.count[posting] * (K1 + 1) * np.repeat(weight[asked], end[asked] - start[asked])
    score /= shard.count + (K1 * (1 - B + B * shard.lengths / mean))[shard.doc]

    common = np.flatnonzero((end - start) * COMMON_ONE_IN >= n_docs)
    column = np.full(len(queries.terms), -1)
    column[common] = np.arange(len(common))
    posting = _flat(start[common], end[common])
    table = np.zeros((len(common), n_docs))
    table[np.repeat(column[common], end[common] - start[common]), shard.doc[posting]] = score[posting]
    blocks = np.arange(0, n_docs, BLOCK_DOCS)
    most = np.maximum.reduceat(table, blocks, axis=1)
    end[common] = start[common]

    work = np.concatenate([[0], np.cumsum((end - start)[queries.term])])[queries.start]
    work += np.arange(len(work)) * (n_docs + len(common))
    edges = np.append(_changes(work[:-1] // _AT_ONCE), len(queries.start) - 1)
    for first, last in zip(edges[:-1], edges[1:], strict=True):
        rows = slice(first, last)
        term = queries.term[queries.start[first] : queries.start[last]]
        row = np.repeat(np.arange(last - first), np.diff(queries.start[first : last + 1]))
        has = np.zeros((last - first, len(common)))
        usual = column[term] >= 0
        has[row[usual], column[term[usual]]] = 1
        rare = end[term] > start[term]
        term, row = term[rare], row[rare]
        posting = _flat(start[term], end[term])
        cell = np.repeat(row * n_docs, end[term] - start[term]) + shard.doc[posting]
        total = np.bincount(cell, score[posting], (last - first) * n_docs).reshape(-1, n_docs)
        bound = np.maximum.reduceat(total, blocks, axis=1) + has @ most
        open_blocks = (bound >= best.least(rows)).any(axis=0)
        # Without a block to skip, nothing is copied.
        docs = slice(None) if open_blocks.all() else np.flatnonzero(np.repeat(open_blocks, BLOCK_DOCS)[:n_docs])
        if open_blocks.any():
            best.add(rows, total[:, docs] + has @ table[:, docs], shard.ids[docs])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for data in batch.column(0):
            yield Shard.unpacked(data.as_py())


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shards (``shard``, ``n_docs``, ``n_words``) over all documents, written once."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, n_docs = [], 0, 0

        def shard() -> pa.RecordBatch:
            built = build_shard(*map(np.concatenate, zip(*parts, strict=True)))
            columns = [pa.array([built.packed()], pa.binary()), pa.array([len(built.ids)]), pa.array([int(built.lengths.sum())])]
            return pa.RecordBatch.from_arrays(columns, ["shard", "n_docs", "n_words"])

        for batch in batches:
            for rows, texts in slices(batch, 1):
                words = find_words(texts)
                hashes = range_hashes(texts.data, words.start, words.end, fold_case=True)
                parts.append((rows.column(0).to_numpy(), hashes, words.per_row))
                size += len(texts.data)
                n_docs += rows.num_rows
                if size >= SHARD_BYTES or n_docs >= SHARD_DOCS:
                    yield shard()
                    parts, size, n_docs = [], 0, 0
        if parts:
            yield shard()

    return stored(docs.mapInArrow(index, "shard binary, n_docs long, n_words long"), "search_index", maxRecordsPerFile=SHARDS_PER_FILE)


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "query_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query text, by BM25 over its distinct words.

    Words are runs of anything but white space, A-Z taken as a-z. Returns
    ``query_id``, ``rank``, ``doc_id`` and ``score``; equal scores rank by ``doc_id``.
    Queries without words, null ones included, and documents that share no word with a
    query are not in the result. Queries go over the index in blocks of bounded size.
    Every query meets every shard, so the time grows with queries times documents.
    """
    spark = index.sparkSession
    n_docs, n_words = (n or 0 for n in index.agg(F.sum("n_docs"), F.sum("n_words")).first())
    mean = max(1.0, n_words / max(1, n_docs))
    queries = queries.select(F.col(id_col).alias("query_id"), F.col(text_col).alias("text")).where("query_id is not null")
    id_type = queries.schema["query_id"].dataType.simpleString()
    # Few tasks with many shards each: a task returns only the best of all its shards.
    shards = index.select("shard").coalesce(2 * spark.sparkContext.defaultParallelism)

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, 1):
                words = find_words(texts)
                hashes = range_hashes(texts.data, words.start, words.end, fold_case=True)
                lists = [np.unique(x).astype(np.int64) for x in np.split(hashes, np.cumsum(words.per_row)[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(lists, pa.list_(pa.int64()))], ["query_id", "terms"])

    asked = stored(queries.mapInArrow(terms_of, f"query_id {id_type}, terms array<long>").where("size(terms) > 0"), "search_queries")
    n_queries, n_terms = (n or 0 for n in asked.agg(F.count("*"), F.sum(F.size("terms"))).first())
    n_blocks = max(1, -(-n_queries // QUERY_BLOCK), -(-n_terms // QUERY_TERMS))

    def block_matches(block: DataFrame) -> DataFrame:
        rows = block.toArrow()
        lists = rows["terms"].combine_chunks()
        flat = lists.flatten().to_numpy().astype(np.uint64)
        terms, term = np.unique(flat, return_inverse=True)
        start = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
        names = rows["query_id"].combine_chunks()
        shared_terms = spark.sparkContext.broadcast(terms)

        def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared_terms.value), np.int64)
            for shard in _shards(batches):
                ours, theirs = _shared(shared_terms.value, shard.terms)
                total[ours] += np.diff(shard.term_start)[theirs]
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

        counts = shards.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        frequency = np.zeros(len(terms))
        frequency[counts["term"].to_numpy()] = counts["n"].to_numpy()
        weight = np.log(1 + (n_docs - frequency + 0.5) / (frequency + 0.5))
        plan = spark.sparkContext.broadcast((names, Queries(start, term, terms), weight))

        def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, queries, weight = plan.value
            best = Best(len(names), k)
            for shard in _shards(batches):
                search_shard(shard, queries, weight, mean, best)
            row, place = np.nonzero(best.score)
            columns = [names.take(pa.array(row)), pa.array(best.ids[row, place]), pa.array(best.score[row, place])]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "doc_id", "score"])

        found = shards.mapInArrow(best_of_task, f"query_id {id_type}, doc_id long, score double")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
        found = stored(found, "search_matches")
        shared_terms.destroy()
        plan.destroy()
        return found

    block_no = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
    return reduce(DataFrame.union, [block_matches(asked.where(block_no == b)) for b in range(n_blocks)])
