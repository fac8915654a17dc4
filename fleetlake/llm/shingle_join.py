"""Documents whose sets of word shingles overlap: an exact Jaccard self-join.

Shingles are ordered rarest first. Two sets that are similar enough must then
share a shingle among the first few of each (their prefixes), so only prefix
shingles are shuffled. Candidates pass length, positional and suffix filters
before the full sets of a pair are compared, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.components import connected_components
from fleetlake.operators.row_marks import marked_rows
from fleetlake.sources.storage import stored, stored_result
from fleetlake.llm.text_arrays import SMALL_SLICE_BYTES, find_words, range_hashes, shingle_hashes, slices

#: Shingle counts are kept per hash bucket: a table of fixed size, however
#: large the corpus. Any order gives right results; counts make it a fast one.
COUNT_BUCKETS = 1 << 22
#: Buckets counted less often than this are as good as unique.
LEAST_COMMON = 8
#: Shingles a task looks through at once for those that recur.
COUNTED_AT_ONCE = 1 << 21
#: The suffix filter compares how many shingles fall into each of these parts.
SUFFIX_PARTS = 128
#: Ids of documents to compare in full are marked in a table of this size.
ID_SLOTS = 1 << 22


def _shingles(batches: Iterator[pa.RecordBatch], column: int, width: int):
    for batch in batches:
        for rows, texts in slices(batch, column, SMALL_SLICE_BYTES):
            words = find_words(texts)
            hashes = range_hashes(texts.data, words.start, words.end, fold_case=True)
            yield rows, *shingle_hashes(hashes, words.per_row, width)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(9)).astype(np.int64) & (COUNT_BUCKETS - 1)


def _sets(batches: Iterator[pa.RecordBatch], column: int, width: int, levels: np.ndarray | None = None):
    """Each text's set: distinct 63-bit shingle codes, led by their level, so
    that sorting puts the rarest first."""
    for rows, hashes, count in _shingles(batches, column, width):
        codes = hashes >> np.uint64(9)
        if levels is not None:
            codes |= levels[_bucket(hashes)].astype(np.uint64) << np.uint64(55)
        ends = np.cumsum(count)
        found = []
        for start, end in zip(ends - count, ends, strict=True):
            one = np.sort(codes[start:end].astype(np.int64))
            found.append(one[np.concatenate([[True], one[1:] != one[:-1]])] if end > start else one)
        yield rows, found


def shingle_levels(text: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each hash bucket are among different texts,
    as a logarithmic level from 0 to 255.

    Only shingles that recur within some millions of neighbouring ones count.
    Those of a widespread passage soon do, while the many that occur once in
    the corpus would fill every bucket and hide the difference.
    """

    def add_recurring(total: np.ndarray, sets: dict[bytes, np.ndarray]) -> None:
        codes = np.concatenate(list(sets.values()))
        sets.clear()
        codes.sort()
        same = codes[1:] == codes[:-1]
        # A run of n equal codes has n - 1 equal neighbours; its first one counts twice.
        again = codes[1:][same].astype(np.uint64)
        first = np.flatnonzero(np.append(True, again[1:] != again[:-1])) if len(again) else []
        np.add.at(total, _bucket(again << np.uint64(9)), np.uint32(1))
        np.add.at(total, _bucket(again[first] << np.uint64(9)), np.uint32(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(COUNT_BUCKETS, np.uint32), {}, 0
        for _, found in _sets(batches, 0, width):
            # Copies are compared once, so they do not make their shingles common.
            held |= {one[:8].tobytes() + len(one).to_bytes(8): one for one in found if len(one)}
            size += sum(map(len, found))
            if size >= COUNTED_AT_ONCE:
                add_recurring(total, held)
                held, size = {}, 0
        if held:
            add_recurring(total, held)
        for start in range(0, COUNT_BUCKETS, 1 << 18):
            used = start + np.flatnonzero(total[start : start + (1 << 18)])
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["bucket", "n"])

    counts = text.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COMMON)
    level = F.least(F.lit(255), F.floor(4 * F.log2("n"))).cast("short").alias("level")
    found = counts.select(F.col("bucket").cast("int"), level).toArrow()
    levels = np.zeros(COUNT_BUCKETS, np.uint8)
    levels[found["bucket"]] = found["level"]
    return levels


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays)))


def _slot(id_col: str):
    return F.pmod(F.xxhash64(id_col), F.lit(ID_SLOTS)).cast("int")


def _least_overlap(total, percent: int):
    """The fewest shared shingles for two sets of ``total`` shingles together."""
    return F.ceil(F.lit(percent) * total / F.lit(100 + percent))


def shingle_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents linked by similar texts.

    Words are runs of anything but white space, A-Z taken as a-z. Two
    documents link when ``100 * shared >= percent * union`` over their sets of
    ``width``-word shingles; a shorter text is one shingle, and a text without
    words links with nothing. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.

    One row comes back per input row. Null texts have no shingles. Rows with a
    null id link with nothing and have no component. Rows that share an id are
    each judged by their own text. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs.select("text"), width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _sets(batches, 1, width, levels.value):
            size = np.array([len(x) for x in sets])
            prefix = [x[: len(x) - (len(x) * percent + 99) // 100 + 1] if len(x) else x for x in sets]
            keys = [x.astype(np.uint64) for x in sets]
            squares = [(k * k ^ k >> np.uint64(7)) * k for k in keys]
            key = pa.array([np.array([k.sum(), s.sum()], np.uint64).tobytes() for k, s in zip(keys, squares, strict=True)], pa.binary())
            parts = _lists([np.bincount(x & (SUFFIX_PARTS - 1), minlength=SUFFIX_PARTS).astype(np.int32) for x in sets])
            # Level 0 sorts first: shingles that hardly any other text has.
            own = pa.array([int(np.searchsorted(x, 1 << 55)) * 1000 // max(len(x), 1) for x in sets], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(size), key, own, parts, _lists(prefix)], ["doc_id", "n", "set_key", "own", "parts", "prefix"]
            )

    profiled = docs.mapInArrow(profile, "doc_id long, n long, set_key binary, own int, parts array<int>, prefix array<long>")
    profiles = stored(profiled.withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    # Equal sets are one node, named by its smallest id; copies are never paired.
    least = F.min(F.struct("doc_id", "row")).alias("least")
    named = profiles.where("n > 0 and doc_id is not null").groupBy("n", "set_key").agg(least)
    named = stored(named.select("n", "set_key", F.col("least.doc_id").alias("node"), "least.row"), "shingle_nodes")
    nodes = marked_rows(profiles.select("row", F.col("doc_id").alias("node"), "n", "own", "parts", "prefix"), named.select("row"), "row")
    # The text with the fewest shingles of its own comes first: among the edited
    # copies of a text that is the least edited one, to which most others link.
    by_token = Window.partitionBy("token").orderBy("own", "node")
    postings = (
        nodes.select("node", F.col("n").cast("int"), "own", F.posexplode("prefix").alias("pos", "token"))
        .withColumn("first", F.first(F.struct("node", "n")).over(by_token))
        .withColumn("before", F.lag("node").over(by_token))
        .withColumn("next", F.lead("node").over(by_token))
        .where("before is not null or next is not null")
        .drop("own", "before", "next")
    )
    postings = stored(postings, "shingle_postings")

    similar_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    stars = postings.select(
        F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.n").alias("n_a"), F.col("n").alias("n_b")
    )
    stars = stars.where(similar_size & F.expr("a <> b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def full_sets(slots: np.ndarray) -> DataFrame:
        """Full sets of the documents whose id falls into one of ``slots``."""
        wanted = np.zeros(ID_SLOTS, bool)
        wanted[slots] = True
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = (batch.filter(pa.array(shared.value[batch.column(2).to_numpy()])) for batch in batches)
            for rows, sets in _sets(kept, 1, width, levels.value):
                yield pa.RecordBatch.from_arrays([rows.column(0), _lists(sets)], ["node", "codes"])

        rows = docs.where("doc_id is not null").withColumn("slot", _slot("doc_id"))
        return stored(rows.mapInArrow(build, "node long, codes array<long>"), "shingle_full")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that truly link; the suffix filter spares the others most full comparisons."""
        sizes = nodes.select("node", "n", "parts")
        left, right = (sizes.toDF(x, f"n_{x}", f"parts_{x}") for x in "ab")
        most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
        pairs = pairs.join(left, "a").join(right, "b")
        pairs = stored(pairs.where(most >= _least_overlap(F.col("n_a") + F.col("n_b"), percent)).select("a", "b"), "shingle_pairs")
        # A table of fixed size says which texts to read again, so no text is shuffled.
        slots = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(_slot("node").alias("slot")).distinct()
        sets = full_sets(slots.toArrow()["slot"].to_numpy())
        pairs = pairs.join(sets.toDF("a", "codes_a"), "a").join(sets.toDF("b", "codes_b"), "b")
        both = F.size(F.array_intersect("codes_a", "codes_b")).cast("long")
        union = F.size("codes_a") + F.size("codes_b") - both
        return pairs.where(both * 100 >= union * percent).select("a", "b")

    # First each posting list is compared with its first document only. What
    # this leaves in different components is then compared in full.
    links = stored_result(docs.sparkSession, lambda: verified(stars), "shingle_links")
    found = connected_components(links)
    placed = postings.select("token", "node", "n", "pos").join(found, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("token"), "token", "left_semi"), "shingle_open")
    left, right = (placed.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "n", "pos", "component"))) for x in "ab")
    # The first shingle two sets share leaves enough behind it in both, if they are similar.
    left_over = F.least(F.expr("n_a - pos_a"), F.expr("n_b - pos_b"))
    rest = (
        left.join(right, "token")
        .where((F.col("component_a") < F.col("component_b")) & similar_size & (left_over >= _least_overlap(F.col("n_a") + F.col("n_b"), percent)))
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct()
    )
    tried = stars.select("a", "b")
    more = stored_result(docs.sparkSession, lambda: verified(rest.join(tried, ["a", "b"], "left_anti")), "shingle_links")
    found = connected_components(links.union(more))
    members = named.join(found, "node", "left").select("n", "set_key", F.coalesce("component", "node").alias("component_id"))
    return (
        profiles.select("doc_id", "n", "set_key")
        .join(members, ["n", "set_key"], "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )
