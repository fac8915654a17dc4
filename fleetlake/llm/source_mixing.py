"""Mixes sources to target weights with balanced sampling (the cube method).

Every document gets an expected number of copies, its source's target over the
source's size. Whole copies are certain; the fractional rest is drawn. The
draw moves the fractions of a block of documents together, along directions
that leave the block's expected document count and word total unchanged, until
each fraction is 0 or 1. A few documents per block stay open. They are pooled
into new blocks until one block per source is left, where the last few land.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.sources.storage import stored
from fleetlake.llm.text_arrays import find_words, slices

BLOCK_ROWS = 4096
_EDGE = 1e-9


def count_words(docs: DataFrame, columns: Sequence[str], text_col: str, size_col: str) -> DataFrame:
    """Keeps ``columns`` and adds the number of white-space separated words of
    each whole text as ``size_col``; a null text has none."""
    kept = docs.select(*columns, text_col)

    def count(batches):
        for batch in batches:
            for rows, texts in slices(batch, len(columns)):
                sizes = pa.array(find_words(texts).per_row.astype(np.int64))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sizes], [*columns, size_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(count, f"{schema}, `{size_col}` long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source: ``share`` of all sizes, split by weight.

    Sources in code-point order, null last, take the ``weights`` in turn. No
    target exceeds ``most`` times its source's size; what is cut off goes to the
    other sources by weight until none is above. Returns ``source``,
    ``source_size``, ``source_rows`` and ``target``.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")), "mix_sources")
    # One row per source: the order needs a window over sources, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sizes = stored(sizes.select("source", "source_size", "source_rows", weight.alias("weight")), "mix_weights")
    level = 0.0
    while True:
        capped = F.col("weight") * F.lit(level) >= F.col("source_size") * F.lit(most)
        total, cut, rest = sizes.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("source_size") * most)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        raised = (share * (total or 0) - (cut or 0)) / rest if rest else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(most))
    return sizes.select("source", "source_size", "source_rows", target.alias("target"))


def balance(fractions: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Moves fractions to 0 or 1 while their sum and the size-weighted sum stay
    as they are; at most two of those that differ in size stay in between."""
    chance = random.Random(seed)
    values = fractions.tolist()
    weight = (sizes / max(1.0, float(sizes.max(initial=1)))).tolist()
    waiting = [i for i, x in enumerate(values) if _EDGE < x < 1 - _EDGE][::-1]
    open_rows: list[int] = []
    while True:
        while len(open_rows) < 3 and waiting:
            open_rows.append(waiting.pop())
        if len(open_rows) < 3:
            return np.array(values)
        i, j, k = open_rows
        # The one direction, up to scale, that keeps both sums.
        step = (weight[k] - weight[j], weight[i] - weight[k], weight[j] - weight[i])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - values[r] if d > 0 else values[r]) / abs(d) for r, d in zip(open_rows, step, strict=True) if d)
        down = min((values[r] if d > 0 else 1 - values[r]) / abs(d) for r, d in zip(open_rows, step, strict=True) if d)
        move = up if chance.random() * (up + down) < down else -down
        for r, d in zip(open_rows, step, strict=True):
            values[r] += move * d
        open_rows = [r for r in open_rows if _EDGE < values[r] < 1 - _EDGE]


def land(fractions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rounds the last open fractions, largest size first, each to the side
    that keeps the running word total closest to what was expected."""
    values, owed = np.round(fractions), 0.0
    for i in sorted(np.flatnonzero((fractions > _EDGE) & (fractions < 1 - _EDGE)), key=lambda i: (-sizes[i], i)):
        owed += fractions[i] * sizes[i]
        values[i] = float(owed >= sizes[i] / 2 and sizes[i] > 0)
        owed -= values[i] * sizes[i]
    return values


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    row_col: str | None = None,
) -> DataFrame:
    """Draws how often each document enters a mix with target source weights.

    Sizes are words. See ``source_targets`` for the targets. Returns one row per
    input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of its source),
    ``copies`` (0 to ``most``, rounded up) and ``taken``, the words of those
    copies. The same rows give the same mix on every run.

    A null text has size 0, a null source is a source of its own, null and
    repeated ids are separate rows, and an empty table gives an empty mix. To
    tell such rows apart, name a column of unique whole numbers as ``row_col``;
    it comes back as ``row_key``.
    """
    key = ["row_key"] if row_col else []
    named = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        *(F.col(row_col).cast("long").alias(k) for k in key),
        F.col(text_col).alias("text"),
    )
    sized = stored(count_words(named, ["doc_id", "source", *key], "text", "size"), "mix_sizes")
    targets = source_targets(sized, weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    columns = ["doc_id", "source", "size", "source_size", "source_rows", "target", "whole", "fraction", *key]
    id_type = sized.schema["doc_id"].dataType.simpleString()
    # As text, since pandas turns whole numbers beside nulls into floats.
    rows = (
        sized.withColumn("doc_id", F.col("doc_id").cast("string"))
        .join(targets, sized["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("rate", rate)
        .withColumn("whole", F.floor("rate").cast("long"))
        .withColumn("fraction", F.expr("rate - floor(rate)"))
        .select(*columns)
    )
    source_type = sized.schema["source"].dataType.simpleString()
    schema = f"doc_id string, source {source_type}, size long, source_size long, source_rows long, target double, whole long, fraction double"
    schema += "".join(f", {k} long" for k in key)

    def drawing(last: bool):
        def draw(block: pd.DataFrame) -> pd.DataFrame:
            # From large to small, so that the documents left open are small ones.
            block = block.sort_values(["size", "doc_id", *key], ascending=False, kind="stable", ignore_index=True)
            sizes = block["size"].to_numpy(float)
            values = balance(block["fraction"].to_numpy(float), sizes, int(sizes.sum()) + len(sizes))
            block["fraction"] = land(values, sizes) if last else values
            return block

        return draw

    decided = []
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    per_block = BLOCK_ROWS
    while True:
        last = largest <= per_block
        blocks = F.ceil(F.col("source_rows") / per_block)
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(per_block)), blocks).alias("block")
        rows = stored(rows.groupBy("source", block).applyInPandas(drawing(last), schema), "mix_draw")
        is_open = F.col("fraction").between(_EDGE, 1 - _EDGE)
        decided.append(rows.where(~is_open))
        if last:
            break
        # At most two documents of a block stay open, so far fewer blocks hold them.
        rows, per_block = rows.where(is_open), per_block * BLOCK_ROWS // 2
    mixed = decided[0]
    for more in decided[1:]:
        mixed = mixed.union(more)
    copies = (F.col("whole") + F.round("fraction")).cast("long")
    return mixed.select(
        F.col("doc_id").cast(id_type), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), *key
    )
