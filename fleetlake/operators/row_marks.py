"""Picks rows of a wide table by key without shuffling them.

The keys to keep travel as bitmaps, one bit per key, which are small enough to
be broadcast where the rows themselves, texts for example, are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import small_side
from fleetlake.sources.storage import stored


def marked_rows(rows: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``marks``, with the other columns of ``marks``.

    Keys are whole numbers that lie close together, as
    ``monotonically_increasing_id`` gives them, and ``marks`` has each once. Its
    other columns should have few distinct values: each has its own bitmaps.
    """
    others = [c for c in marks.columns if c != key]
    bucket, bit = F.bitmap_bucket_number(key), F.bitmap_bit_position(key)
    # Dealt out by bucket first, so that no task builds bitmaps for all of them.
    dealt = marks.select(bucket.alias("_bucket"), bit.alias("_bit"), *others).repartition("_bucket")
    bitmaps = small_side(stored(dealt.groupBy("_bucket", *others).agg(F.bitmap_construct_agg("_bit").alias("_bits")), "row_marks"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", bucket).join(bitmaps, "_bucket").where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(*rows.columns, *others)
