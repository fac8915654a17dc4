"""The curated brand alias table: raw spelling to standard brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import normalize_text
from fleetlake.operators.joins import max_broadcast_rows

ALIAS_SCHEMA = "marca_bruta string, marca_padrao string"


class AliasConflictError(ValueError):
    """Two spellings that normalise alike point to different standard brands."""


def read_aliases(spark, path: str) -> DataFrame:
    """Reads an alias CSV with header ``marca_bruta,marca_padrao``."""
    return spark.read.schema(ALIAS_SCHEMA).option("header", True).csv(path)


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Normalised keys whose spellings point to more than one target
    (compared exactly), with the sorted targets. Empty means consistent."""
    keyed = aliases.where(F.col("marca_bruta").isNotNull()).select(
        normalize_text("marca_bruta").alias("marca_key"), "marca_padrao"
    )
    grouped = keyed.groupBy("marca_key").agg(F.collect_set("marca_padrao").alias("_targets"))
    return grouped.where(F.size("_targets") > 1).select(
        "marca_key",
        F.size("_targets").cast("long").alias("n_targets"),
        F.array_join(F.array_sort("_targets"), "; ").alias("targets"),
    )


def load_brand_aliases(aliases: DataFrame, *, check: bool = True, max_rows: int | None = None) -> DataFrame:
    """Lookup from normalised spelling (``marca_key``) to standard brand.

    NULL spellings are dropped; repeats and spellings that normalise alike
    collapse to one row, so joining to it never multiplies rows. With ``check``
    one job over the (small) alias table counts the keys and the conflicts: a
    key with two different targets raises ``AliasConflictError``, and a lookup
    within the broadcast bound comes back marked for broadcast.
    """
    keyed = aliases.where(F.col("marca_bruta").isNotNull()).select(
        normalize_text("marca_bruta").alias("marca_key"), "marca_padrao"
    )
    grouped = keyed.groupBy("marca_key").agg(
        F.min("marca_padrao").alias("marca_padrao"), F.max("marca_padrao").alias("_other")
    )
    lookup = grouped.select("marca_key", "marca_padrao")
    if not check:
        return lookup
    conflict = F.col("marca_padrao") != F.col("_other")
    stats = grouped.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(conflict).alias("n_conflicts"),
        F.min(F.when(conflict, F.col("marca_key"))).alias("example"),
    ).first()
    if stats["n_conflicts"]:
        raise AliasConflictError(
            f"{stats['n_conflicts']} brand alias key(s) with conflicting targets, e.g. {stats['example']!r}"
        )
    limit = max_rows if max_rows is not None else max_broadcast_rows(aliases)
    return F.broadcast(lookup) if stats["n_keys"] <= limit else lookup
