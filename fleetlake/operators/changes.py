"""What a new delivery would change, told before it replaces the old one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_small


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Brand and model keys that only one of two catalogs has: ``added`` if
    only the new one, ``removed`` if only the old one. Keys without a brand
    are ignored."""
    keys = ["marca", "modelo_base"]
    both = old.select(*keys, F.lit(1).alias("side")).union(new.select(*keys, F.lit(2).alias("side"))).where("marca is not null")
    sides = both.groupBy(keys).agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low = high")
    return sides.select(*keys, F.when(F.col("low") == 2, "added").otherwise("removed").alias("change"))


def catalog_change_impact(valid_rows: DataFrame, months: Sequence[str], old_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Per month and model key that a new catalog adds or removes, the vehicles
    that would enter or leave the marts (0 when none).

    ``valid_rows`` are staged fleet rows fit for the marts; ``months`` lists
    all months to report, also those without such rows.
    """
    changed = changed_keys(old_keys, new_keys)
    fleet = valid_rows.withColumnRenamed("marca_padrao", "marca").select("mes_referencia", "marca", "modelo_base", "qtd_veiculos")
    fleet = join_small(fleet, changed.select("marca", "modelo_base"), ["marca", "modelo_base"], "left_semi")
    vehicles = fleet.groupBy("mes_referencia", "marca", "modelo_base").agg(F.sum("qtd_veiculos").cast("long").alias("vehicles"))
    listed = F.array(*map(F.lit, months)).cast("array<string>")
    return (
        changed.withColumn("mes_referencia", F.explode(listed))
        .join(vehicles, ["mes_referencia", "marca", "modelo_base"], "left")
        .select("mes_referencia", "marca", "modelo_base", "change", F.coalesce("vehicles", F.lit(0)).alias("vehicles"))
    )


def compare_records(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Records whose number differs between two deliveries, with both numbers.

    Records are equal if all ``columns`` are, NULL being equal to NULL. Copies
    are combined before the shuffle, so frequent records stay cheap.
    """
    sides = old.select(*columns, F.lit(1).alias("_old")).union(new.select(*columns, F.lit(0).alias("_old")))
    counts = sides.groupBy(*columns).agg(F.sum("_old").alias("records_before"), F.sum(1 - F.col("_old")).alias("records_after"))
    return counts.where("records_before <> records_after")
