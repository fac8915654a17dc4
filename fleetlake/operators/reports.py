"""Reports on how much of the fleet the catalog and the aliases capture.

Each report needs both all fleet rows and the rows the whitelist keeps, so
rows are tagged with a broadcast left join against the distinct catalog keys
and summed in one pass, rather than scanning the fleet twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.aggregates import global_rank, pct_1dp
from fleetlake.operators.joins import small_side, tag_catalog_match, whitelist_reject
from fleetlake.plans.layers import filter_valid_rows


def _valid():
    return F.col("marca_padrao").isNotNull() & F.col("ano").isNotNull() & (F.col("qtd_veiculos") > 0)


def classification_report(staged: DataFrame, catalog_keys: DataFrame, control_total: int, keys_rows: int | None = None) -> DataFrame:
    """Per month: vehicles in the dump, vehicles classified as cars, and the
    cars' share of an official total and of the dump, in percent."""
    if control_total <= 0:
        raise ValueError("control_total must be positive")
    tagged = tag_catalog_match(staged, catalog_keys, keys_rows=keys_rows)
    car_qty = F.when(_valid() & F.col("in_catalog"), F.col("qtd_veiculos"))
    sums = tagged.groupBy("mes_referencia").agg(
        F.coalesce(F.sum("qtd_veiculos"), F.lit(0)).cast("long").alias("raw_vehicles"),
        F.coalesce(F.sum(car_qty), F.lit(0)).cast("long").alias("car_vehicles"),
    )
    return sums.select(
        "mes_referencia",
        "raw_vehicles",
        "car_vehicles",
        pct_1dp("car_vehicles", F.lit(control_total), 10).alias("pct_of_official"),
        pct_1dp("car_vehicles", "raw_vehicles", 10).alias("car_share_pct"),
    )


def whitelist_loss_by_brand(staged: DataFrame, catalog_keys: DataFrame, keys_rows: int | None = None) -> DataFrame:
    """Per month and standard brand: valid vehicles, those the whitelist keeps
    as cars, and those lost."""
    tagged = tag_catalog_match(filter_valid_rows(staged), catalog_keys, keys_rows=keys_rows)
    sums = tagged.groupBy("mes_referencia", "marca_padrao").agg(
        F.sum("qtd_veiculos").cast("long").alias("valid_vehicles"),
        F.coalesce(F.sum(F.when(F.col("in_catalog"), F.col("qtd_veiculos"))), F.lit(0)).cast("long").alias("car_vehicles"),
    )
    return sums.withColumn("lost_vehicles", F.col("valid_vehicles") - F.col("car_vehicles"))


def unmatched_report(staged: DataFrame, catalog_keys: DataFrame, keys_rows: int | None = None) -> DataFrame:
    """Spellings with vehicles that the whitelist drops, unknown brands
    included, ranked by vehicles: candidates for new aliases.

    The ranking is global but distributed (range-partitioned sort plus
    per-partition offsets), so no single task sees every group.
    """
    missed = whitelist_reject(staged.where(F.col("qtd_veiculos") > 0), catalog_keys, keys_rows=keys_rows)
    groups = missed.groupBy("marca_bruta", "modelo_base").agg(
        F.max("marca_padrao").alias("marca_padrao"),
        F.sum("qtd_veiculos").cast("long").alias("vehicles"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    ranked = global_rank(
        groups,
        [F.desc("vehicles"), F.asc_nulls_first("marca_bruta"), F.asc_nulls_first("modelo_base")],
    )
    return ranked.select("marca_bruta", "modelo_base", "marca_padrao", "vehicles", "n_rows", "rank")


def brand_mapping_audit(staged: DataFrame) -> DataFrame:
    """Each raw brand of the fleet (NULL is one value), its standard brand,
    rows and vehicles."""
    return staged.groupBy("marca_bruta").agg(
        F.max("marca_padrao").alias("marca_padrao"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("qtd_veiculos"), F.lit(0)).cast("long").alias("vehicles"),
    )


def alias_targets_missing_catalog(
    aliases: DataFrame, specs: DataFrame, staged: DataFrame, specs_rows: int | None = None
) -> DataFrame:
    """Standard brands of the alias table that equal no catalog brand key,
    with their spellings and the fleet vehicles they strand."""
    targets = aliases.groupBy("marca_padrao").agg(
        F.count_distinct("marca_bruta").cast("long").alias("n_spellings")
    )
    catalog_brands = specs.select(F.col("marca").alias("_brand")).distinct()
    # There are at most as many catalog brands as spec rows.
    brands = small_side(catalog_brands, rows=specs_rows)
    missing = targets.join(brands, F.col("marca_padrao") == F.col("_brand"), "left_anti")
    stranded = (
        staged.where(F.col("qtd_veiculos") > 0)
        .groupBy("marca_padrao")
        .agg(F.sum("qtd_veiculos").alias("vehicles"))
    )
    return missing.join(stranded, "marca_padrao", "left").select(
        "marca_padrao", "n_spellings", F.coalesce(F.col("vehicles"), F.lit(0)).cast("long").alias("vehicles")
    )
