"""Equi-joins of the large fleet against small lookups.

Every lookup here (aliases, catalog keys, catalog specs, the dump file list) is
far smaller than the fleet, so the fleet is never shuffled for a join: the
lookup is broadcast. A broadcast is only requested after the lookup's row count
was checked against a bound; above it the join is left to the planner, which
then shuffles both sides (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_KEY = "fleetlake.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_KEY, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def small_side(df: DataFrame, max_rows: int | None = None, *, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Counting runs one job over the lookup, which is small by construction; the
    bound is what makes the broadcast safe when an input grows unexpectedly.
    A caller that already counted the lookup passes ``rows`` instead.
    """
    limit = max_rows if max_rows is not None else max_broadcast_rows(df)
    n = rows if rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """``big`` joined to a lookup, broadcasting the lookup when its size allows."""
    return big.join(small_side(small, max_rows), on, how)


def map_brand_aliases(staged: DataFrame, lookup: DataFrame, brand_col: str = "marca_bruta") -> DataFrame:
    """Adds ``marca_padrao``: the lookup's target for the raw brand, NULL when
    unknown. The lookup has one row per key, so rows are never multiplied; it
    is used as given (``load_brand_aliases`` marks it for broadcast after
    checking its size)."""
    lk = lookup.select(F.col("marca_key").alias("_alias_key"), "marca_padrao")
    joined = staged.join(lk, F.col(brand_col) == F.col("_alias_key"), "left")
    return joined.drop("_alias_key")


def _key_condition(left_brand: str, left_model: str):
    return (F.col(left_brand) == F.col("_wl_marca")) & (F.col(left_model) == F.col("_wl_modelo"))


def _keys(catalog_keys: DataFrame) -> DataFrame:
    return catalog_keys.select(
        F.col("marca").alias("_wl_marca"), F.col("modelo_base").alias("_wl_modelo")
    )


def whitelist_filter(
    staged: DataFrame,
    catalog_keys: DataFrame,
    brand_col: str = "marca_padrao",
    model_col: str = "modelo_base",
    keys_rows: int | None = None,
) -> DataFrame:
    """Rows whose brand and model key are in the catalog key set, each once
    (a left semi join); NULL keys never match."""
    keys = small_side(_keys(catalog_keys), rows=keys_rows)
    return staged.join(keys, _key_condition(brand_col, model_col), "left_semi")


def whitelist_reject(
    staged: DataFrame,
    catalog_keys: DataFrame,
    brand_col: str = "marca_padrao",
    model_col: str = "modelo_base",
    keys_rows: int | None = None,
) -> DataFrame:
    """Rows the whitelist does not keep (a left anti join), NULL keys included."""
    keys = small_side(_keys(catalog_keys), rows=keys_rows)
    return staged.join(keys, _key_condition(brand_col, model_col), "left_anti")


def tag_catalog_match(
    staged: DataFrame,
    catalog_keys: DataFrame,
    brand_col: str = "marca_padrao",
    model_col: str = "modelo_base",
    keys_rows: int | None = None,
) -> DataFrame:
    """Adds boolean ``in_catalog`` without dropping rows, so one pass can sum
    both all rows and the rows the whitelist keeps. Keys are distinct, so the
    left join never multiplies rows."""
    keys = small_side(_keys(catalog_keys).withColumn("_wl_hit", F.lit(True)), rows=keys_rows)
    joined = staged.join(keys, _key_condition(brand_col, model_col), "left")
    return joined.withColumn("in_catalog", F.coalesce(F.col("_wl_hit"), F.lit(False))).drop(
        "_wl_marca", "_wl_modelo", "_wl_hit"
    )


def enrich_specs(
    df: DataFrame,
    specs: DataFrame,
    brand_col: str = "marca",
    model_col: str = "modelo_base",
    spec_cols=("motores", "combustiveis", "potencia_cv_mediana"),
    specs_rows: int | None = None,
) -> DataFrame:
    """Attaches the spec columns of the catalog row with the same brand and
    model key (NULL when none); every year of a model gets the same specs."""
    lk = small_side(
        specs.select(
            F.col("marca").alias("_sp_marca"), F.col("modelo_base").alias("_sp_modelo"), *spec_cols
        ),
        rows=specs_rows,
    )
    cond = (F.col(brand_col) == F.col("_sp_marca")) & (F.col(model_col) == F.col("_sp_modelo"))
    return df.join(lk, cond, "left").drop("_sp_marca", "_sp_modelo")
