"""Aggregations of the catalog and the fleet marts.

Catalog aggregates run over the small catalog. Fleet aggregates group the
large fleet; Spark combines partial sums on the map side before the shuffle,
so a hot key (one municipality or model holding a third of all rows) shrinks
to one partial row per task before it reaches the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.storage import shared_dir

MUNICIPAL_KEYS = ("marca", "modelo_base", "ano", "uf", "municipio", "mes_referencia")
NATIONAL_KEYS = ("marca", "modelo_base", "ano", "mes_referencia")


def non_blank_models(staged_catalog: DataFrame) -> DataFrame:
    """Catalog rows whose model key is neither NULL nor ''."""
    return staged_catalog.where(F.col("modelo_base").isNotNull() & (F.col("modelo_base") != ""))


def _catalog_groups(staged_catalog: DataFrame):
    return non_blank_models(staged_catalog).groupBy(
        F.col("marca_catalogo").alias("marca"), "modelo_base"
    )


def distinct_sorted_list(c: Column | str, sep: str = "; ") -> Column:
    """Aggregate: distinct non-NULL values sorted by code point and joined;
    NULL when there are none. The set is bounded by the value domain (engine
    sizes, fuel labels), not by the number of rows."""
    return F.nullif(F.array_join(F.array_sort(F.collect_set(c)), sep), F.lit(""))


def median_power(c: Column | str) -> Column:
    """Aggregate: exact median of non-NULL values, the mean of the two middle
    ones for an even count. Spark keeps one counter per distinct value, so
    memory is bounded by the distinct powers of a group."""
    return F.median(c)


def count_versions(staged_catalog: DataFrame) -> DataFrame:
    """Catalog rows per brand and model key, repeats included."""
    return _catalog_groups(staged_catalog).agg(F.count(F.lit(1)).alias("n_versoes"))


def distinct_spec_lists(staged_catalog: DataFrame) -> DataFrame:
    """Per brand and model key, the sorted distinct engines and fuels."""
    return _catalog_groups(staged_catalog).agg(
        distinct_sorted_list("motor").alias("motores"),
        distinct_sorted_list("combustivel").alias("combustiveis"),
    )


def median_power_by_model(staged_catalog: DataFrame) -> DataFrame:
    """Per brand and model key, the exact median power."""
    return _catalog_groups(staged_catalog).agg(
        median_power("potencia_cv").alias("potencia_cv_mediana")
    )


def summarize_specs(staged_catalog: DataFrame) -> DataFrame:
    """One row per catalog brand and model key: version count, engine list,
    fuel list and median power, in one aggregation."""
    return _catalog_groups(staged_catalog).agg(
        F.count(F.lit(1)).alias("n_versoes"),
        distinct_sorted_list("motor").alias("motores"),
        distinct_sorted_list("combustivel").alias("combustiveis"),
        median_power("potencia_cv").alias("potencia_cv_mediana"),
    )


def catalog_model_keys(staged_catalog: DataFrame) -> DataFrame:
    """The whitelist: distinct brand and model keys of the catalog."""
    return (
        non_blank_models(staged_catalog)
        .select(F.col("marca_catalogo").alias("marca"), "modelo_base")
        .distinct()
    )


def fleet_by_municipality(cars: DataFrame) -> DataFrame:
    """Vehicles by brand, model key, year, state, municipality and month."""
    return (
        cars.groupBy(F.col("marca_padrao").alias("marca"), "modelo_base", "ano", "uf", "municipio", "mes_referencia")
        .agg(F.sum("qtd_veiculos").cast("long").alias("qtd_veiculos"))
        .select(*MUNICIPAL_KEYS[:5], "qtd_veiculos", "mes_referencia")
    )


def fleet_national(fleet: DataFrame, brand_col: str = "marca") -> DataFrame:
    """Vehicles by brand, model key, year and month, without geography.

    Accepts the municipal mart or car rows (``brand_col='marca_padrao'``);
    sums are the same either way, and grouping car rows directly saves the
    second shuffle.
    """
    return (
        fleet.groupBy(F.col(brand_col).alias("marca"), "modelo_base", "ano", "mes_referencia")
        .agg(F.sum("qtd_veiculos").cast("long").alias("qtd_veiculos"))
        .select("marca", "modelo_base", "ano", "qtd_veiculos", "mes_referencia")
    )


def fleet_by_state(cars: DataFrame) -> DataFrame:
    """Per month, state and standard brand: car vehicles and the number of
    distinct model keys. Summed per model first, so the distinct count is a
    plain count over an already reduced table."""
    per_model = cars.groupBy("mes_referencia", "uf", F.col("marca_padrao").alias("marca"), "modelo_base").agg(
        F.sum("qtd_veiculos").alias("_qty")
    )
    return per_model.groupBy("mes_referencia", "uf", "marca").agg(
        F.sum("_qty").cast("long").alias("vehicles"), F.count(F.lit(1)).alias("n_models")
    )


def fleet_by_fuel_and_state(enriched_cars: DataFrame) -> DataFrame:
    """Per month, state and fuel list: car vehicles (a NULL fuel list is the
    group of models whose catalog names state no fuel)."""
    return enriched_cars.groupBy("mes_referencia", "uf", "combustiveis").agg(
        F.sum("qtd_veiculos").cast("long").alias("vehicles")
    )


# Age bands of the fleet, in years since manufacture: (label, lowest age).
AGE_BANDS = (("0-3", 0), ("4-10", 4), ("11-20", 11), ("21+", 21))


def snapshot_year(month_label: Column) -> Column:
    """The year of a snapshot label such as 'abril_2026'."""
    return F.regexp_extract(month_label, r"([0-9]{4})\z", 1).try_cast("int")


def fleet_age_profile(national: DataFrame) -> DataFrame:
    """Per month and brand: car vehicles by age band, age being the snapshot
    year minus the year of manufacture (0 when the model year is ahead)."""
    age = F.greatest(snapshot_year(F.col("mes_referencia")) - F.col("ano"), F.lit(0))
    band = None
    for label, lowest in reversed(AGE_BANDS):
        band = F.when(age >= lowest, F.lit(label)) if band is None else band.when(age >= lowest, F.lit(label))
    return national.groupBy("mes_referencia", "marca", band.alias("age_band")).agg(
        F.sum("qtd_veiculos").cast("long").alias("vehicles")
    )


#: Month names as they appear in snapshot labels, in calendar order.
MONTH_NAMES = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)


def fleet_monthly_change(national: DataFrame) -> DataFrame:
    """Each fleet's vehicles against the latest earlier month of the mart.

    Fleets that appear or vanish count 0 on the side where they are absent. The
    first month has nothing to compare with and is left out.
    """
    name = F.substring_index("mes_referencia", "_", 1)
    order = F.substring_index("mes_referencia", "_", -1).cast("int") * 12 + F.array_position(F.array(*map(F.lit, MONTH_NAMES)), name)
    # One row per month, so its window is small however large the fleet is.
    months = national.select("mes_referencia").distinct().withColumn("earlier", F.lag("mes_referencia").over(Window.orderBy(order)))
    months = months.where("earlier is not null")
    fleet = national.select("mes_referencia", "marca", "modelo_base", "ano", "qtd_veiculos")
    now = fleet.join(months.select("mes_referencia"), "mes_referencia")
    now = now.withColumn("vehicles", F.col("qtd_veiculos")).withColumn("previous_vehicles", F.lit(0))
    before = fleet.withColumnRenamed("mes_referencia", "earlier").join(months, "earlier")
    before = before.withColumn("vehicles", F.lit(0)).withColumn("previous_vehicles", F.col("qtd_veiculos"))
    columns = ["mes_referencia", "marca", "modelo_base", "ano"]
    both = now.select(*columns, "vehicles", "previous_vehicles").union(before.select(*columns, "vehicles", "previous_vehicles"))
    summed = both.groupBy(*columns).agg(*(F.sum(c).cast("long").alias(c) for c in ("vehicles", "previous_vehicles")))
    return summed.withColumn("change", F.col("vehicles") - F.col("previous_vehicles"))


def pct_1dp(num: Column | str, den: Column | str, precision: int = 5) -> Column:
    """100 * num / den rounded to one decimal, halves away from zero, computed
    exactly in integers; NULL when den is 0 or either is NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    # Tenths of a percent, rounded: (2000|n| + |d|) / (2|d|) without its
    # remainder, which a division first rounded to a few decimals would lose.
    top, bottom = F.abs(n) * 2000 + F.abs(d), F.abs(d) * 2
    tenths = F.round((top - F.try_mod(top, bottom)) / F.nullif(bottom, F.lit(0)))
    signed = F.when((n < 0) != (d < 0), -tenths).otherwise(tenths)
    return F.when(d != 0, (signed.cast("decimal(38,0)") / 10).cast(f"decimal({precision},1)"))


def weighted_coverage(mart: DataFrame, attribute: str = "combustiveis") -> DataFrame:
    """Per month: total vehicles, vehicles whose ``attribute`` is present
    (NULL when none is) and their share in percent."""
    grouped = mart.groupBy("mes_referencia").agg(
        F.sum("qtd_veiculos").cast("long").alias("frota_total"),
        F.sum(F.when(F.col(attribute).isNotNull(), F.col("qtd_veiculos"))).cast("long").alias("frota_com_spec"),
    )
    return grouped.select(
        "mes_referencia", "frota_total", "frota_com_spec", pct_1dp("frota_com_spec", "frota_total").alias("cobertura_pct")
    )


SPEC_ATTRIBUTES = ("combustiveis", "motores", "potencia_cv_mediana")


def spec_coverage(mart: DataFrame, attributes=SPEC_ATTRIBUTES) -> DataFrame:
    """Per month and spec attribute: total vehicles, vehicles with that
    attribute present (0 when none) and the share in percent. One pass over
    the mart, then an unpivot of the per-month sums."""
    sums = mart.groupBy("mes_referencia").agg(
        F.sum("qtd_veiculos").cast("long").alias("frota_total"),
        *[
            F.coalesce(F.sum(F.when(F.col(a).isNotNull(), F.col("qtd_veiculos"))), F.lit(0)).cast("long").alias(a)
            for a in attributes
        ],
    )
    long = sums.unpivot(["mes_referencia", "frota_total"], list(attributes), "attribute", "frota_com_spec")
    return long.select(
        "mes_referencia",
        "attribute",
        "frota_total",
        "frota_com_spec",
        pct_1dp("frota_com_spec", "frota_total").alias("cobertura_pct"),
    )


def coverage_by_brand(mart: DataFrame) -> DataFrame:
    """Per month and brand: vehicles, and those with a fuel list, an engine
    list and a median power."""

    def with_(c):
        return F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("qtd_veiculos"))), F.lit(0)).cast("long")

    return mart.groupBy("mes_referencia", "marca").agg(
        F.sum("qtd_veiculos").cast("long").alias("vehicles"),
        with_("combustiveis").alias("with_fuel"),
        with_("motores").alias("with_engine"),
        with_("potencia_cv_mediana").alias("with_power"),
    )


def top_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total order, ranked 1..k.

    Planned as a window with a group limit: each task keeps only its local top
    ``k`` per group before the shuffle, so a huge group never reaches one task
    whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_fleets(mart: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the ``k`` largest brand/model/year fleets with fuels and
    median power; ties go to the smaller brand, model key, then year."""
    ranked = top_per_group(
        mart,
        ["mes_referencia"],
        [F.desc("qtd_veiculos"), F.asc("marca"), F.asc("modelo_base"), F.asc("ano")],
        k,
    )
    return ranked.select(
        "mes_referencia",
        F.col("rank").cast("int").alias("rank"),
        "marca",
        "modelo_base",
        "ano",
        "qtd_veiculos",
        "combustiveis",
        "potencia_cv_mediana",
    )


def global_rank(df: DataFrame, order_cols, rank_col: str = "rank") -> DataFrame:
    """Ranks all rows 1..n under a total order without a single-task window.

    The rows are range-partitioned and sorted (distributed), numbered inside
    each partition, and materialised with a reliable checkpoint so both uses
    below see the same rows. A per-partition count (one row per partition)
    then gives each partition's offset.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_rid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = (F.col("_rid") / F.lit(1 << 33)).cast("long")
    counts = ordered.select(part.alias("_part")).groupBy("_part").count()
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_rid") - F.col("_part") * F.lit(1 << 33)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local + 1).cast("int"))
        .drop("_rid", "_part", "_offset")
    )
