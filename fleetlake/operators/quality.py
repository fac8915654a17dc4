"""Data checks on the marts. Each returns its violations: empty means pass.

``run_checks`` evaluates the ten standard checks per month with one
aggregation pass per mart plus one for the uniqueness check, instead of ten
separate scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.aggregates import weighted_coverage
from fleetlake.operators.joins import small_side
from fleetlake.functions.extract import YEAR_MAX, YEAR_MIN, parse_quantity

COVERAGE_FLOOR = 0.70
POWER_MIN = 20
POWER_MAX = 1000
NOT_NULL_COLUMNS = ("marca", "modelo_base", "ano", "qtd_veiculos")


def check_not_null(mart: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """Rows with a NULL in any of ``columns``, plus ``null_columns``: the names
    of the NULL ones, in order, joined by ','."""
    any_null = None
    for c in columns:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return mart.where(any_null).withColumn("null_columns", names)


def out_of_range(c: str, lo=None, hi=None):
    """True when ``c`` is outside the inclusive bounds; NULL passes."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col(c) < lo)
    if hi is not None:
        cond = cond | (F.col(c) > hi)
    return F.col(c).isNotNull() & cond


def check_range(mart: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``column`` is outside [lo, hi] (either bound optional)."""
    return mart.where(out_of_range(column, lo, hi))


def check_ranges(municipal: DataFrame, consolidated: DataFrame) -> DataFrame:
    """The three range checks of the marts, one row per violation, with the
    offending value as a double."""

    def rows(df, check, column, lo, hi, geography):
        geo = [F.col("uf"), F.col("municipio")] if geography else [F.lit(None).cast("string")] * 2
        return check_range(df, column, lo, hi).select(
            F.lit(check).alias("check"),
            "marca",
            "modelo_base",
            "ano",
            "mes_referencia",
            geo[0].alias("uf"),
            geo[1].alias("municipio"),
            F.col(column).cast("double").alias("value"),
        )

    return (
        rows(municipal, "ano", "ano", YEAR_MIN, YEAR_MAX, True)
        .unionByName(rows(municipal, "qtd_veiculos", "qtd_veiculos", 1, None, True))
        .unionByName(rows(consolidated, "potencia_cv_mediana", "potencia_cv_mediana", POWER_MIN, POWER_MAX, False))
    )


def check_unique(df: DataFrame, cols) -> DataFrame:
    """Combinations of ``cols`` (NULLs equal) that occur more than once."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def below_floor(frota_com_spec, frota_total, floor: float):
    """Exact test of com/total < floor in decimals; no vehicle with the
    attribute counts as 0%."""
    ratio_below = frota_com_spec.cast("decimal(38,0)") < F.lit(str(floor)).cast("decimal(38,18)") * frota_total.cast(
        "decimal(38,0)"
    )
    return (frota_total > 0) & (frota_com_spec.isNull() | ratio_below)


def check_coverage(mart: DataFrame, floor: float = COVERAGE_FLOOR, attribute: str = "combustiveis") -> DataFrame:
    """Months whose vehicle-weighted coverage of ``attribute`` is below the
    floor (exactly the floor passes; months without vehicles pass)."""
    cov = weighted_coverage(mart, attribute)
    return cov.where(below_floor(F.col("frota_com_spec"), F.col("frota_total"), floor))


def check_relationship(child: DataFrame, parent: DataFrame, keys, parent_rows: int | None = None) -> DataFrame:
    """Distinct non-NULL key combinations of ``child`` missing from ``parent``."""
    present = child.select(*keys).where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)).distinct()
    renamed = parent.select(*[F.col(k).alias(f"_p_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_p_{k}")
        cond = c if cond is None else cond & c
    return present.join(small_side(renamed, rows=parent_rows), cond, "left_anti")


CHECKS = (
    (1, "municipal marca not null"),
    (2, "municipal modelo_base not null"),
    (3, "municipal ano not null"),
    (4, "municipal qtd_veiculos not null"),
    (5, "municipal ano between 1900 and 2027"),
    (6, "municipal qtd_veiculos at least 1"),
    (7, "consolidated qtd_veiculos not null"),
    (8, "consolidated marca, modelo_base, ano unique"),
    (9, "consolidated potencia_cv_mediana between 20 and 1000"),
    (10, "consolidated fuel coverage at least 70%"),
)


def run_checks(municipal: DataFrame, consolidated: DataFrame, floor: float = COVERAGE_FLOOR) -> DataFrame:
    """Failures of the ten mart checks, one row per check and month of the
    consolidated mart. For the uniqueness check failures count repeated key
    groups; for the coverage check they are 1 or 0."""
    m = municipal.groupBy("mes_referencia").agg(
        F.count_if(F.col("marca").isNull()).alias("c1"),
        F.count_if(F.col("modelo_base").isNull()).alias("c2"),
        F.count_if(F.col("ano").isNull()).alias("c3"),
        F.count_if(F.col("qtd_veiculos").isNull()).alias("c4"),
        F.count_if(out_of_range("ano", YEAR_MIN, YEAR_MAX)).alias("c5"),
        F.count_if(out_of_range("qtd_veiculos", 1, None)).alias("c6"),
    )
    c = consolidated.groupBy("mes_referencia").agg(
        F.count_if(F.col("qtd_veiculos").isNull()).alias("c7"),
        F.count_if(out_of_range("potencia_cv_mediana", POWER_MIN, POWER_MAX)).alias("c9"),
        F.sum("qtd_veiculos").alias("_total"),
        F.sum(F.when(F.col("combustiveis").isNotNull(), F.col("qtd_veiculos"))).alias("_with_fuel"),
    )
    dup = (
        check_unique(consolidated, ["mes_referencia", "marca", "modelo_base", "ano"])
        .groupBy("mes_referencia")
        .agg(F.count(F.lit(1)).alias("c8"))
    )
    c = c.withColumn("c10", below_floor(F.col("_with_fuel"), F.col("_total"), floor).cast("long"))
    wide = c.join(m, "mes_referencia", "left").join(dup, "mes_referencia", "left")
    names = F.create_map(*[x for cid, name in CHECKS for x in (F.lit(cid), F.lit(name))])
    long = wide.select(
        "mes_referencia",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(cid).alias("check_id"), F.coalesce(F.col(f"c{cid}"), F.lit(0)).cast("long").alias("failures"))
                    for cid, _ in CHECKS
                ]
            )
        ).alias("_c"),
    )
    return long.select(
        F.col("_c.check_id").cast("int").alias("check_id"),
        names[F.col("_c.check_id")].alias("check_name"),
        "mes_referencia",
        F.col("_c.failures").alias("failures"),
        (F.col("_c.failures") == 0).alias("passed"),
    )


class UnreadableNumberError(ValueError):
    """A strict run met fleet records whose quantity or year it cannot read."""


def unreadable_numbers(fleet: DataFrame) -> DataFrame:
    """Values of landed fleet records that a strict run must not pass: quantities
    that are no number or do not fit 64 bits, and all-digit years beyond 32
    bits. One row per month, field and value as stored, with its records."""
    quantity, year = F.col("qtd_veiculos"), F.col("ano_fabricacao")
    bad_quantity = (F.trim(quantity) != "") & parse_quantity(quantity).isNull()
    bad_year = year.rlike(r"^[0-9]+\z") & year.try_cast("int").isNull()
    values = F.array(
        F.when(bad_quantity, F.struct(F.lit("qtd_veiculos").alias("field"), quantity.alias("value"))),
        F.when(bad_year, F.struct(F.lit("ano_fabricacao").alias("field"), year.alias("value"))),
    )
    found = fleet.where(bad_quantity | bad_year).select("mes_referencia", F.explode(F.array_compact(values)).alias("found"))
    return found.groupBy("mes_referencia", "found.field", "found.value").agg(F.count("*").alias("n_records"))


def require_readable_numbers(fleet: DataFrame, named: int = 100) -> None:
    """Raises ``UnreadableNumberError`` if ``unreadable_numbers`` finds any value.
    The message names the ``named`` most frequent ones and counts all."""
    found = unreadable_numbers(fleet).persist()
    try:
        total = found.count()
        if total:
            order = [F.desc("n_records"), "mes_referencia", "field", "value"]
            rows = found.orderBy(order).limit(named).collect()
            listed = "; ".join(f"{r.mes_referencia} {r.field} {r.value!r} ({r.n_records} records)" for r in rows)
            raise UnreadableNumberError(f"{total} unreadable values: {listed}")
    finally:
        found.unpersist()
