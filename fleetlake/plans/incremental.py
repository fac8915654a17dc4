"""Keeps a stored consolidated mart up to date, computing only what changed.

Beside each version of the mart lie fingerprints of what it was made from: one
per month of the fleet and one per model of the catalog. A refresh compares
them with the present tables. Months with other records are computed anew; in
all other months only models whose catalog entries changed are. A version counts
once it is logged, which happens last, so a refresh that stops half-way leaves
the mart as it was and can be repeated.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.rules import RuleSet
from fleetlake.operators.aggregates import fleet_national, non_blank_models
from fleetlake.operators.joins import join_small
from fleetlake.plans.layers import CONSOLIDATED_COLUMNS, Layers, consolidate
from fleetlake.plans.refresh import CONSOLIDATED_SCHEMA
from fleetlake.sources.dump import FIELDS
from fleetlake.sources.storage import stored

MODEL = ("marca", "modelo_base")
_MART_COLUMNS = (*CONSOLIDATED_COLUMNS, "refreshed")


def _fingerprint(*columns: str) -> Column:
    """Aggregate: equal for equal bags of rows, in any order."""
    return F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).alias("fingerprint")


def _changed(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Keys whose fingerprint differs or that only one side has."""
    both = old.select(*keys, "fingerprint").union(new.select(*keys, "fingerprint"))
    return both.groupBy(*keys).agg(F.count("*").alias("n"), F.count_distinct("fingerprint").alias("kinds")).where("n = 1 or kinds > 1").select(*keys)


def _latest(spark: SparkSession, dest: str) -> str | None:
    """The folder of the last version that was written to its end."""
    try:
        log = spark.read.schema("number long, version string").parquet(os.path.join(dest, "log"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = log.agg(F.max_by("version", "number")).first()[0]
    return last and os.path.join(dest, last)


def _read_mart(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(f"{CONSOLIDATED_SCHEMA}, refreshed boolean").parquet(os.path.join(version, "mart")).select(*_MART_COLUMNS)


def refresh_mart(fleet: DataFrame, versions: DataFrame, aliases: DataFrame, dest: str, rules: RuleSet | str | None = None) -> DataFrame:
    """The consolidated mart of the given tables, stored below ``dest``.

    ``refreshed`` tells whether this refresh computed the row. The result
    equals a mart built from scratch. Changed aliases count as changes of
    every month. Without any change nothing is computed or written.
    """
    spark = fleet.sparkSession
    mapping = aliases.distinct().agg(_fingerprint("marca_bruta", "marca_padrao")).first()[0]
    layers = Layers(fleet, versions, aliases, rules)
    months = fleet.groupBy("mes_referencia").agg(_fingerprint(*FIELDS))
    months = months.withColumn("fingerprint", F.concat_ws("/", "fingerprint", F.lit(f"{mapping}/{layers.rules.name}")))
    months = stored(months, "month_fingerprints")
    models = non_blank_models(layers.stage_catalog).withColumnRenamed("marca_catalogo", "marca").groupBy(*MODEL).agg(_fingerprint("modelo_nome"))
    # Stored, so that the plans of the mart do not repeat the text rules behind the keys.
    models = stored(models, "model_fingerprints")
    old = _latest(spark, dest)
    kept = None
    if old:
        known_months, known_models = (spark.read.parquet(os.path.join(old, name)) for name in ("months", "models"))
        changed_months = [r[0] for r in _changed(known_months, months, "mes_referencia").collect()]
        changed_models = stored(_changed(known_models, models, *MODEL).where("marca is not null"), "changed_models")
        some_models = not changed_models.isEmpty()
        unchanged = _read_mart(spark, old).withColumn("refreshed", F.lit(False))
        if not changed_months and not some_models:
            return unchanged
        in_changed_month = F.col("mes_referencia").isin(changed_months)
        kept = join_small(unchanged.where(~in_changed_month), changed_models, list(MODEL), "left_anti")
        if not some_models:
            # Only the changed months need to be read.
            layers = Layers(fleet.where(in_changed_month), versions, aliases, rules)
        cars = layers.cars.withColumnRenamed("marca_padrao", "marca")
        affected = join_small(cars.where(~in_changed_month), changed_models, list(MODEL), "left_semi")
        cars = cars.where(in_changed_month).unionByName(affected) if some_models else cars
    else:
        cars = layers.cars.withColumnRenamed("marca_padrao", "marca")
    computed = consolidate(fleet_national(cars), layers.specs, layers.specs_rows).withColumn("refreshed", F.lit(True)).select(*_MART_COLUMNS)
    mart = computed.unionByName(kept) if kept is not None else computed
    name = f"version-{uuid.uuid4().hex}"
    version = os.path.join(dest, name)
    mart.write.partitionBy("mes_referencia").parquet(os.path.join(version, "mart"))
    months.write.parquet(os.path.join(version, "months"))
    models.write.parquet(os.path.join(version, "models"))
    log = os.path.join(dest, "log")
    number = spark.read.parquet(log).agg(F.max("number")).first()[0] + 1 if old else 0
    spark.createDataFrame([(number, name)], "number long, version string").coalesce(1).write.mode("append").parquet(log)
    return _read_mart(spark, version)
