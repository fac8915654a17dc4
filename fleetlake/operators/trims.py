"""Catalog specs for each registered text, where the mart merges all trims of a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.extract import extract_engine
from fleetlake.functions.text import normalize_text
from fleetlake.operators.aggregates import distinct_sorted_list, median_power, non_blank_models
from fleetlake.operators.joins import join_small
from fleetlake.sources.storage import stored


def _named_words(text: str):
    """Distinct words that hold a letter."""
    return F.array_distinct(F.filter(F.split(text, " "), lambda w: w.rlike("[A-Z]")))


def specs_by_trim(cars: DataFrame, staged_catalog: DataFrame) -> DataFrame:
    """Car vehicles per month, registered text and year, with the specs of the
    catalog versions that fit the text best.

    Of a model's versions, those with the text's engine size stay if there are
    any, and of these the ones that share the most words with the text. Each
    distinct text is compared once, and only with versions of its own model.
    """
    keys = ["mes_referencia", "marca_modelo_raw", "marca_padrao", "modelo_norm", "modelo_base", "ano"]
    fleet = stored(cars.groupBy(keys).agg(F.sum("qtd_veiculos").cast("long").alias("qtd_veiculos")), "fleet_by_text")
    texts = fleet.select("marca_modelo_raw", F.col("marca_padrao").alias("marca"), "modelo_base", "modelo_norm").distinct()
    texts = texts.withColumns({"engine": extract_engine("marca_modelo_raw"), "words": _named_words("modelo_norm")})
    # Repeated versions are compared once and counted.
    versions = non_blank_models(staged_catalog).withColumnRenamed("marca_catalogo", "marca")
    versions = versions.groupBy("marca", "modelo_base", "modelo_nome", "motor", "potencia_cv", "combustivel").agg(F.count("*").alias("copies"))
    versions = versions.withColumn("version", normalize_text("modelo_nome")).withColumn("version_words", _named_words("version"))
    pairs = join_small(texts, versions, ["marca", "modelo_base"])
    rank = F.struct(F.coalesce(F.col("engine") == F.col("motor"), F.lit(False)), F.size(F.array_intersect("words", "version_words")))
    pairs = pairs.select("marca_modelo_raw", "motor", "potencia_cv", "combustivel", "copies", rank.alias("rank"))
    best = pairs.withColumn("best", F.max("rank").over(Window.partitionBy("marca_modelo_raw"))).where("rank = best")
    best = best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    specs = best.groupBy("marca_modelo_raw").agg(
        F.count("*").alias("n_versoes"),
        distinct_sorted_list("motor").alias("motores"),
        distinct_sorted_list("combustivel").alias("combustiveis"),
        median_power("potencia_cv").alias("potencia_cv_mediana"),
    )
    return fleet.join(specs, "marca_modelo_raw").select(
        "mes_referencia", "marca_modelo_raw", F.col("marca_padrao").alias("marca"), "modelo_base", "ano", "qtd_veiculos",
        "n_versoes", "motores", "combustiveis", "potencia_cv_mediana",
    )
