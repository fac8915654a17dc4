"""Factory tyre sizes, listed page by page, for the models of the fleet mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.rules import RuleSet
from fleetlake.functions.text import model_base, normalize_text
from fleetlake.operators.aggregates import distinct_sorted_list, weighted_coverage
from fleetlake.operators.joins import join_small

_SIZE = "([0-9]{3}/[0-9]{2}) *[Rr] *([0-9]{2})"


def tyre_sizes(pages: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """Sizes such as ``195/55 R16`` by normalised brand, model key and year,
    sorted and joined; models whose pages name no size are left out.

    The first size in a text counts, however it is spaced and whatever stands
    around it. Pages of one model and year are taken together.
    """
    texts = pages.select(normalize_text("marca").alias("_marca"), model_base("modelo", rules).alias("modelo_base"), "ano", F.explode("medidas").alias("text"))
    found = texts.where(F.col("text").rlike(_SIZE))
    size = F.concat_ws(" R", F.regexp_extract("text", _SIZE, 1), F.regexp_extract("text", _SIZE, 2))
    return found.groupBy("_marca", "modelo_base", "ano").agg(distinct_sorted_list(size).alias("pneus"))


def attach_tyre_sizes(mart: DataFrame, pages: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """The consolidated mart with ``pneus``, the tyre sizes of each brand, model
    and year (NULL when unknown). No row is lost or repeated."""
    sized = join_small(mart.withColumn("_marca", normalize_text("marca")), tyre_sizes(pages, rules), ["_marca", "modelo_base", "ano"], "left")
    return sized.select(*[c for c in mart.columns if c != "mes_referencia"], "pneus", "mes_referencia")


def tyre_coverage(mart: DataFrame) -> DataFrame:
    """Per month, how many vehicles have a known tyre size, and their share."""
    return weighted_coverage(mart, "pneus")
