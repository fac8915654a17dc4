"""The car catalog as fetched: one JSON document per fetch.

A document holds ``marcas``, a list of brands ``{codigo, nome}``, and
``modelos``, an object from brand code to its list of versions
``{codigo, nome}``. Flattening yields the catalog landing table: one row per
version with its brand code, brand name, version code and version name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.joins import small_side

ENTRY = T.StructType([T.StructField("codigo", T.StringType()), T.StructField("nome", T.StringType())])
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("marcas", T.ArrayType(ENTRY)),
        T.StructField("modelos", T.MapType(T.StringType(), T.ArrayType(ENTRY))),
    ]
)
CATALOG_COLUMNS = ("marca_codigo", "marca_nome", "modelo_codigo", "modelo_nome")


def read_catalog(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Parses each document with the fixed nested schema. Numeric codes are
    kept as their decimal text; a missing field is NULL; order is kept."""
    parsed = F.from_json(F.col(body_col), CATALOG_SCHEMA)
    return docs.select("fetch_id", parsed.alias("_doc")).select(
        "fetch_id", F.col("_doc.marcas").alias("marcas"), F.col("_doc.modelos").alias("modelos")
    )


def read_catalog_files(spark, path: str) -> DataFrame:
    """Reads catalog JSON files (one document per file) with the fixed schema."""
    return spark.read.schema(CATALOG_SCHEMA).json(path, multiLine=True)


def latest_document(docs: DataFrame) -> DataFrame:
    """The document fetched last (ties: highest fetch_id)."""
    return docs.orderBy(F.desc("fetched_at"), F.desc("fetch_id")).limit(1)


def brand_names(catalog: DataFrame) -> DataFrame:
    """Brand code to name from ``marcas``: the later entry wins when a code
    repeats, and an empty name is NULL."""
    entries = catalog.select(F.posexplode("marcas").alias("_pos", "_brand"))
    return entries.groupBy(F.col("_brand.codigo").alias("marca_codigo")).agg(
        F.nullif(F.max_by("_brand.nome", "_pos"), F.lit("")).alias("marca_nome")
    )


def attach_brand_names(catalog: DataFrame) -> DataFrame:
    """One row per key of ``modelos``: its brand name (NULL when unknown or
    empty) and the number of versions listed under it."""
    lists = catalog.select(F.explode("modelos").alias("marca_codigo", "_versions"))
    names = small_side(brand_names(catalog))
    return lists.join(names, "marca_codigo", "left").select(
        "marca_codigo", "marca_nome", F.size("_versions").cast("long").alias("n_versions")
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One landing row per version entry of every ``modelos`` list.

    Empty lists and codes only in ``marcas`` give no rows; repeated versions
    stay; an empty version name becomes NULL, other text is kept as given.
    """
    versions = catalog.select(F.explode("modelos").alias("marca_codigo", "_versions")).select(
        "marca_codigo", F.inline("_versions")
    )
    names = small_side(brand_names(catalog))
    return versions.join(names, "marca_codigo", "left").select(
        "marca_codigo",
        "marca_nome",
        F.col("codigo").alias("modelo_codigo"),
        F.nullif(F.col("nome"), F.lit("")).alias("modelo_nome"),
    )


def write_catalog(versions: DataFrame, dest: str) -> None:
    """Replaces the landed catalog table."""
    versions.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(dest)


def read_landed_catalog(spark, dest: str) -> DataFrame:
    schema = "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string"
    return spark.read.schema(schema).parquet(dest)
