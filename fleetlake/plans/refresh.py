"""Whole runs: build and publish every layer, land a month, refresh a month.

Writes are Parquet tables under a destination folder. Marts and the landing
table are partitioned by month and written with dynamic partition overwrite,
so a rerun replaces exactly the months it loads, also those that end up
empty, and leaves the others alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.aggregates import fleet_by_municipality, fleet_national
from fleetlake.operators.joins import whitelist_filter
from fleetlake.operators.quality import require_readable_numbers, run_checks
from fleetlake.plans.layers import CONSOLIDATED_COLUMNS, Layers, alias_lookup, consolidate, filter_valid_rows
from fleetlake.sources import catalog as catalog_src
from fleetlake.sources import dump as dump_src
from fleetlake.sources.storage import replace_months

MUNICIPAL_COLUMNS = ("marca", "modelo_base", "ano", "uf", "municipio", "qtd_veiculos", "mes_referencia")
MUNICIPAL_SCHEMA = (
    "marca string, modelo_base string, ano int, uf string, municipio string, "
    "qtd_veiculos bigint, mes_referencia string"
)
CONSOLIDATED_SCHEMA = (
    "marca string, modelo_base string, ano int, qtd_veiculos bigint, motores string, "
    "combustiveis string, potencia_cv_mediana double, mes_referencia string"
)
CHECKS_SCHEMA = "check_id int, check_name string, failures bigint, passed boolean, mes_referencia string"

# Names under which the layers are exposed to SQL.
VIEW_NAMES = {
    "stage_fleet": "staged_fleet",
    "stage_catalog": "staged_catalog",
    "summarize_specs": "catalog_specs",
    "select_cars": "car_fleet",
    "fleet_by_municipality": "municipal_mart",
    "consolidated_mart": "consolidated_mart",
}


def read_by_month(spark: SparkSession, dest: str, schema: str, columns) -> DataFrame:
    return spark.read.schema(schema).parquet(dest).select(*columns)


def replace_table(df: DataFrame, dest: str) -> None:
    """Replaces the whole table at ``dest``, partitioned by month."""
    df.write.mode("overwrite").partitionBy("mes_referencia").parquet(dest)


def publish_marts(
    municipal_rows: DataFrame, specs: DataFrame, dest: str, *, months: list[str] | None = None, specs_rows: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Writes the municipal mart, then the consolidated mart from the stored
    municipal one (reusing the finer aggregate instead of re-reading the
    fleet), and returns both as read back. With ``months``, only those months
    are replaced, else the whole tables."""
    spark = municipal_rows.sparkSession
    municipal_dir = os.path.join(dest, "municipal_mart")
    consolidated_dir = os.path.join(dest, "consolidated_mart")

    def write(df: DataFrame, to: str) -> None:
        replace_table(df, to) if months is None else replace_months(df, months, to)

    write(municipal_rows.select(*MUNICIPAL_COLUMNS), municipal_dir)
    municipal = read_by_month(spark, municipal_dir, MUNICIPAL_SCHEMA, MUNICIPAL_COLUMNS)
    consolidated = consolidate(fleet_national(municipal), specs, specs_rows)
    write(consolidated.select(*CONSOLIDATED_COLUMNS), consolidated_dir)
    return municipal, read_by_month(spark, consolidated_dir, CONSOLIDATED_SCHEMA, CONSOLIDATED_COLUMNS)


def expose_layers(layers: Layers, municipal: DataFrame, consolidated: DataFrame) -> dict[str, str]:
    """Registers staging and intermediate layers and both marts as temporary
    views for SQL; returns layer name to view name."""
    frames = {
        "stage_fleet": layers.stage_fleet,
        "stage_catalog": layers.stage_catalog,
        "summarize_specs": layers.specs,
        "select_cars": layers.cars,
        "fleet_by_municipality": municipal,
        "consolidated_mart": consolidated,
    }
    for layer, frame in frames.items():
        frame.createOrReplaceTempView(VIEW_NAMES[layer])
    return dict(VIEW_NAMES)


def publish_layers(layers: Layers, dest: str) -> DataFrame:
    """Stores both marts as tables (Parquet, registered in the session
    catalog) and exposes the other layers as views. Returns one row per
    published object: layer, SQL name, kind and location."""
    spark = layers.fleet.sparkSession
    municipal, consolidated = publish_marts(layers.municipal, layers.specs, dest, specs_rows=layers.specs_rows)
    views = expose_layers(layers, municipal, consolidated)
    rows = []
    for layer, name in views.items():
        location = None
        kind = "view"
        if layer in ("fleet_by_municipality", "consolidated_mart"):
            kind = "table"
            location = os.path.join(dest, name)
            table = f"{name}_table"
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.catalog.createTable(table, path=location, source="parquet")
            spark.catalog.recoverPartitions(table)
            name = table
        rows.append((layer, name, kind, location))
    return spark.createDataFrame(rows, "layer string, sql_name string, kind string, location string")


def transform_marts(layers: Layers, dest: str) -> DataFrame:
    """Builds every layer, writes both marts, exposes the rest to SQL, and
    reports each layer's row count and vehicle total.

    Row counts and totals of the fleet layers are observed while the
    municipal mart is written, so the fleet is read once.
    """
    spark = layers.fleet.sparkSession
    staged_obs = Observation("stage_fleet")
    cars_obs = Observation("select_cars")
    metrics = (F.count(F.lit(1)).alias("n_rows"), F.sum("qtd_veiculos").alias("vehicles"))
    staged = layers.stage_fleet.observe(staged_obs, *metrics)
    keys_rows = layers.specs_rows
    cars = whitelist_filter(filter_valid_rows(staged), layers.catalog_keys, keys_rows=keys_rows).observe(cars_obs, *metrics)
    municipal, consolidated = publish_marts(
        fleet_by_municipality(cars), layers.specs, dest, specs_rows=keys_rows
    )
    expose_layers(layers, municipal, consolidated)

    def table_stats(df):
        row = df.agg(*metrics).first()
        return row["n_rows"], row["vehicles"]

    stats = [
        ("stage_fleet", staged_obs.get["n_rows"], staged_obs.get["vehicles"]),
        ("stage_catalog", layers.stage_catalog.count(), None),
        ("summarize_specs", layers.specs_rows, None),
        ("select_cars", cars_obs.get["n_rows"], cars_obs.get["vehicles"]),
        ("fleet_by_municipality", *table_stats(municipal)),
        ("consolidated_mart", *table_stats(consolidated)),
    ]
    return spark.createDataFrame(
        [(name, int(n), None if v is None else int(v)) for name, n, v in stats],
        "layer string, n_rows bigint, vehicles bigint",
    )


def months_of(files: DataFrame) -> list[str]:
    """The months of a list of files: one value per monthly delivery."""
    return sorted(row[0] for row in files.select("mes_referencia").distinct().collect())


def land_dump(files: DataFrame, lines: DataFrame, landing_dir: str, report_dir: str | None = None) -> DataFrame:
    """Lands the listed files' records (replacing their months only) and, when
    asked, writes the per-file line, landed and dropped counts. The lines are
    split once; the counts come from the landing table read back."""
    loaded = months_of(files)
    parsed = dump_src.parse_landing(lines, files)
    dump_src.write_landing(dump_src.landing_records(parsed), landing_dir, loaded)
    landing = dump_src.read_landing(files.sparkSession, landing_dir)
    if report_dir:
        landed = landing.where(F.col("mes_referencia").isin(loaded)).select("file_id")
        replace_months(dump_src.counts_from_landing(lines, files, landed), loaded, report_dir)
    return landing


def land_catalog(docs: DataFrame, dest: str) -> DataFrame:
    """Flattens the latest catalog document and replaces the landed catalog."""
    versions = catalog_src.flatten_catalog(catalog_src.read_catalog(catalog_src.latest_document(docs)))
    catalog_src.write_catalog(versions, dest)
    return catalog_src.read_landed_catalog(docs.sparkSession, dest)


def monthly_refresh(files: DataFrame, lines: DataFrame, docs: DataFrame, aliases: DataFrame, dest: str, rules=None, strict: bool = False) -> DataFrame:
    """One full run: land all dump files and the catalog, build the layers of
    the months being loaded, write both marts and the ten-check report, and
    return the consolidated mart. Conflicting aliases fail the run before anything is written; a
    failing check is reported but does not alter the marts. A ``strict`` run also
    fails before it writes anything if a quantity or year cannot be read."""
    spark = files.sparkSession
    alias_lookup(aliases, rules)
    if strict:
        require_readable_numbers(dump_src.landing_records(dump_src.parse_landing(lines, files)))
    landing = land_dump(files, lines, os.path.join(dest, "landing", "fleet_landing"), os.path.join(dest, "landing", "ingest_report"))
    catalog = land_catalog(docs, os.path.join(dest, "landing", "catalog_landing"))
    months = months_of(files)
    fleet = landing.where(F.col("mes_referencia").isin(months))
    layers = Layers(fleet.select(*dump_src.FIELDS, "mes_referencia"), catalog, aliases, rules)
    municipal, consolidated = publish_marts(
        layers.municipal, layers.specs, os.path.join(dest, "marts"), months=months, specs_rows=layers.specs_rows
    )
    loaded = (mart.where(F.col("mes_referencia").isin(months)) for mart in (municipal, consolidated))
    replace_months(run_checks(*loaded), months, os.path.join(dest, "reports", "checks"))
    return read_by_month(spark, os.path.join(dest, "marts", "consolidated_mart"), CONSOLIDATED_SCHEMA, CONSOLIDATED_COLUMNS)


def reload_month(files: DataFrame, lines: DataFrame, landing_dir: str, month: str) -> DataFrame:
    """Lands ``month`` again from all its files into an existing landing
    table, replacing that month only; other months are untouched and a rerun
    gives the same rows."""
    month_files = files.where(F.col("mes_referencia") == month)
    return land_dump(month_files, lines, landing_dir)
