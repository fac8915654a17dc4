"""Runnable jobs: each takes a session and a folder of Parquet tables.

The folder holds ``fleet_records``, ``catalog_versions``, ``brand_aliases``,
``dump_files``, ``dump_lines`` and ``catalog_docs``, for some jobs also
``dump_deliveries`` or ``tyre_pages``. Every job reads them
whole and returns a DataFrame; jobs that publish tables write them under the
shared folder of the session (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import extract, text
from fleetlake.functions.rules import CORRECTED
from fleetlake.operators import aggregates as agg
from fleetlake.operators import changes, profile, quality, recovery, reports, trims, tyres
from fleetlake.operators.joins import enrich_specs as attach_specs
from fleetlake.operators.joins import join_small
from fleetlake.operators.joins import whitelist_filter as keep_catalog_models
from fleetlake.plans import refresh
from fleetlake.plans.layers import STAGED_FLEET_COLUMNS, Layers, alias_lookup
from fleetlake.plans.layers import stage_catalog as stage_versions
from fleetlake.sources import catalog as catalog_src
from fleetlake.sources import dump as dump_src
from fleetlake.sources.aliases import alias_conflicts as find_alias_conflicts
from fleetlake.sources.delivered import land_delivered, read_zipped_deliveries
from fleetlake.sources.storage import job_dir, read_table, run_dir, table_id

# The official national total of cars and light commercial vehicles that the
# classification report compares against by default (April 2026 figure).
OFFICIAL_FLEET_TOTAL = 82_900_000
DEFAULT_RELOAD_MONTH = "abril_2026"


def _layers(spark: SparkSession, tables_dir: str, rules=None) -> Layers:
    return Layers(
        read_table(spark, tables_dir, "fleet_records"),
        read_table(spark, tables_dir, "catalog_versions"),
        read_table(spark, tables_dir, "brand_aliases"),
        rules,
    )


def _distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct non-NULL values of the given columns together, as ``value``."""
    out = None
    for c in columns:
        part = df.select(F.col(c).alias("value")).where(F.col("value").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _version_names(spark, tables_dir) -> DataFrame:
    return _distinct_values(read_table(spark, tables_dir, "catalog_versions"), "modelo_nome")


def _fleet(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "fleet_records")


def _dump(spark, tables_dir):
    return read_table(spark, tables_dir, "dump_files"), read_table(spark, tables_dir, "dump_lines")


# Text and value functions over the distinct values of a column.


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct municipality and brand/model text with its normalised join key."""
    values = _distinct_values(_fleet(spark, tables_dir), "municipio", "marca_modelo")
    return values.select("value", text.normalize_text("value").alias("normalized"))


def split_brand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct brand/model text split at the first '/' into normalised prefix and remainder."""
    values = _distinct_values(_fleet(spark, tables_dir), "marca_modelo")
    prefix, rest = text.split_brand_model("value")
    return values.select(F.col("value").alias("marca_modelo"), prefix.alias("prefix"), rest.alias("rest"))


def resolve_import_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct brand/model text with its raw brand and normalised model, import markers resolved."""
    values = _distinct_values(_fleet(spark, tables_dir), "marca_modelo")
    prefix, rest = text.split_brand_model("value")
    halves = values.select("value", prefix.alias("_p"), rest.alias("_r"))
    brand, model = text.resolve_import_prefix("_p", "_r")
    return halves.select(F.col("value").alias("marca_modelo"), brand.alias("marca_bruta"), model.alias("modelo_norm"))


def rewrite_compounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name, normalised, with compound model names rewritten."""
    return _version_names(spark, tables_dir).select("value", text.rewrite_compounds("value").alias("rewritten"))


def model_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its one- or two-word model key."""
    return _version_names(spark, tables_dir).select("value", text.model_base("value").alias("modelo_base"))


def model_base_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its model key under the corrected rules."""
    return _version_names(spark, tables_dir).select("value", text.model_base("value", CORRECTED).alias("modelo_base"))


def parse_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct year-of-manufacture text with its year, or NULL when not a valid year."""
    values = _distinct_values(_fleet(spark, tables_dir), "ano_fabricacao")
    return values.select(F.col("value").alias("ano_fabricacao"), extract.parse_year("value").alias("ano"))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct vehicle-count text with its whole count, halves away from zero."""
    values = _distinct_values(_fleet(spark, tables_dir), "qtd_veiculos")
    return values.select(F.col("value").alias("qtd_veiculos"), extract.parse_quantity("value").alias("qtd"))


def extract_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its engine displacement text."""
    return _version_names(spark, tables_dir).select("value", extract.extract_engine("value").alias("motor"))


def extract_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its power in metric hp."""
    return _version_names(spark, tables_dir).select("value", extract.extract_power("value").alias("potencia_cv"))


def classify_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its fuel label."""
    return _version_names(spark, tables_dir).select("value", extract.classify_fuel("value").alias("combustivel"))


def classify_fuel_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct catalog version name with its fuel label under the corrected rules."""
    return _version_names(spark, tables_dir).select(
        "value", extract.classify_fuel("value", CORRECTED).alias("combustivel")
    )


# Landing-table cleanup and the alias lookup.


def strip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet landing table with every field stripped of surrounding white space."""
    return dump_src.strip_fields(_fleet(spark, tables_dir))


def load_brand_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias lookup from normalised spelling to standard brand; fails on conflicting targets."""
    return alias_lookup(read_table(spark, tables_dir, "brand_aliases"))


def alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised alias spellings that point to more than one standard brand (empty is a pass)."""
    return find_alias_conflicts(read_table(spark, tables_dir, "brand_aliases"))


# Staging, intermediate layers and marts.


def stage_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fleet record cleaned and typed: raw and standard brand, model, model key, year, quantity."""
    return _layers(spark, tables_dir).stage_fleet


def stage_fleet_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged fleet under the corrected rules."""
    return _layers(spark, tables_dir, CORRECTED).stage_fleet


def stage_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog version row with brand key, model key, engine, power and fuel."""
    return _layers(spark, tables_dir).stage_catalog


def stage_catalog_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged catalog under the corrected rules."""
    return _layers(spark, tables_dir, CORRECTED).stage_catalog


def filter_blank_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged catalog rows that have a model key."""
    return agg.non_blank_models(_layers(spark, tables_dir).stage_catalog)


def count_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog version rows per brand and model key."""
    return agg.count_versions(_layers(spark, tables_dir).stage_catalog)


def distinct_spec_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct engines and fuels per brand and model key."""
    return agg.distinct_spec_lists(_layers(spark, tables_dir).stage_catalog)


def median_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median power per brand and model key."""
    return agg.median_power_by_model(_layers(spark, tables_dir).stage_catalog)


def summarize_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalog brand and model key: versions, engines, fuels, median power."""
    return _layers(spark, tables_dir).specs


def catalog_model_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitelist: distinct brand and model keys of the catalog."""
    return agg.catalog_model_keys(_layers(spark, tables_dir).stage_catalog)


def filter_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged fleet rows with a standard brand, a year and a positive quantity."""
    return _layers(spark, tables_dir).valid_rows


def whitelist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged fleet rows whose brand and model key the catalog knows."""
    layers = _layers(spark, tables_dir)
    return keep_catalog_models(layers.stage_fleet, layers.catalog_keys, keys_rows=layers.specs_rows)


def select_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid staged fleet rows that the catalog whitelist keeps as cars."""
    return _layers(spark, tables_dir).cars


def enrich_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car rows with the catalog specs of their brand and model key."""
    layers = _layers(spark, tables_dir)
    return attach_specs(layers.cars, layers.specs, brand_col="marca_padrao", specs_rows=layers.specs_rows).select(
        *STAGED_FLEET_COLUMNS, "motores", "combustiveis", "potencia_cv_mediana"
    )


def fleet_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipal mart: car vehicles by brand, model key, year, state, municipality, month."""
    return _layers(spark, tables_dir).municipal


def fleet_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles by brand, model key, year and month."""
    return _layers(spark, tables_dir).national


def consolidated_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated mart, written as a table that each run over the same
    input folder replaces."""
    dest = job_dir(spark, "consolidated_mart", table_id(tables_dir))
    layers = _layers(spark, tables_dir)
    refresh.replace_table(layers.consolidated, dest)
    return refresh.read_by_month(spark, dest, refresh.CONSOLIDATED_SCHEMA, refresh.CONSOLIDATED_COLUMNS)


def consolidated_mart_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated mart under the corrected rules."""
    return _layers(spark, tables_dir, CORRECTED).consolidated


def fleet_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles and distinct model keys per month, state and brand."""
    return agg.fleet_by_state(_layers(spark, tables_dir).cars)


def fleet_by_fuel_and_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles per month, state and fuel list."""
    layers = _layers(spark, tables_dir)
    enriched = attach_specs(
        layers.cars, layers.specs, brand_col="marca_padrao", spec_cols=("combustiveis",), specs_rows=layers.specs_rows
    )
    return agg.fleet_by_fuel_and_state(enriched)


def fleet_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles per month, brand and age band."""
    return agg.fleet_age_profile(_layers(spark, tables_dir).national)


def fleet_by_engine_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles per month, brand and engine list, for displacement-mix questions."""
    mart = _layers(spark, tables_dir).consolidated
    return mart.groupBy("mes_referencia", "marca", "motores").agg(F.sum("qtd_veiculos").cast("long").alias("vehicles"))


def fleet_monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each brand, model and year fleet changed since the month before."""
    return agg.fleet_monthly_change(_layers(spark, tables_dir).national)


def top_fleets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest brand/model/year fleets of each month, with fuels and median power."""
    return agg.top_fleets(_layers(spark, tables_dir).consolidated, 20)


# Coverage, checks and reports.


def weighted_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, vehicle-weighted share of the consolidated mart that has a fuel list."""
    return agg.weighted_coverage(_layers(spark, tables_dir).consolidated)


def spec_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and spec (fuels, engines, median power), the vehicle-weighted coverage."""
    return agg.spec_coverage(_layers(spark, tables_dir).consolidated)


def coverage_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and brand, car vehicles and those with fuels, engines and median power."""
    return agg.coverage_by_brand(_layers(spark, tables_dir).consolidated)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal mart rows with a NULL key or quantity, naming the NULL columns."""
    return quality.check_not_null(_layers(spark, tables_dir).municipal)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart values outside their allowed ranges: year, quantity, median power."""
    return quality.check_ranges(*_layers(spark, tables_dir).marts())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated brand, model key and year combinations of the consolidated mart per month."""
    return quality.check_unique(
        _layers(spark, tables_dir).consolidated, ["mes_referencia", "marca", "modelo_base", "ano"]
    )


def check_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose vehicle-weighted fuel coverage is below 70%."""
    return quality.check_coverage(_layers(spark, tables_dir).consolidated, quality.COVERAGE_FLOOR)


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and model keys of the municipal mart with no catalog spec row."""
    layers = _layers(spark, tables_dir)
    return quality.check_relationship(layers.municipal, layers.specs, ["marca", "modelo_base"], layers.specs_rows)


def test_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of the ten mart checks per check and month."""
    return quality.run_checks(*_layers(spark, tables_dir).marts())


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, vehicles in the dump, cars, and their share of the official total."""
    layers = _layers(spark, tables_dir)
    return reports.classification_report(
        layers.stage_fleet, layers.catalog_keys, OFFICIAL_FLEET_TOTAL, keys_rows=layers.specs_rows
    )


def unmatched_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand/model spellings the catalog misses, ranked by vehicles: candidates for new aliases."""
    layers = _layers(spark, tables_dir)
    return reports.unmatched_report(layers.stage_fleet, layers.catalog_keys, keys_rows=layers.specs_rows)


def alias_targets_missing_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard brands of the alias table that no catalog brand key equals, with the fleet they strand."""
    layers = _layers(spark, tables_dir)
    return reports.alias_targets_missing_catalog(layers.aliases, layers.specs, layers.stage_fleet, layers.specs_rows)


def whitelist_loss_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and standard brand, valid vehicles, cars kept by the whitelist, and those lost."""
    layers = _layers(spark, tables_dir)
    return reports.whitelist_loss_by_brand(layers.stage_fleet, layers.catalog_keys, keys_rows=layers.specs_rows)


def recover_unmatched_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second matching pass: catalog models hidden in texts that the whitelist dropped."""
    layers = _layers(spark, tables_dir)
    lookup = alias_lookup(layers.aliases)
    return recovery.recover_unmatched_models(layers.stage_fleet, layers.catalog_keys, lookup, keys_rows=layers.specs_rows)


def propose_brand_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog brands that each missed brand spelling may mean, with what a new alias would gain."""
    layers = _layers(spark, tables_dir)
    return recovery.propose_brand_aliases(layers.stage_fleet, layers.catalog_keys)


def strict_staging_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities and years that stop a strict run, each as stored (empty is a pass)."""
    return quality.unreadable_numbers(_fleet(spark, tables_dir))


def catalog_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model keys that the latest fetched catalog would add or remove, with the vehicles at stake."""
    layers = _layers(spark, tables_dir)
    latest = catalog_src.latest_document(read_table(spark, tables_dir, "catalog_docs"))
    fetched = agg.catalog_model_keys(stage_versions(catalog_src.flatten_catalog(catalog_src.read_catalog(latest))))
    months = refresh.months_of(layers.fleet)
    return changes.catalog_change_impact(layers.valid_rows, months, layers.catalog_keys, fetched)


def compare_redelivered_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that come, go or change their number if the delivered dump
    files replace the landed months. Nothing is written to those months."""
    files, lines = _dump(spark, tables_dir)
    landed = join_small(_fleet(spark, tables_dir), files.select("mes_referencia").distinct(), "mes_referencia", "left_semi")
    landed = dump_src.strip_fields(landed, dump_src.FIELDS)
    delivered = dump_src.landing_records(dump_src.parse_landing(lines, files))
    return changes.compare_records(landed, delivered, ["mes_referencia", *dump_src.FIELDS])


def specs_by_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car vehicles by registered text and year with the specs of the best-fitting catalog versions."""
    layers = _layers(spark, tables_dir)
    return trims.specs_by_trim(layers.cars, layers.stage_catalog)


def attach_tyre_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated mart with factory tyre sizes, written with a report of
    each month's share of vehicles whose size is known."""
    dest = job_dir(spark, "attach_tyre_sizes", table_id(tables_dir))
    mart = tyres.attach_tyre_sizes(_layers(spark, tables_dir).consolidated, read_table(spark, tables_dir, "tyre_pages"))
    refresh.replace_table(mart, os.path.join(dest, "mart"))
    written = refresh.read_by_month(spark, os.path.join(dest, "mart"), mart.schema, mart.columns)
    tyres.tyre_coverage(written).write.mode("overwrite").parquet(os.path.join(dest, "coverage"))
    return written


def map_brand_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw brand of the fleet with its standard brand, rows and vehicles."""
    return reports.brand_mapping_audit(_layers(spark, tables_dir).stage_fleet)


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, approximate distinct states, municipalities and brand/model texts."""
    return profile.profile_distinct_approx(_fleet(spark, tables_dir))


# The raw dump: parsing, profiling and landing.


def read_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line after line 1 of its file, split into its fields, with its width."""
    return dump_src.read_dump(read_table(spark, tables_dir, "dump_lines"))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records with exactly five fields, raw."""
    return dump_src.drop_malformed(read_dump(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines after line 1 that do not have five fields, as stored."""
    return dump_src.quarantine_malformed(read_table(spark, tables_dir, "dump_lines"))


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the pre-load profile of the raw dump: files, bytes, header, records, states."""
    files, lines = _dump(spark, tables_dir)
    return profile.profile_summary(lines, files)


def profile_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the five states with the most dump records."""
    files, lines = _dump(spark, tables_dir)
    return profile.profile_top_states(lines, files)


def profile_non_numeric_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the year values of the raw dump that are not all digits, with counts."""
    files, lines = _dump(spark, tables_dir)
    return profile.profile_non_numeric_years(lines, files)


def profile_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file, its first five well-formed records."""
    return profile.profile_sample(read_table(spark, tables_dir, "dump_lines"))


def explore_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pre-load profile of the raw dump as one long report."""
    files, lines = _dump(spark, tables_dir)
    return profile.explore_dump(lines, files)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file, its lines, landed records and dropped lines."""
    files, lines = _dump(spark, tables_dir)
    return dump_src.ingest_counts(lines, files)


def ingest_fleet_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every dump file into a landing table partitioned by month, with
    the per-file counts written beside it."""
    files, lines = _dump(spark, tables_dir)
    dest = run_dir(spark, "ingest_fleet_dump")
    return refresh.land_dump(files, lines, os.path.join(dest, "fleet_landing"), os.path.join(dest, "ingest_report"))


def load_delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands delivered dump files, plain or zipped, from their bytes."""
    dest = run_dir(spark, "load_delivered_files")
    deliveries = read_table(spark, tables_dir, "dump_deliveries")
    return land_delivered(deliveries, os.path.join(dest, "landing"), os.path.join(dest, "report"))


def read_zipped_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every zipped delivery, split into fields, with their month."""
    return read_zipped_deliveries(read_table(spark, tables_dir, "dump_deliveries"))


def reload_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_RELOAD_MONTH) -> DataFrame:
    """Lands all files into a fresh landing table, then reloads one month
    twice, as a rerun after a stop would."""
    files, lines = _dump(spark, tables_dir)
    landing_dir = os.path.join(run_dir(spark, "reload_month"), "fleet_landing")
    refresh.land_dump(files, lines, landing_dir)
    refresh.reload_month(files, lines, landing_dir, month)
    return refresh.reload_month(files, lines, landing_dir, month)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog document parsed with the fixed nested schema."""
    return catalog_src.read_catalog(read_table(spark, tables_dir, "catalog_docs"))


def attach_brand_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand code of the latest catalog document with its name and version count."""
    docs = read_table(spark, tables_dir, "catalog_docs")
    return catalog_src.attach_brand_names(catalog_src.read_catalog(catalog_src.latest_document(docs)))


def ingest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattens the latest catalog document and replaces the landed catalog."""
    docs = read_table(spark, tables_dir, "catalog_docs")
    return refresh.land_catalog(docs, os.path.join(job_dir(spark, "ingest_catalog"), "catalog_landing"))


# Whole runs.


def transform_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and publishes every layer and reports each layer's rows and vehicles."""
    return refresh.transform_marts(_layers(spark, tables_dir), job_dir(spark, "transform_marts"))


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores both marts as tables and exposes the other layers as SQL views."""
    return refresh.publish_layers(_layers(spark, tables_dir), job_dir(spark, "publish_layers"))


def monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full run: lands dump and catalog, builds and checks the marts, returns the consolidated mart."""
    files, lines = _dump(spark, tables_dir)
    return refresh.monthly_refresh(
        files,
        lines,
        read_table(spark, tables_dir, "catalog_docs"),
        read_table(spark, tables_dir, "brand_aliases"),
        run_dir(spark, "monthly_refresh"),
    )
