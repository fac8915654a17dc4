"""The layers of the fleet pipeline, each a DataFrame function.

    fleet records ─► stage_fleet ─► select_cars ─► fleet_by_municipality ─► consolidate
                          ▲              ▲ catalog keys                       ▲ specs
    brand aliases ────────┘              │                                    │
    catalog versions ─► stage_catalog ─► summarize_specs ─────────────────────┘

Only the fleet is large. Its layers are row-wise projections, broadcast joins
against small catalog and alias lookups, and map-side-combined aggregates, so
the fleet is shuffled once, already reduced, for the municipal or national sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.extract import (
    classify_fuel,
    extract_engine,
    extract_power,
    parse_quantity,
    parse_year,
)
from fleetlake.functions.rules import RuleSet, preset
from fleetlake.functions.text import model_base, normalize_text, resolve_import_prefix, split_brand_model
from fleetlake.operators import aggregates as agg
from fleetlake.operators.joins import enrich_specs, map_brand_aliases, small_side, whitelist_filter
from fleetlake.sources.aliases import load_brand_aliases
from fleetlake.sources.storage import stored

STAGED_FLEET_COLUMNS = (
    "uf",
    "municipio",
    "marca_modelo_raw",
    "marca_bruta",
    "marca_padrao",
    "modelo_norm",
    "modelo_base",
    "ano",
    "qtd_veiculos",
    "mes_referencia",
)
STAGED_CATALOG_COLUMNS = ("marca_catalogo", "modelo_nome", "modelo_base", "motor", "potencia_cv", "combustivel")
CONSOLIDATED_COLUMNS = (
    "marca",
    "modelo_base",
    "ano",
    "qtd_veiculos",
    "motores",
    "combustiveis",
    "potencia_cv_mediana",
    "mes_referencia",
)


def alias_lookup(aliases: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """The checked alias lookup; the corrected rules also normalise targets."""
    lookup = load_brand_aliases(aliases)
    if preset(rules).normalize_alias_targets:
        lookup = lookup.select("marca_key", normalize_text("marca_padrao").alias("marca_padrao"))
    return lookup


def parse_spellings(spellings: DataFrame, lookup: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """Raw brand, standard brand, normalised model and model key of each
    distinct ``marca_modelo`` spelling."""
    rules = preset(rules)
    prefix, rest = split_brand_model("marca_modelo")
    halves = spellings.select("marca_modelo", prefix.alias("_prefix"), rest.alias("_rest"))
    brand, model = resolve_import_prefix("_prefix", "_rest")
    resolved = halves.select("marca_modelo", brand.alias("marca_bruta"), model.alias("modelo_norm"))
    keyed = resolved.withColumn("modelo_base", model_base("modelo_norm", rules, normalized=True))
    return map_brand_aliases(keyed, lookup).select(
        "marca_modelo", "marca_bruta", "marca_padrao", "modelo_norm", "modelo_base"
    )


def spelling_dictionary(fleet: DataFrame, aliases: DataFrame, rules: RuleSet | str | None = None) -> tuple[DataFrame, int]:
    """Every distinct brand/model spelling of the fleet, parsed once, and their number.

    Spellings repeat heavily (thousands of spellings per million rows), so the
    text rules run on the distinct values only: the distinct is combined on
    the map side and parsed. The result is a table of its own for each run,
    which keeps the long text expressions out of the fleet's query plan.
    """
    spellings = fleet.select("marca_modelo").where(F.col("marca_modelo").isNotNull()).distinct()
    dictionary = stored(parse_spellings(spellings, alias_lookup(aliases, rules), rules), "spellings")
    return dictionary, dictionary.count()


def stage_fleet(fleet: DataFrame, aliases: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """Cleans and types every fleet record, dropping none.

    Adds the raw brand and normalised model (import markers resolved), the
    standard brand from the alias lookup, the model key, the year and the
    quantity. Text columns come from the spelling dictionary, joined back by
    spelling: broadcast when its size allows, otherwise a shuffle join.
    """
    dictionary, n_spellings = spelling_dictionary(fleet, aliases, rules)
    return join_spellings(fleet, dictionary, n_spellings)


def join_spellings(fleet: DataFrame, dictionary: DataFrame, n_spellings: int) -> DataFrame:
    """Fleet rows with their parsed spelling, year and quantity."""
    joined = fleet.join(small_side(dictionary, rows=n_spellings), "marca_modelo", "left")
    return joined.select(
        "uf",
        "municipio",
        F.col("marca_modelo").alias("marca_modelo_raw"),
        "marca_bruta",
        "marca_padrao",
        "modelo_norm",
        "modelo_base",
        parse_year("ano_fabricacao").alias("ano"),
        parse_quantity("qtd_veiculos").alias("qtd_veiculos"),
        "mes_referencia",
    )


def stage_catalog(versions: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """Brand key, model key, engine, power and fuel of every catalog version
    row. Specs are read from the raw version name."""
    rules = preset(rules)
    return versions.select(
        normalize_text("marca_nome").alias("marca_catalogo"),
        "modelo_nome",
        model_base("modelo_nome", rules).alias("modelo_base"),
        extract_engine("modelo_nome").alias("motor"),
        extract_power("modelo_nome").alias("potencia_cv"),
        classify_fuel("modelo_nome", rules).alias("combustivel"),
    )


def filter_valid_rows(staged: DataFrame) -> DataFrame:
    """Rows with a mapped brand, a year and a positive quantity."""
    return staged.where(
        F.col("marca_padrao").isNotNull() & F.col("ano").isNotNull() & (F.col("qtd_veiculos") > 0)
    )


def select_cars(staged: DataFrame, catalog_keys: DataFrame, keys_rows: int | None = None) -> DataFrame:
    """Valid rows whose brand and model key the car catalog knows."""
    return whitelist_filter(filter_valid_rows(staged), catalog_keys, keys_rows=keys_rows)


def consolidate(national: DataFrame, specs: DataFrame, specs_rows: int | None = None) -> DataFrame:
    """The consolidated mart: national fleet with the model's catalog specs."""
    return enrich_specs(national, specs, specs_rows=specs_rows).select(*CONSOLIDATED_COLUMNS)


class Layers:
    """All layers of one run over the three input tables, built lazily.

    The summarised catalog is computed once, stored and counted, and reused
    by the whitelist and the spec join (one key row per spec row, so one count
    sizes both broadcasts); the fleet layers stay lazy so each job plans only
    the part it needs.
    """

    def __init__(self, fleet: DataFrame, versions: DataFrame, aliases: DataFrame, rules: RuleSet | str | None = None):
        self.rules = preset(rules)
        self.fleet = fleet
        self.versions = versions
        self.aliases = aliases
        self._cache = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def stage_fleet(self) -> DataFrame:
        return self._memo("stage_fleet", self._stage_fleet)

    def _stage_fleet(self) -> DataFrame:
        dictionary, n_spellings = spelling_dictionary(self.fleet, self.aliases, self.rules)
        return join_spellings(self.fleet, dictionary, n_spellings)

    @property
    def stage_catalog(self) -> DataFrame:
        return self._memo("stage_catalog", lambda: stage_catalog(self.versions, self.rules))

    @property
    def specs(self) -> DataFrame:
        return self._memo("specs", lambda: stored(agg.summarize_specs(self.stage_catalog), "specs"))

    @property
    def specs_rows(self) -> int:
        return self._memo("specs_rows", lambda: self.specs.count())

    @property
    def catalog_keys(self) -> DataFrame:
        return self._memo("catalog_keys", lambda: self.specs.select("marca", "modelo_base"))

    @property
    def valid_rows(self) -> DataFrame:
        return self._memo("valid_rows", lambda: filter_valid_rows(self.stage_fleet))

    @property
    def cars(self) -> DataFrame:
        return self._memo(
            "cars", lambda: whitelist_filter(self.valid_rows, self.catalog_keys, keys_rows=self.specs_rows)
        )

    @property
    def municipal(self) -> DataFrame:
        return self._memo("municipal", lambda: agg.fleet_by_municipality(self.cars))

    @property
    def national(self) -> DataFrame:
        return self._memo("national", lambda: agg.fleet_national(self.cars, brand_col="marca_padrao"))

    def marts(self) -> tuple[DataFrame, DataFrame]:
        """Municipal and consolidated marts for jobs that need both. The
        municipal mart is stored and the national sums come from it, so the
        fleet is scanned once however often the marts are read."""
        municipal = self._memo("stored_municipal", lambda: stored(self.municipal, "municipal"))
        national = agg.fleet_national(municipal)
        return municipal, self._memo("consolidated_via_municipal", lambda: consolidate(national, self.specs, self.specs_rows))

    @property
    def consolidated(self) -> DataFrame:
        return self._memo("consolidated", lambda: consolidate(self.national, self.specs, self.specs_rows))
