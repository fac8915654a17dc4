"""Second looks at vehicles that missed the catalog: brands hidden in the text,
and brand spellings that a new alias could map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.rules import IMPORT_MARKERS, RuleSet
from fleetlake.functions.text import model_base, normalize_text
from fleetlake.operators.joins import join_small, whitelist_reject
from fleetlake.sources.storage import stored

#: Catalog brands compared with one spelling in one row.
BRANDS_PER_BLOCK = 500


def known_spellings(catalog_keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every brand text that can open a vehicle text (``spelling``) and the
    catalog's name for it (``marca``). A catalog brand stands for itself, even
    if the alias lookup sends it elsewhere."""
    brands = catalog_keys.where("marca <> ''").select("marca").distinct()
    aliases = lookup.where("marca_key <> ''").select(F.col("marca_key").alias("spelling"), normalize_text("marca_padrao").alias("marca"))
    others = aliases.join(brands.select(F.col("marca").alias("spelling")), "spelling", "left_anti")
    return brands.select(F.col("marca").alias("spelling"), "marca").union(others)


def read_hidden_brands(texts: DataFrame, spellings: DataFrame, rules: RuleSet | str | None = None) -> DataFrame:
    """``marca`` and ``modelo_base`` of vehicle texts (``marca_modelo_raw``)
    that open with a known brand spelling, slashes and hyphens aside.

    The longest spelling wins, compared word by word after any import marker.
    Each text is joined once per possible number of brand words, so no text
    is compared with every spelling.
    """
    spellings = spellings.withColumn("words", F.size(F.split("spelling", " ")))
    longest = spellings.agg(F.max("words")).first()[0] or 0
    marker = f"^(?:{'|'.join(IMPORT_MARKERS)})(?: |$)"
    plain = F.regexp_replace(normalize_text("marca_modelo_raw"), marker, "")
    words = texts.select("marca_modelo_raw", F.split(plain, " ").alias("_words"))
    counts = F.sequence(F.lit(1), F.least(F.size("_words"), F.lit(max(longest, 1))))
    openings = words.select("*", F.explode(counts).alias("words"))
    openings = openings.withColumn("spelling", F.array_join(F.slice("_words", 1, F.col("words")), " "))
    found = join_small(openings, spellings, ["spelling", "words"])
    rest = F.array_join(F.slice("_words", F.col("words") + 1, F.size("_words")), " ")
    best = found.groupBy("marca_modelo_raw").agg(F.max_by(F.struct("marca", rest.alias("rest")), "words").alias("best"))
    return best.select("marca_modelo_raw", "best.marca", model_base("best.rest", rules, normalized=True).alias("modelo_base"))


def recover_unmatched_models(
    staged: DataFrame, catalog_keys: DataFrame, lookup: DataFrame, rules: RuleSet | str | None = None, keys_rows: int | None = None
) -> DataFrame:
    """Vehicles that the whitelist drops although their text names a catalog
    model: per month and text, the brand and model key found, and the vehicles.

    The brand may have several words after an import marker, lack its slash,
    or be spelled without the hyphen that its alias target keeps.
    """
    missed = whitelist_reject(staged, catalog_keys, keys_rows=keys_rows).where("marca_modelo_raw is not null and qtd_veiculos > 0")
    missed = missed.groupBy("mes_referencia", "marca_modelo_raw").agg(F.sum("qtd_veiculos").cast("long").alias("vehicles"))
    missed = stored(missed, "unmatched_texts")
    found = read_hidden_brands(missed.select("marca_modelo_raw").distinct(), known_spellings(catalog_keys, lookup), rules)
    found = join_small(found, catalog_keys, ["marca", "modelo_base"], "left_semi")
    return missed.join(found, "marca_modelo_raw").select("mes_referencia", "marca_modelo_raw", "marca", "modelo_base", "vehicles")


def _closest_brands(spellings: DataFrame, brands: DataFrame) -> DataFrame:
    """The brands at the least edit distance from each spelling, ties included.

    Brands are dealt into arrays of a fixed size and each spelling meets each
    array once, so neither side has to fit into one task.
    """
    numbered = brands.select("marca", (F.row_number().over(Window.orderBy("marca")) - 1).alias("place"))
    blocks = numbered.groupBy(F.floor(F.col("place") / BRANDS_PER_BLOCK).alias("block")).agg(F.collect_list("marca").alias("brands"))
    n_blocks = -(-brands.count() // BRANDS_PER_BLOCK)
    if not n_blocks:
        return spellings.select("marca_bruta", F.lit("").alias("marca"), F.lit(0).alias("distance")).limit(0)
    pairs = spellings.select("marca_bruta", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block")).join(blocks, "block")
    compared = F.transform("brands", lambda b: F.struct(F.levenshtein("marca_bruta", b).alias("distance"), F.array(b).alias("brands")))

    none = F.struct(F.lit(2**31 - 1).alias("distance"), F.array().cast("array<string>").alias("brands"))

    def closer(best: Column, other: Column) -> Column:
        tied = F.struct(best["distance"].alias("distance"), F.concat(best["brands"], other["brands"]).alias("brands"))
        return F.when(other["distance"] < best["distance"], other).when(other["distance"] == best["distance"], tied).otherwise(best)

    near = pairs.select("marca_bruta", F.reduce(compared, none, closer).alias("near"))
    near = near.select("marca_bruta", F.col("near.distance").alias("distance"), F.explode("near.brands").alias("marca"))
    least = near.withColumn("least", F.min("distance").over(Window.partitionBy("marca_bruta")))
    return least.where("distance = least").select("marca_bruta", "marca", "distance")


def propose_brand_aliases(staged: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """For each raw brand that no catalog brand answers to, the catalog brands
    it may mean: those spelled most alike, and those that would bring the most
    vehicles into the marts.

    ``vehicles`` counts the spelling's vehicles over all months, ``gained``
    those that the marts would win if an alias sent the spelling to the brand.
    """
    brands = stored(catalog_keys.where("marca <> ''").select("marca").distinct(), "catalog_brands")
    missed = staged.where("marca_bruta <> '' and qtd_veiculos > 0")
    missed = join_small(missed, brands.select(F.col("marca").alias("marca_padrao")), "marca_padrao", "left_anti")
    with_year = F.sum(F.when(F.col("ano").isNotNull(), F.col("qtd_veiculos")))
    missed = stored(missed.groupBy("marca_bruta", "modelo_base").agg(F.sum("qtd_veiculos").alias("vehicles"), with_year.alias("gained")), "missed_brands")
    spellings = missed.groupBy("marca_bruta").agg(F.sum("vehicles").alias("vehicles"))
    keys = catalog_keys.where("marca <> ''").select("marca", "modelo_base").distinct()
    gains = missed.join(keys, "modelo_base").groupBy("marca_bruta", "marca").agg(F.sum("gained").alias("gained"))
    gains = stored(gains.where("gained > 0"), "alias_gains")
    most = gains.withColumn("most", F.max("gained").over(Window.partitionBy("marca_bruta"))).where("gained = most")
    proposed = _closest_brands(spellings, brands).select("marca_bruta", "marca").union(most.select("marca_bruta", "marca")).distinct()
    return (
        proposed.join(gains, ["marca_bruta", "marca"], "left")
        .join(spellings, "marca_bruta")
        .select(
            "marca_bruta",
            "marca",
            F.levenshtein("marca_bruta", "marca").alias("distance"),
            F.col("vehicles").cast("long"),
            F.coalesce("gained", F.lit(0)).cast("long").alias("gained"),
        )
    )
