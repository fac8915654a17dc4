"""Recovered models, alias proposals, trims, tyres, and what new deliveries change.

All rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import changes, quality, recovery, trims, tyres
from fleetlake.plans import refresh
from fleetlake.plans.layers import Layers, alias_lookup

MONTH = "abril_2026"
ALIASES = [("VW", "VOLKSWAGEN"), ("M.BENZ", "MERCEDES-BENZ"), ("LROVER", "LAND ROVER"), ("YAMAHA", "YAMAHA")]
CATALOG = [
    ("Volkswagen", "Gol 1.0 Flex 76cv"),
    ("Volkswagen", "Gol 1.6 Rallye Flex 101cv"),
    ("Volkswagen", "Gol 1.6 Rallye Flex 103cv"),
    ("Volkswagen", "Gol 1.6 Power Gasolina 99cv"),
    ("Mercedes-Benz", "C180 1.6 Flex 156cv"),
    ("Land", "Cruiser 4.0"),
    ("Land Rover", "Discovery 3.0 Diesel 249cv"),
]


def layers(spark, texts, catalog=CATALOG):
    """Fleet texts as (text, quantity[, year[, month]])."""
    rows = [("SP", "Santos", t[0], *(["2020", *t[2:]][-1:] if len(t) > 2 else ["2020"]), t[1], MONTH) for t in texts]
    fleet = spark.createDataFrame(rows, "uf string, municipio string, marca_modelo string, ano_fabricacao string, qtd_veiculos string, mes_referencia string")
    versions = spark.createDataFrame([("1", b, str(i), v) for i, (b, v) in enumerate(catalog)], "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string")
    return Layers(fleet, versions, spark.createDataFrame(ALIASES, "marca_bruta string, marca_padrao string"))


def test_hidden_brands_are_recovered(spark):
    texts = [
        ("I/Land Rover discovery 4", "2.0"),  # imported, two words
        ("VW GOL 1.0", "3"),  # no slash
        ("M.BENZ/C180 K", "4"),  # the alias target keeps a hyphen the catalog lacks
        ("I/M.BENZ C180", "5"),
        ("VW/GOL", "7"),  # matched at once
        ("YAMAHA/YBR", "8"), ("I/LAND ROVER", "1"), ("VWX GOL", "1"), ("LROVER DISCOVERY", "0"), (None, "3"), ("IMP", "1"), ("/", "1"),
    ]
    found = layers(spark, [*texts, texts[0]])
    rows = recovery.recover_unmatched_models(found.stage_fleet, found.catalog_keys, alias_lookup(found.aliases)).collect()
    assert {r.marca_modelo_raw: tuple(r)[2:] for r in rows} == {
        "I/Land Rover discovery 4": ("LAND ROVER", "DISCOVERY", 4),
        "VW GOL 1.0": ("VOLKSWAGEN", "GOL", 3),
        "M.BENZ/C180 K": ("MERCEDES BENZ", "C180", 4),
        "I/M.BENZ C180": ("MERCEDES BENZ", "C180", 5),
    }


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alias_proposals_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recovery, "BRANDS_PER_BLOCK", 2)
    texts = [("VOLKSVAGEM/GOL", "5"), ("VOLKSVAGEM/GOL", "2", "x"), ("volksvagém/KOMBI", "1"), ("LANDROVER/GOL", "4"), ("LANDROVER/DISCOVERY", "4"), ("YAMAHA/GOL", "9"), ("ZZ/Q", "1"), ("VW/GOL", "1"), ("OFF/GOL", "0")]
    found = layers(spark, texts)
    rows = [tuple(r) for r in recovery.propose_brand_aliases(found.stage_fleet, found.catalog_keys).collect()]
    brands = ["VOLKSWAGEN", "MERCEDES BENZ", "LAND", "LAND ROVER"]
    gains = {("VOLKSVAGEM", "VOLKSWAGEN"): 5, ("LANDROVER", "VOLKSWAGEN"): 4, ("LANDROVER", "LAND ROVER"): 4, ("YAMAHA", "VOLKSWAGEN"): 9}
    expected = set()
    for spelling, vehicles in {"VOLKSVAGEM": 8, "LANDROVER": 8, "YAMAHA": 9, "ZZ": 1}.items():
        least = min(distance(spelling, b) for b in brands)
        most = max([g for (s, _), g in gains.items() if s == spelling], default=-1)
        for b in brands:
            gained = gains.get((spelling, b), 0)
            if distance(spelling, b) == least or gained == most:
                expected.add((spelling, b, distance(spelling, b), vehicles, gained))
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_trims_take_the_specs_of_the_closest_versions(spark):
    found = layers(spark, [("VW/GOL 1.6 RALLYE", "2"), ("VW/GOL 1.6 RALLYE", "3"), ("VW/GOL 1.0 POWER", "1"), ("VW/GOL 2.0 POWER", "1"), ("VW/GOL", "1")], [*CATALOG, CATALOG[1]])
    rows = {r.marca_modelo_raw: (r.qtd_veiculos, r.n_versoes, r.motores, r.combustiveis, r.potencia_cv_mediana) for r in trims.specs_by_trim(found.cars, found.stage_catalog).collect()}
    assert rows == {
        "VW/GOL 1.6 RALLYE": (5, 3, "1.6", "Flex", 101.0),
        "VW/GOL 1.0 POWER": (1, 1, "1.0", "Flex", 76.0),
        "VW/GOL 2.0 POWER": (1, 1, "1.6", "Gasolina", 99.0),
        "VW/GOL": (1, 5, "1.0; 1.6", "Flex; Gasolina", 101.0),
    }


def test_tyre_sizes_in_every_notation(spark):
    pages = spark.createDataFrame(
        [
            (1, "land-rover", "discovery", 2020, ["195/55R16 87V", "P195/55 R16 (opcional)", "195/55 r 16", "n/d", None]),
            (2, "LAND ROVER", "Discovery", 2020, ["185/60  R15", "31x10.5 R15"]),
            (3, "land-rover", "discovery", 2021, None),
            (4, "volkswagen", "gol", 2020, []),
            (5, None, "gol", 2020, ["195/55 R16"]),
        ],
        "page_id long, marca string, modelo string, ano int, medidas array<string>",
    )
    mart = spark.createDataFrame(
        [("LAND ROVER", "DISCOVERY", 2020, 3, MONTH), ("LAND ROVER", "DISCOVERY", 2021, 4, MONTH), ("VOLKSWAGEN", "GOL", 2020, 1, MONTH), (None, "GOL", None, 2, MONTH)],
        "marca string, modelo_base string, ano int, qtd_veiculos long, mes_referencia string",
    )
    sized = tyres.attach_tyre_sizes(mart, pages.union(pages))
    assert sorted((r.qtd_veiculos, r.pneus) for r in sized.collect()) == [(1, None), (2, None), (3, "185/60 R15; 195/55 R16"), (4, None)]
    share = tyres.tyre_coverage(sized).first()
    assert (share.frota_total, share.frota_com_spec, str(share.cobertura_pct)) == (10, 3, "30.0")


def test_catalog_change_moves_as_many_vehicles_as_the_marts(spark):
    texts = [("VW/GOL", "5"), ("VW/POLO", "2"), ("VW/POLO", "4", "x"), ("LROVER/DISCOVERY", "7")]
    new = [("Volkswagen", "Polo 1.0"), ("Volkswagen", "Polo 1.0"), ("Land Rover", "Discovery"), (None, "Gol"), ("Fiat", "Uno")]
    before, after = layers(spark, texts), layers(spark, texts, new)
    found = changes.catalog_change_impact(before.valid_rows, [MONTH, "maio_2026"], before.catalog_keys, after.catalog_keys).collect()
    rows = {tuple(r)[1:] for r in found if r.mes_referencia == MONTH}
    assert rows == {
        ("VOLKSWAGEN", "POLO", "added", 2), ("FIAT", "UNO", "added", 0), ("VOLKSWAGEN", "GOL", "removed", 5),
        ("MERCEDES BENZ", "C180", "removed", 0), ("LAND", "CRUISER", "removed", 0),
    }
    assert len(found) == 2 * len(rows) and {r.vehicles for r in found if r.mes_referencia != MONTH} == {0}
    total = [x.cars.agg(F.sum("qtd_veiculos")).first()[0] for x in (before, after)]
    assert total[1] - total[0] == sum(r.vehicles if r.change == "added" else -r.vehicles for r in found)


def test_records_compare_as_bags(spark):
    schema = "a string, b string"
    old = spark.createDataFrame([("7", None), ("7", None), ("SAO", "x"), ("same", "x")], schema)
    new = spark.createDataFrame([("7", None), ("7.0", None), ("SÃO", "x"), ("same", "x")], schema)
    assert {tuple(r) for r in changes.compare_records(old, new, ["a", "b"]).collect()} == {
        ("7", None, 2, 1), ("7.0", None, 0, 1), ("SAO", "x", 1, 0), ("SÃO", "x", 0, 1)
    }


def test_unreadable_numbers_are_named(spark):
    quantities = ["7", " 7.0 ", "", " ", None, "n/d", "n/d", "1,5", "9223372036854775807.4", "9223372036854775807.5", "-9223372036854775808", "1" * 60]
    years = ["2020", "1899", "Sem Informação", "2147483647", "02147483648", None, "99999999999", "2020.0", "", " 99999999999", "0" * 40 + "1", "1"]
    rows = [(q, y, MONTH) for q, y in zip(quantities, years, strict=True)]
    found = quality.unreadable_numbers(spark.createDataFrame(rows, "qtd_veiculos string, ano_fabricacao string, mes_referencia string")).collect()
    assert {tuple(r)[1:] for r in found} == {
        ("qtd_veiculos", "n/d", 2), ("qtd_veiculos", "1,5", 1), ("qtd_veiculos", "9223372036854775807.5", 1), ("qtd_veiculos", "1" * 60, 1),
        ("ano_fabricacao", "02147483648", 1), ("ano_fabricacao", "99999999999", 1),
    }


def test_a_strict_run_publishes_all_or_nothing(spark, tmp_path):
    files = spark.createDataFrame([(1, MONTH)], "file_id long, mes_referencia string")
    docs = spark.createDataFrame([(1, '{"marcas": [{"codigo": "1", "nome": "Fiat"}], "modelos": {"1": [{"codigo": 1, "nome": "Uno 1.0 Flex"}]}}')], "fetch_id long, body string")
    docs = docs.withColumn("fetched_at", F.current_timestamp())
    aliases = spark.createDataFrame([("FIAT", "FIAT")], "marca_bruta string, marca_padrao string")

    def run(quantity):
        lines = spark.createDataFrame([(1, 1, "header"), (1, 2, f"SP;X;FIAT/UNO;2020;{quantity}")], "file_id long, line_no long, line string")
        return [r.qtd_veiculos for r in refresh.monthly_refresh(files, lines, docs, aliases, str(tmp_path), strict=True).collect()]

    assert run("3") == [3]
    # A second run of the same month replaces it: each row is there once.
    assert run("4") == [4]
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    with pytest.raises(quality.UnreadableNumberError, match="'n/d'"):
        run("n/d")
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")} == before
