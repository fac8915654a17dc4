"""A small hand-built month run end to end, with every fate of a fleet row.

All rows below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import quality
from fleetlake.operators.aggregates import weighted_coverage
from fleetlake.plans.layers import Layers
from fleetlake.sources.aliases import AliasConflictError

ALIASES = [("VW", "VOLKSWAGEN"), ("VOLKS", "VOLKSWAGEN"), ("HONDA", "HONDA"), ("M BENZ", "MERCEDES-BENZ"), ("M.BENZ", "MERCEDES-BENZ")]
CATALOG = [
    ("1", "Volkswagen", "10", "Gol 1.0 Flex 76cv"),
    ("1", "Volkswagen", "11", "Gol 1.6 Gasolina 101cv"),
    ("1", "Volkswagen", "12", "Gol 1.6 Flex"),
    ("2", "Honda", "20", "Civic LX"),
    ("3", "Mercedes-Benz", "30", "C180 1.6 Flex 156cv"),
]
MONTH = "abril_2026"


def fleet_rows(civic=" 6.0"):
    return [
        ("SP", "Santos", "VW/GOL 1.0", "2015", " 7.0", MONTH),
        ("SP", "Santos", "VOLKS/GOL", "2015", "2.5", MONTH),
        ("Sem Informação", "Sem Informação", "I/VW GOL", "2015", "4.0", MONTH),
        ("PR", "Curitiba", "HONDA/CIVIC LX", "2020", civic, MONTH),
        ("PR", "Curitiba", "HONDA/CG 160", "2020", "50.0", MONTH),
        ("PR", "Curitiba", "M.BENZ/C180", "2018", "5.0", MONTH),
        ("SP", "Santos", "VW/GOL", "Sem Informação", "9.0", MONTH),
        ("SP", "Santos", "VW/GOL", "2016", "0.0", MONTH),
        ("SP", "Santos", "YAMAHA/YBR", "2019", "8.0", MONTH),
    ]


def layers(spark, rows=None, aliases=ALIASES, rules=None):
    fleet = spark.createDataFrame(
        rows or fleet_rows(), "uf string, municipio string, marca_modelo string, ano_fabricacao string, qtd_veiculos string, mes_referencia string"
    )
    versions = spark.createDataFrame(CATALOG, "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string")
    alias_df = spark.createDataFrame(aliases, "marca_bruta string, marca_padrao string")
    return Layers(fleet, versions, alias_df, rules)


def test_staging_keeps_every_row(spark):
    staged = layers(spark).stage_fleet
    assert staged.count() == 9
    assert staged.agg(F.sum("qtd_veiculos")).first()[0] == 92


def test_municipal_and_consolidated_marts(spark):
    lay = layers(spark)
    municipal = sorted(r.qtd_veiculos for r in lay.municipal.collect())
    assert municipal == [4, 6, 10]
    rows = {(r.marca, r.modelo_base, r.ano): r for r in lay.consolidated.collect()}
    assert set(rows) == {("VOLKSWAGEN", "GOL", 2015), ("HONDA", "CIVIC", 2020)}
    gol = rows[("VOLKSWAGEN", "GOL", 2015)]
    assert (gol.qtd_veiculos, gol.motores, gol.combustiveis, gol.potencia_cv_mediana) == (14, "1.0; 1.6", "Flex; Gasolina", 88.5)
    civic = rows[("HONDA", "CIVIC", 2020)]
    assert (civic.qtd_veiculos, civic.motores, civic.combustiveis, civic.potencia_cv_mediana) == (6, None, None, None)


def test_totals_agree_across_layers(spark):
    lay = layers(spark)

    def total(df):
        return df.agg(F.sum("qtd_veiculos")).first()[0]

    assert total(lay.cars) == total(lay.municipal) == total(lay.national) == total(lay.consolidated) == 20


def test_checks_pass_at_exactly_the_floor(spark):
    lay = layers(spark)
    cov = weighted_coverage(lay.consolidated).first()
    assert (cov.frota_total, cov.frota_com_spec, str(cov.cobertura_pct)) == (20, 14, "70.0")
    report = quality.run_checks(lay.municipal, lay.consolidated).collect()
    assert len(report) == 10 and all(r.passed for r in report)


def test_coverage_below_the_floor_fails(spark):
    lay = layers(spark, fleet_rows(civic="7.0"))
    assert quality.check_coverage(lay.consolidated).count() == 1
    failed = [r.check_id for r in quality.run_checks(lay.municipal, lay.consolidated).collect() if not r.passed]
    assert failed == [10]


def test_corrected_preset_adds_hyphenated_brand_once(spark):
    lay = layers(spark, rules="corrected")
    rows = {(r.marca, r.modelo_base, r.ano): r.qtd_veiculos for r in lay.consolidated.collect()}
    assert rows[("MERCEDES BENZ", "C180", 2018)] == 5


def test_conflicting_aliases_fail(spark):
    bad = ALIASES + [("m-benz", "DAIMLER")]
    with pytest.raises(AliasConflictError):
        layers(spark, aliases=bad).stage_fleet


def test_repeated_and_alike_aliases_do_not_multiply_rows(spark):
    repeated = ALIASES + [("VW", "VOLKSWAGEN"), ("v.w.", "VOLKSWAGEN"), (None, "NOBODY")]
    assert layers(spark, aliases=repeated).stage_fleet.count() == 9


def test_planted_violations_are_caught(spark):
    municipal = spark.createDataFrame(
        [("A", "X", 2030, "SP", "S", 0, MONTH), (None, "Y", 2000, "SP", "S", 3, MONTH), ("B", "Z", 2001, "RJ", "R", 2, MONTH)],
        "marca string, modelo_base string, ano int, uf string, municipio string, qtd_veiculos bigint, mes_referencia string",
    )
    consolidated = spark.createDataFrame(
        [("A", "X", 2030, 5, None, None, 5.0, MONTH), ("A", "X", 2030, 1, None, None, None, MONTH)],
        "marca string, modelo_base string, ano int, qtd_veiculos bigint, motores string, combustiveis string, potencia_cv_mediana double, mes_referencia string",
    )
    assert [r.null_columns for r in quality.check_not_null(municipal).collect()] == ["marca"]
    ranges = sorted((r.check, r.value) for r in quality.check_ranges(municipal, consolidated).collect())
    assert ranges == [("ano", 2030.0), ("potencia_cv_mediana", 5.0), ("qtd_veiculos", 0.0)]
    dup = quality.check_unique(consolidated, ["mes_referencia", "marca", "modelo_base", "ano"]).collect()
    assert [r.n_rows for r in dup] == [2]
    report = {r.check_id: r.failures for r in quality.run_checks(municipal, consolidated).collect()}
    assert report == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 0, 8: 1, 9: 1, 10: 1}


def test_alias_csv_reads_and_dedupes(spark, tmp_path):
    from fleetlake.sources.aliases import load_brand_aliases, read_aliases

    path = tmp_path / "aliases.csv"
    # A made-up alias file: a repeated row, a trailing space, an alike spelling.
    path.write_text("marca_bruta,marca_padrao\nVW,VOLKSWAGEN\nVW,VOLKSWAGEN\nVW ,VOLKSWAGEN\nvw,VOLKSWAGEN\nM.BENZ,MERCEDES-BENZ\n")
    lookup = {r.marca_key: r.marca_padrao for r in load_brand_aliases(read_aliases(spark, str(path))).collect()}
    assert lookup == {"VW": "VOLKSWAGEN", "M BENZ": "MERCEDES-BENZ"}
