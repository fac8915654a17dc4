"""Worked examples of the text and value rules, both presets."""

import pytest
from pyspark.sql import functions as F

from fleetlake.functions import extract, text
from fleetlake.functions.rules import CORRECTED


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def mapped(df, col):
    return {r[0]: r[1] for r in df.select("v", col.alias("out")).collect()}


def test_normalize_text(spark):
    got = mapped(
        one_column(spark, ["Citroën", " São  João-d'Água ", "M.BENZ", "---", None, "A\u00a0B", "E\u0301TOILE", "ÇÃO"]),
        text.normalize_text("v"),
    )
    assert got["Citroën"] == "CITROEN"
    assert got[" São  João-d'Água "] == "SAO JOAO D AGUA"
    assert got["M.BENZ"] == "M BENZ"
    assert got["---"] == ""
    assert got[None] is None
    assert got["A\u00a0B"] == "A B"
    assert got["E\u0301TOILE"] == "ETOILE"  # a decomposed accent is removed, not split
    assert got["ÇÃO"] == "CAO"


def test_normalize_is_idempotent(spark):
    df = one_column(spark, ["Citroën C4 / 2.0 16v", "  i/ vw gol ", "ÉTOILE-X"])
    once = df.select(text.normalize_text("v").alias("v"))
    twice = once.select(text.normalize_text("v").alias("w"), "v").collect()
    assert all(r.v == r.w for r in twice)


CASES = [
    # marca_modelo, marca_bruta, modelo_norm, modelo_base, corrected key
    ("VW/GOL 1.0", "VW", "GOL 1 0", "GOL", "GOL"),
    ("I/TOYOTA COROLLA XEI", "TOYOTA", "COROLLA XEI", "COROLLA", "COROLLA"),
    ("IMP/FIAT", "FIAT", None, None, None),
    ("FIAT", "FIAT", "FIAT", "FIAT", "FIAT"),
    ("FIAT/", "FIAT", "", "", ""),
    ("GM/S10 A/T", "GM", "S10 A T", "S10", "S10"),
    ("I/LAND ROVER DEFENDER", "LAND", "ROVER DEFENDER", "ROVER", "ROVER"),
    ("FIAT/GRAND SIENA 1.4", "FIAT", "GRAND SIENA 1 4", "GRAND SIENA", "GRAND SIENA"),
    ("FORD/NEW KA", "FORD", "NEW KA", "NEW", "NEW"),
    ("VW/NEW 2000", "VW", "NEW 2000", "NEW", "NEW"),
    ("VW/T-CROSS", "VW", "T CROSS", "TCROSS", "TCROSS"),
    ("HONDA/HR-V EX", "HONDA", "HR V EX", "CRV", "HRV"),
    ("HYUNDAI/HB 20", "HYUNDAI", "HB 20", "TCROSS", "HB20"),
    ("HYUNDAI/HB20", "HYUNDAI", "HB20", "HB20", "HB20"),
    ("HYUNDAI/HB 200", "HYUNDAI", "HB 200", "TCROSS0", "HB"),
    ("X/SCR V", "X", "SCR V", "SCRV", "SCR"),
    ("imp/", "", None, None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize("raw,brand,model,key,key_corrected", CASES)
def test_brand_model_and_key(spark, raw, brand, model, key, key_corrected):
    df = spark.createDataFrame([(raw,)], "v string")
    prefix, rest = text.split_brand_model("v")
    b, m = text.resolve_import_prefix(prefix, rest)
    row = df.select(
        b.alias("b"),
        m.alias("m"),
        text.model_base(m, normalized=True).alias("k"),
        text.model_base(m, CORRECTED, normalized=True).alias("kc"),
    ).first()
    assert (row.b, row.m, row.k, row.kc) == (brand, model, key, key_corrected)


def test_parse_year(spark):
    got = mapped(
        one_column(spark, ["1900", "2027", "02020", "1899", "2028", "2020.0", "Sem Informação", "99999999999", " 2020", "2020\n", None]),
        extract.parse_year("v"),
    )
    assert got["1900"] == 1900 and got["2027"] == 2027 and got["02020"] == 2020
    for bad in ["1899", "2028", "2020.0", "Sem Informação", "99999999999", " 2020", "2020\n", None]:
        assert got[bad] is None, bad


def test_parse_quantity(spark):
    got = mapped(
        one_column(spark, [" 7.0", "2.5", "-2.5", "0.4", "", "1,5", "n/d", "12.0 ", "7", "-0.5", "2.4999999999999999999999"]),
        extract.parse_quantity("v"),
    )
    assert got == {
        " 7.0": 7, "2.5": 3, "-2.5": -3, "0.4": 0, "": None, "1,5": None, "n/d": None,
        "12.0 ": 12, "7": 7, "-0.5": -1, "2.4999999999999999999999": 2,
    }


SPECS = [
    # version name, motor, power, fuel, corrected fuel
    ("Picape 2.8 16V 177cv TDI", "2.8", 177, "Diesel", "Diesel"),
    ("Gol 1.0 Flex 76 CV", "1.0", 76, "Flex", "Flex"),
    ("Sedan 1.8 Hybrid Flex", "1.8", None, "Hibrido", "Hibrido"),
    ("Van 2.0 Gas.", "2.0", None, "Gasolina", "Gasolina"),
    ("Hatch 1.6 Etanol", "1.6", None, "Alcool", "Alcool"),
    ("Hatch 1.6 Alcool", "1.6", None, None, "Alcool"),
    ("Compacto EV 95cv", None, 95, None, "Eletrico"),
    ("Compacto Elétrico", None, None, None, "Eletrico"),
    ("Coupe 100% 1020cv", None, 20, "Eletrico", "Eletrico"),
    ("Sedan 10.5 5cv", "0.5", None, None, None),
    ("Chevette 1.6 LEVE", "1.6", None, None, None),
]


@pytest.mark.parametrize("name,motor,power,fuel,fuel_corrected", SPECS)
def test_specs(spark, name, motor, power, fuel, fuel_corrected):
    row = spark.createDataFrame([(name,)], "v string").select(
        extract.extract_engine("v").alias("e"),
        extract.extract_power("v").alias("p"),
        extract.classify_fuel("v").alias("f"),
        extract.classify_fuel("v", CORRECTED).alias("fc"),
    ).first()
    assert (row.e, row.p, row.f, row.fc) == (motor, power, fuel, fuel_corrected)


def test_strip_white_space(spark):
    got = mapped(one_column(spark, ["  a b ", " x\t", "   ", "", None, " y　"]), text.strip_white_space("v"))
    assert got == {"  a b ": "a b", " x\t": "x", "   ": None, "": None, None: None, " y　": "y"}


def test_no_python_udf_in_text_rules(spark):
    df = one_column(spark, ["VW/GOL"])
    prefix, rest = text.split_brand_model("v")
    plan = df.select(text.model_base(rest), extract.classify_fuel("v")).select(F.lit(1))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
