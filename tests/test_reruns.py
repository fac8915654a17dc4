"""State between runs: new inputs are seen, replaced months leave nothing behind."""

import io
import os
import zipfile
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.text import normalize_text
from fleetlake.operators.aggregates import fleet_monthly_change, pct_1dp
from fleetlake.operators.quality import check_relationship
from fleetlake.plans import refresh
from fleetlake.plans.layers import Layers
from fleetlake.sources import dump
from fleetlake.sources.delivered import land_delivered
from fleetlake.sources.storage import stored, stored_result
from fleetlake.streaming import landing

FLEET = "uf string, municipio string, marca_modelo string, ano_fabricacao string, qtd_veiculos string, mes_referencia string"
VERSIONS = "marca_codigo string, marca_nome string, modelo_codigo string, modelo_nome string"
LINES = "file_id long, line_no long, line string"
HEADER = "UF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos"


def test_new_spellings_and_models_are_seen(spark, tmp_path):
    aliases = spark.createDataFrame([("FIAT", "FIAT")], "marca_bruta string, marca_padrao string")
    fleet_dir, catalog_dir = str(tmp_path / "fleet"), str(tmp_path / "catalog")

    def cars(models):
        rows = [("SP", "X", f"FIAT/{m}", "2020", "1", "abril_2026") for m in models]
        spark.createDataFrame(rows, FLEET).write.mode("overwrite").parquet(fleet_dir)
        versions = [("1", "Fiat", str(i), f"{m} 1.0 Flex") for i, m in enumerate(models)]
        spark.createDataFrame(versions, VERSIONS).write.mode("overwrite").parquet(catalog_dir)
        layers = Layers(spark.read.parquet(fleet_dir), spark.read.parquet(catalog_dir), aliases)
        return {r.modelo_base for r in layers.cars.collect()}

    assert cars(["PALIO"]) == {"PALIO"}
    assert cars(["PALIO", "UNO"]) == {"PALIO", "UNO"}


def test_a_month_whose_new_delivery_is_malformed_ends_up_empty(spark, tmp_path):
    files = spark.createDataFrame([(1, "abril_2026"), (2, "marco_2026")], "file_id long, mes_referencia string")
    good = [(f, n, line) for f in (1, 2) for n, line in enumerate([HEADER, "SP;X;FIAT/UNO;2020;1"], 1)]
    land, report = str(tmp_path / "land"), str(tmp_path / "report")
    assert refresh.land_dump(files, spark.createDataFrame(good, LINES), land, report).count() == 2
    bad = spark.createDataFrame([(1, 1, HEADER), (1, 2, "broken")], LINES)
    landed = refresh.land_dump(files.where("file_id = 1"), bad, land, report)
    assert [r.mes_referencia for r in landed.collect()] == ["marco_2026"]
    counts = landing.read_report(spark, report).where("file_id = 1").first()
    assert (counts.n_lines, counts.landed, counts.dropped) == (2, 0, 1)


def test_stream_keeps_old_files_and_all_parts(spark, tmp_path):
    paths = landing.landing_paths(str(tmp_path))
    files = spark.createDataFrame([(1, "abril_2026"), (2, "marco_2026")], "file_id long, mes_referencia string")

    def arrive(name, rows, day):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet")
        os.makedirs(paths["arrivals"], exist_ok=True)
        target = os.path.join(paths["arrivals"], f"{name}.parquet")
        with open(part, "rb") as source, open(target, "wb") as copy:
            copy.write(source.read())
        os.utime(target, (day * 86400, day * 86400))

    def run():
        landing.start_landing_stream(spark, paths["arrivals"], files, paths["landing"], paths["report"], paths["checkpoint"]).awaitTermination()
        return landing.read_landing(spark, paths["landing"]).count()

    arrive("first", [(1, 1, HEADER), (1, 2, "SP;X;FIAT/UNO;2020;1")], 100)
    arrive("second", [(1, 3, "SP;Y;FIAT/UNO;2020;1"), (1, 4, "broken")], 140)
    assert run() == 2
    arrive("late", [(2, 1, HEADER), (2, 2, "SP;X;FIAT/UNO;2020;1")], 110)
    assert run() == 3
    counts = {r.file_id: (r.n_lines, r.landed, r.dropped) for r in landing.read_report(spark, paths["report"]).collect()}
    assert counts == {1: (4, 2, 1), 2: (2, 1, 0)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_long_quoted_fields_and_blank_lines(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.createDataFrame([(1, 2, 'SP;"' + 'a;""' * 50_000 + '";b;c;1'), (1, 3, ""), (1, 4, "\r")], LINES)
        rows = {r.line_no: r for r in dump.read_dump(lines).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rows[2].n_fields == 5 and rows[2].municipio == 'a;"' * 50_000
    assert rows[3].n_fields == rows[4].n_fields == 0


def test_letters_and_percentages(spark):
    row = spark.range(1).select(
        normalize_text(F.lit("VẼNTO ỹ")).alias("text"),
        pct_1dp(F.lit(500_000), F.lit(1_000_000_001)).cast("string").alias("low"),
        pct_1dp(F.lit(1), F.lit(2000)).cast("string").alias("half"),
        pct_1dp(F.lit(1), F.lit(0)).alias("none"),
    ).first()
    assert tuple(row) == ("VENTO Y", "0.0", "0.1", None)


def test_zipping_a_delivery_changes_no_row(spark, tmp_path):
    text = f'﻿{HEADER}\r\nSP;"A\r\nB ""C""";FIAT/UNO; 2020 ;1\r\n\r\nbroken;line\r\n{HEADER}\r\nRJ;X 5" Y;;2020;2'.encode()
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("dump.txt", text)
        archive.writestr("note.txt", "a;b;c;d;e\n" * 3)
    rows = [(1, "a.txt", "abril_2026", text), (2, "b.zip", "marco_2026", packed.getvalue()), (3, "c.txt", "maio_2026", HEADER.encode())]
    files = spark.createDataFrame(rows, "delivery_id long, file_name string, mes_referencia string, content binary")
    landed = land_delivered(files, str(tmp_path / "land"), str(tmp_path / "report")).orderBy("record_no").collect()
    plain, zipped = ([tuple(r)[1:-1] for r in landed if r.delivery_id == i] for i in (1, 2))
    assert plain == zipped
    assert plain[0] == (2, "SP", 'A\r\nB "C"', "FIAT/UNO", "2020", "1")
    assert [r[0] for r in plain] == [2, 5, 6] and plain[2] == (6, "RJ", 'X 5" Y', None, "2020", "2")
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert {r.delivery_id: (r.landed, r.dropped) for r in report} == {1: (3, 2), 2: (3, 2), 3: (0, 0)}


def test_monthly_change_counts_fleets_that_appear_and_vanish(spark):
    rows = [("marco_2026", "A", "X", 2020, 5), ("abril_2026", "A", "X", 2020, 7), ("marco_2026", "A", "Y", 2020, 2), ("abril_2026", "B", "Z", 2021, 1)]
    mart = spark.createDataFrame(rows, "mes_referencia string, marca string, modelo_base string, ano int, qtd_veiculos long")
    found = sorted(tuple(r)[1:] for r in fleet_monthly_change(mart).collect())
    assert found == [("A", "X", 2020, 7, 5, 2), ("A", "Y", 2020, 0, 2, -2), ("B", "Z", 2021, 1, 0, 1)]


def test_relationship_check_finds_a_model_without_specs(spark):
    mart = spark.createDataFrame([("A", "X"), ("A", "Y")], "marca string, modelo_base string")
    specs = spark.createDataFrame([("A", "X")], "marca string, modelo_base string")
    missing = check_relationship(mart, specs, ["marca", "modelo_base"], 1).collect()
    assert [(r.marca, r.modelo_base) for r in missing] == [("A", "Y")]


def test_a_stored_result_outlives_the_tables_on_its_way(spark):
    on_the_way = []

    def make():
        step = stored(spark.range(10), "first_step")
        on_the_way.extend(step.inputFiles())
        return step.where("id > 6")

    result = stored_result(spark, make, "last_step")
    assert sorted(r.id for r in result.collect()) == [7, 8, 9]
    (folder,) = {os.path.dirname(urlparse(f).path) for f in on_the_way}
    assert not os.path.exists(folder)
    assert all(os.path.exists(urlparse(f).path) for f in result.inputFiles())


def test_small_arrivals_share_a_batch(spark, tmp_path):
    paths = landing.landing_paths(str(tmp_path))
    files = spark.createDataFrame([(i, "abril_2026") for i in range(4)], "file_id long, mes_referencia string")
    for i in range(4):
        lines = spark.createDataFrame([(i, 1, HEADER), (i, 2, "SP;X;FIAT/UNO;2020;1")], LINES)
        lines.coalesce(1).write.mode("append").parquet(paths["arrivals"])
    landing.start_landing_stream(spark, paths["arrivals"], files, paths["landing"], paths["report"], paths["checkpoint"]).awaitTermination()
    assert landing.read_landing(spark, paths["landing"]).count() == 4
    assert [p for p in os.listdir(os.path.join(paths["checkpoint"], "commits")) if p.isdigit()] == ["0"]
