"""Parsing and landing of raw dump lines, with the mess real files carry.

The files below are made up for the test.
"""

import os
import tempfile

from pyspark.sql import functions as F

from fleetlake.plans import refresh
from fleetlake.sources import dump, text_files

HEADER = "\ufeffUF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos"
FILE_A = [
    HEADER + "\r",
    "SP;SANTOS;VW/GOL 1.0;2015; 7.0\r",
    "",
    "\r",
    "SP;SANTOS;VW/GOL;2015",
    "SP;SANTOS;VW/GOL;2015;1.0;X",
    'MG;"CAMPO; GRANDE";"VW/ ""GOL"" ;X";2014;',
    "UF;Município;Marca Modelo;Ano Fabricação Veículo CRV;Qtd. Veículos",
    "  RJ ; RIO\t;FIAT/UNO;2010;2.0  ",
]
FILE_B = [HEADER, "PR;CURITIBA;HONDA/CIVIC;2020;3.0"]


def dump_frames(spark):
    lines = [(1, i + 1, line) for i, line in enumerate(FILE_A)] + [(2, i + 1, line) for i, line in enumerate(FILE_B)]
    lines.append((99, 1, "not listed"))
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    files_df = spark.createDataFrame(
        [(1, "a.txt", "marco_2026"), (2, "b.txt", "abril_2026")], "file_id bigint, file_name string, mes_referencia string"
    )
    return files_df, lines_df


def test_field_counts_and_quoting(spark):
    _, lines = dump_frames(spark)
    parsed = {(r.file_id, r.line_no): r for r in dump.read_dump(lines).collect()}
    assert (1, 1) not in parsed
    widths = {k: r.n_fields for k, r in parsed.items() if k[0] == 1}
    assert widths == {(1, 2): 5, (1, 3): 0, (1, 4): 0, (1, 5): 4, (1, 6): 6, (1, 7): 5, (1, 8): 5, (1, 9): 5}
    quoted = parsed[(1, 7)]
    assert (quoted.municipio, quoted.marca_modelo, quoted.qtd_veiculos) == ("CAMPO; GRANDE", 'VW/ "GOL" ;X', "")
    blank = parsed[(1, 3)]
    assert (blank.uf, blank.municipio, blank.qtd_veiculos) == (None, None, None)
    short = parsed[(1, 5)]
    assert short.ano_fabricacao == "2015" and short.qtd_veiculos is None
    assert parsed[(1, 2)].qtd_veiculos == " 7.0"


def test_landing_strips_and_drops(spark):
    files, lines = dump_frames(spark)
    landed = {(r.file_id, r.line_no): r for r in dump.landing_records(dump.parse_landing(lines, files)).collect()}
    assert sorted(landed) == [(1, 2), (1, 7), (1, 8), (1, 9), (2, 2)]
    padded = landed[(1, 9)]
    assert (padded.uf, padded.municipio, padded.qtd_veiculos, padded.mes_referencia) == ("RJ", "RIO", "2.0", "marco_2026")
    assert landed[(1, 7)].qtd_veiculos is None
    assert landed[(1, 8)].uf == "UF"


def test_ingest_counts_law(spark):
    files, lines = dump_frames(spark)
    counts = {r.file_id: r for r in dump.ingest_counts(lines, files).collect()}
    assert set(counts) == {1, 2}
    a = counts[1]
    assert (a.n_lines, a.landed, a.dropped) == (9, 4, 4)
    for r in counts.values():
        assert r.landed + r.dropped + 1 == r.n_lines


def test_quarantine_complements_records(spark):
    _, lines = dump_frames(spark)
    quarantined = dump.quarantine_malformed(lines).where(F.col("file_id") == 1).collect()
    assert sorted((r.line_no, r.n_fields) for r in quarantined) == [(3, 0), (4, 0), (5, 4), (6, 6)]
    assert [r.line for r in quarantined if r.line_no == 4] == ["\r"]


def test_reload_replaces_only_its_month(spark):
    files, lines = dump_frames(spark)
    landing_dir = os.path.join(tempfile.mkdtemp(prefix="fleetlake-landing-"), "landing")
    first = sorted(map(tuple, refresh.land_dump(files, lines, landing_dir).collect()))
    again = sorted(map(tuple, refresh.reload_month(files, lines, landing_dir, "marco_2026").collect()))
    twice = sorted(map(tuple, refresh.reload_month(files, lines, landing_dir, "marco_2026").collect()))
    assert first == again == twice
    assert len(first) == 5


def test_text_files_parse_like_the_line_table(spark):
    folder = tempfile.mkdtemp(prefix="fleetlake-dump-text-")
    for name, rows in (("a.txt", FILE_A), ("b.txt", FILE_B)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(rows) + "\n")
    from_files = text_files.read_dump_text(spark, folder)
    _, lines = dump_frames(spark)
    from_table = dump.read_dump(lines.where(F.col("file_id") < 99))
    columns = [*dump.FIELDS, "n_fields"]

    def rows(df):
        return sorted((tuple(r) for r in df.select(columns).collect()), key=repr)

    assert rows(from_files) == rows(from_table)


def test_land_fleet_stamps_and_replaces_one_month(spark):
    files, lines = dump_frames(spark)
    records = dump.landing_records(dump.parse_landing(lines, files))
    dest = os.path.join(tempfile.mkdtemp(prefix="fleetlake-land-"), "landing")
    dump.write_landing(records, dest)
    march = records.where(F.col("mes_referencia") == "marco_2026").drop("mes_referencia")
    dump.land_fleet(march.where(F.col("line_no") == 2), "marco_2026", dest)
    landed = dump.read_landing(spark, dest)
    assert landed.where(F.col("mes_referencia") == "marco_2026").count() == 1
    assert landed.where(F.col("mes_referencia") == "abril_2026").count() == 1


def test_counts_from_landing_equal_counts_from_parsing(spark):
    files, lines = dump_frames(spark)
    records = dump.landing_records(dump.parse_landing(lines, files))
    direct = sorted(map(tuple, dump.ingest_counts(lines, files).collect()))
    derived = sorted(map(tuple, dump.counts_from_landing(lines, files, records.select("file_id")).collect()))
    assert direct == derived
