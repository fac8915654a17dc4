"""Records of text files and archives, wherever the files are cut.

All dump texts below are made up for the tests.
"""

import random
import time
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from fleetlake.sources import text_files
from fleetlake.sources.records import split_records
from fleetlake.sources.text_files import land_month_files, read_text_records
from fleetlake.sources.zipped import read_zipped_dumps

HEADER = "UF;Município;Marca Modelo;Ano;Qtd"
FIELDS = ['"a\nb ""c"""', '"x;\r\n\r\ny"', "SÃO", "", '5" wheel', '"whole"', '"\n"', "1", '"back"word']


def dump_text(seed, records):
    draw = random.Random(seed)
    made = [";".join(draw.choices(FIELDS, k=draw.choice([5, 5, 5, 4]))) for _ in range(records)]
    return made, "".join(r + draw.choice(["\n", "\r\n"]) for r in [HEADER, *made])


def test_records_end_where_fields_are_closed():
    made, text = dump_text(1, 500)
    assert list(split_records(text.splitlines(keepends=True) if "\r" not in text else [x + "\n" for x in text.split("\n")[:-1]])) == [HEADER, *made]


def test_a_field_of_many_lines_takes_time_in_proportion():
    start = time.process_time()
    (record,) = split_records(['a;"b\n', *["c;d\n"] * 200_000, 'e";f\n'])
    assert record.count("\n") == 200_001 and time.process_time() - start < 5


@pytest.mark.parametrize("most_bytes", ["9", "300", "100000"])
def test_cutting_a_file_changes_no_record(spark, tmp_path, most_bytes):
    expected = set()
    for name in "ab":
        made, text = dump_text(name, 15)
        (tmp_path / f"{name}.txt").write_bytes(("﻿" + text).encode())
        expected |= {(name, i, r) for i, r in enumerate(made, 2)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", most_bytes)
    try:
        rows = read_text_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.source[-5], r.record_no, r.line.removesuffix("\r")) for r in rows if r.record_no > 1}
    assert len(rows) == len(expected) + 2 and found == expected


@pytest.mark.parametrize("step, first", [("_summarise", "a;b"), ("_records", 'a;"b')])
def test_memory_does_not_grow_with_a_piece(step, first):
    def batches():
        for start in range(0, 30_000, 500):
            lines = [f"{first if i == 0 else i};".ljust(1000, "x") for i in range(start, start + 500)]
            known = [pa.array([False] * 500), pa.array([0] * 500)] if step == "_records" else []
            columns = [pa.array(["file"] * 500), pa.array([0] * 500), *known, pa.array(lines)]
            yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])

    tracemalloc.start()
    rows = sum(batch.num_rows for batch in getattr(text_files, step)(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= 2 and peak < 10_000_000


def test_months_are_landed_with_their_counts(spark, tmp_path):
    for month, text in {"abril_2026": f'{HEADER}\nSP;"A\nB";X;2020; 1 \nbroken\n{HEADER}\n', "maio_2026": HEADER}.items():
        (tmp_path / "files" / f"mes_referencia={month}").mkdir(parents=True)
        (tmp_path / "files" / f"mes_referencia={month}" / "dump.txt").write_text(text)
    landed = land_month_files(spark, str(tmp_path / "files"), str(tmp_path / "land"), str(tmp_path / "report")).orderBy("record_no").collect()
    assert [tuple(r)[:5] for r in landed] == [("abril_2026", 2, "SP", "A\nB", "X"), ("abril_2026", 4, *HEADER.split(";")[:3])]
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert {(r.mes_referencia, r.landed, r.dropped) for r in report} == {("abril_2026", 2, 1), ("maio_2026", 0, 0)}


def test_archives_keep_quoted_line_breaks(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "dump.ZIP", "w") as archive:
        archive.writestr("dump.txt", f'﻿{HEADER}\r\nSP;"A\r\nB";X;2020;1')
        archive.writestr("note.txt", "a;b;c;d;e\n" * 3)
    (row,) = read_zipped_dumps(spark, str(tmp_path)).collect()
    assert tuple(row)[1:] == (2, "SP", "A\r\nB", "X", "2020", "1", 5)
