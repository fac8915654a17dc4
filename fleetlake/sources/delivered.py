"""Delivered dump files, plain or zipped, as rows with their bytes.

A task decodes one file at a time as a stream of records, so a file is never
held decompressed. The records go through the same field rules as dump lines.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_white_space
from fleetlake.operators.joins import join_small
from fleetlake.sources.dump import FIELDS, split_fields
from fleetlake.sources.records import split_records
from fleetlake.sources.storage import replace_months, stored

DELIVERED_COLUMNS = ("delivery_id", "record_no", *FIELDS, "mes_referencia")
DELIVERED_SCHEMA = f"delivery_id long, record_no long, {', '.join(f'{c} string' for c in FIELDS)}, mes_referencia string"
_BATCH_CHARS = 1 << 20

def _text_of(content: bytes) -> Iterator[str]:
    """The lines of a file, or of the first member of a zip archive."""
    raw = io.BytesIO(content)
    if content[:4] in (b"PK\x03\x04", b"PK\x05\x06"):
        archive = zipfile.ZipFile(raw)
        members = archive.namelist()
        raw = archive.open(members[0]) if members else io.BytesIO()
    return iter(io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n"))


def file_records(files: DataFrame, key: str) -> DataFrame:
    """Every record of each file: its ``key``, ``record_no`` (from 1, header
    included) and ``line``. ``files`` has the key and ``content``, plain or zipped.

    The records are dealt out anew, so that splitting them into fields is not
    left to the few tasks that unpack the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                numbers: list[int] = []
                lines: list[str] = []
                size = 0

                def out(name=name) -> pa.RecordBatch:
                    names = pa.array([name.as_py()] * len(lines), name.type)
                    return pa.RecordBatch.from_arrays([names, pa.array(numbers, pa.int64()), pa.array(lines, pa.string())], [key, "record_no", "line"])

                for number, line in enumerate(split_records(_text_of(content.as_py() or b"")), 1):
                    numbers.append(number)
                    lines.append(line)
                    size += len(line)
                    if size >= _BATCH_CHARS or len(lines) >= 10_000:
                        yield out()
                        numbers, lines, size = [], [], 0
                yield out()

    schema = f"{key} {files.schema[key].dataType.simpleString()}, record_no long, line string"
    return files.select(key, "content").mapInArrow(read, schema).repartition(key, "record_no")


def read_delivered(deliveries: DataFrame) -> DataFrame:
    """Every record after the header of each delivered file, split into fields.

    ``deliveries`` has ``delivery_id``, ``mes_referencia`` and ``content``. ``record_no`` counts
    all records of a file from 1, header included.
    """
    records = split_fields(file_records(deliveries, "delivery_id").where("record_no > 1")).drop("line")
    return join_small(records, deliveries.select("delivery_id", "mes_referencia"), "delivery_id")


def read_zipped_deliveries(deliveries: DataFrame) -> DataFrame:
    """Records of the deliveries that are zip archives, many archives in parallel."""
    return read_delivered(deliveries.where(F.substring("content", 1, 2) == F.lit(b"PK")))


def land_delivered(deliveries: DataFrame, landing_dir: str, report_dir: str) -> DataFrame:
    """Lands delivered files by month and returns the landed records.

    Every month of ``deliveries`` is replaced, also if nothing of it is well
    formed. The report holds landed and dropped records per file.
    """
    spark = deliveries.sparkSession
    months = [row[0] for row in deliveries.select("mes_referencia").distinct().collect()]
    parsed = stored(read_delivered(deliveries), "delivered_records")
    stripped = (strip_white_space(c).alias(c) for c in FIELDS)
    landed = parsed.where("n_fields = 5").select("delivery_id", "record_no", *stripped, "mes_referencia")
    replace_months(landed, months, landing_dir)
    counts = parsed.groupBy("delivery_id").agg(F.count_if(F.col("n_fields") == 5).alias("landed"), F.count_if(F.col("n_fields") != 5).alias("dropped"))
    files = deliveries.select("delivery_id", "file_name", "mes_referencia").join(counts, "delivery_id", "left")
    replace_months(files.fillna(0, ["landed", "dropped"]), months, report_dir)
    return spark.read.schema(DELIVERED_SCHEMA).parquet(landing_dir).select(*DELIVERED_COLUMNS)
