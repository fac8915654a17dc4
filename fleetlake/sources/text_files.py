"""Dump text files of any size, read in pieces by many tasks.

Spark cuts a file at line ends, but a record with a line break in a quoted field
may lie across a cut. So each piece is first looked through for both cases,
that a field is open where it starts and that none is. Chaining the pieces of a
file then tells which case holds and how many records came before, and each
piece is read once more on its own. The first look only counts: a wrong guess may
take a whole piece for one field, whose text no task should hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_white_space
from fleetlake.operators.joins import small_side
from fleetlake.sources.dump import FIELDS, split_fields
from fleetlake.sources.records import field_stays_open, without_line_end
from fleetlake.sources.storage import replace_months, stored, stored_result

_BATCH_ROWS = 10_000
_BATCH_CHARS = 1 << 20
_PIECE = "source string, piece long"
_SUMMARY = f"{_PIECE}, starts_open boolean, records long, ends_open boolean"
_STARTS = f"{_PIECE}, is_open boolean, before long"
_RECORDS = "source string, record_no long, piece long, part long, line string"


class _Scan:
    """One piece read on the assumption that a field is open at its start, or that none is."""

    def __init__(self, starts_open: bool):
        self.starts_open = self.is_open = starts_open
        self.records = 0

    def add(self, line: str) -> None:
        self.records += not self.is_open
        self.is_open = field_stays_open(line, self.is_open)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    return groupby(rows, key=itemgetter(0, 1))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (source, piece), rows in _pieces(batches):
        scans = [_Scan(False), _Scan(True)]
        for row in rows:
            for scan in scans:
                scan.add(row[-1])
        out = [(source, piece, s.starts_open, s.records, s.is_open) for s in scans]
        names = ["source", "piece", "starts_open", "records", "ends_open"]
        types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def _chained(pieces: pd.DataFrame) -> pd.DataFrame:
    """How each piece of one file starts, and how many records began before it."""
    out, is_open, before = [], False, 0
    source = pieces["source"].iloc[0]
    for piece, cases in pieces.sort_values("piece").groupby("piece"):
        case = cases[cases["starts_open"] == is_open].iloc[0]
        out.append((source, piece, is_open, before))
        is_open, before = bool(case["ends_open"]), before + int(case["records"])
    return pd.DataFrame(out, columns=["source", "piece", "is_open", "before"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that start and end within their piece; of those that do not, and of
    very long ones, numbered parts."""

    def batch_of(source: str, piece: int, found: list[tuple]) -> pa.RecordBatch:
        numbers, parts, texts = zip(*found, strict=True)
        columns = [pa.array([source] * len(found), pa.string()), pa.array(numbers, pa.int64()), pa.array([piece] * len(found), pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.int64()), pa.array(texts, pa.string())], ["source", "record_no", "piece", "part", "line"])

    for (source, piece), rows in _pieces(batches):
        found, held, lines, size, part = [], 0, [], 0, 0
        number = None
        for _, _, starts_open, before, line in rows:
            if number is None:
                # A file read in other pieces than before has no known start here.
                if starts_open is None:
                    raise RuntimeError(f"{source} was cut differently on second reading")
                number, is_open, in_parts = before, starts_open, starts_open
            if not is_open:
                number, in_parts = number + 1, False
            lines.append(line)
            size += len(line) + 1
            is_open = field_stays_open(line, is_open)
            if not is_open or size >= _BATCH_CHARS:
                in_parts = in_parts or is_open
                found.append((number, part if in_parts else None, "\n".join(lines)))
                held, lines, size, part = held + size, [], 0, part + 1
                if len(found) >= _BATCH_ROWS or held >= _BATCH_CHARS:
                    yield batch_of(source, piece, found)
                    found, held = [], 0
        if lines:
            found.append((number, part, "\n".join(lines)))
        if found:
            yield batch_of(source, piece, found)


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the text files at ``path`` (a folder or glob): ``source``,
    ``record_no`` (from 1, header and blank lines included) and ``line``, which
    holds the line breaks of quoted fields. How Spark cuts the files changes no
    record."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source"), F.col("_metadata.file_block_start").alias("piece"), "value", F.monotonically_increasing_id().alias("row")
    )
    summary = lines.select("source", "piece", "value").mapInArrow(_summarise, _SUMMARY)
    starts = stored(summary.groupBy("source").applyInPandas(_chained, _STARTS), "text_pieces")
    placed = lines.join(small_side(starts), ["source", "piece"], "left").sortWithinPartitions("source", "piece", "row")
    found = stored(placed.select("source", "piece", "is_open", "before", "value").mapInArrow(_records, _RECORDS), "text_records")
    parts = F.array_sort(F.collect_list(F.struct("piece", "part", "line"))).alias("parts")
    joined = found.where("part is not null").groupBy("source", "record_no").agg(parts)
    whole = found.where("part is null").select("source", "record_no", "line")
    return whole.union(joined.select("source", "record_no", F.array_join("parts.line", "\n").alias("line")))


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Every record after the first of each dump text file, split into its
    fields: ``source``, ``record_no``, the fields and their number."""
    records = read_text_records(spark, path).where("record_no > 1")
    return split_fields(records).select("source", "record_no", *FIELDS, "n_fields")


def land_month_files(spark: SparkSession, path: str, landing_dir: str, report_dir: str) -> DataFrame:
    """Lands dump text files that lie in one folder per month, as
    ``mes_referencia=abril_2026``, and returns the landed records.

    Every month at ``path`` is replaced. The report holds landed and dropped
    records per month; the first record of a file is its header.
    """
    month = F.url_decode(F.regexp_extract("source", "mes_referencia=([^/]*)", 1))
    parsed = stored_result(spark, lambda: read_dump_text(spark, path).withColumn("mes_referencia", month), "month_records")
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("source")).select(month.alias("mes_referencia")).distinct()
    months = [row[0] for row in files.collect()]
    landed = parsed.where("n_fields = 5").select("record_no", *(strip_white_space(c).alias(c) for c in FIELDS), "mes_referencia")
    replace_months(landed, months, landing_dir)
    counts = parsed.groupBy("mes_referencia").agg(F.count_if(F.col("n_fields") == 5).alias("landed"), F.count_if(F.col("n_fields") != 5).alias("dropped"))
    replace_months(files.join(counts, "mes_referencia", "left").fillna(0), months, report_dir)
    columns = ["mes_referencia", "record_no", *FIELDS]
    schema = f"record_no long, {', '.join(f'{c} string' for c in FIELDS)}, mes_referencia string"
    return spark.read.schema(schema).parquet(landing_dir).select(columns)
