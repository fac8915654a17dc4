"""The monthly fleet dump: ';'-separated text lines, parsed by position.

Each dump file arrives as numbered lines ``(file_id, line_no, line)``. Line 1
is a header led by a byte-order mark. Records have five fields; a field wholly
enclosed in double quotes may hold ';' and doubled quotes. Lines may end in a
carriage return, and blank, short and long lines occur.

Parsing is one projection of built-in regex functions per line: no shuffle,
no Python, split across the executors by the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_white_space
from fleetlake.operators.joins import join_small
from fleetlake.sources.storage import replace_months

FIELDS = ("uf", "municipio", "marca_modelo", "ano_fabricacao", "qtd_veiculos")
LANDING_COLUMNS = ("file_id", "line_no", *FIELDS, "mes_referencia")

# A field is either wholly quoted (ending right before ';' or the end of the
# line) or any run without ';'. Each match starts at its leading ';', so the
# line is prefixed with one. Possessive quantifiers keep long fields off the stack.
_FIELD = r';("[^"]*+(?:""[^"]*+)*+"(?=;|\z)|[^;]*)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def line_body(line: Column) -> Column:
    """The line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    quoted = F.startswith(token, F.lit('"')) & token.rlike(_QUOTED)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the five positional fields (unquoted, not stripped) and
    ``n_fields``: 0 for an empty line, fields beyond the fifth are counted
    but not returned, absent fields are NULL."""
    body = line_body(F.col(line_col))
    # An empty line has no fields at all, so every field is absent (NULL).
    tokens = F.when(body != "", F.regexp_extract_all(F.concat(F.lit(";"), body), F.lit(_FIELD), F.lit(1)))
    staged = lines.withColumn("_tokens", tokens).withColumn(
        "n_fields", F.when(F.col("_tokens").isNull(), 0).otherwise(F.size("_tokens")).cast("int")
    )
    fields = [
        _unquote(F.try_element_at(F.col("_tokens"), F.lit(i + 1))).alias(name)
        for i, name in enumerate(FIELDS)
    ]
    return staged.select(*[c for c in lines.columns], *fields, "n_fields")


def read_dump(lines: DataFrame) -> DataFrame:
    """Every line but line 1 of its file, split into fields, with its width."""
    body = lines.where(F.col("line_no") != 1).select("file_id", "line_no", "line")
    return split_fields(body).select("file_id", "line_no", *FIELDS, "n_fields")


def drop_malformed(parsed: DataFrame, width: int = 5) -> DataFrame:
    """Records of exactly ``width`` fields, raw and unstripped."""
    return parsed.where(F.col("n_fields") == width).drop("n_fields")


def quarantine_malformed(lines: DataFrame, width: int = 5) -> DataFrame:
    """Lines after line 1 whose width is not ``width``, blank lines included,
    kept as stored with their field count."""
    body = lines.where(F.col("line_no") != 1).select("file_id", "line_no", "line")
    return split_fields(body).where(F.col("n_fields") != width).select(
        "file_id", "line_no", "line", "n_fields"
    )


def strip_fields(df: DataFrame, columns=None) -> DataFrame:
    """Strips surrounding Unicode white space from the given text columns (all
    by default); empty results become NULL."""
    columns = list(columns or df.columns)
    return df.select(
        *[strip_white_space(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def files_with_month(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the listed files, with each file's month; lines of unlisted
    files are ignored. The file list is broadcast when small."""
    months = files.select("file_id", "mes_referencia")
    return join_small(lines, months, "file_id", "inner")


def parse_landing(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line after line 1 of the listed files, split and stripped, with
    its width and month. Width 5 lands; any other width is dropped."""
    parsed = split_fields(
        files_with_month(lines.where(F.col("line_no") != 1), files)
        .select("file_id", "line_no", "line", "mes_referencia")
    )
    return parsed.select(
        "file_id",
        "line_no",
        *[strip_white_space(c).alias(c) for c in FIELDS],
        "mes_referencia",
        "n_fields",
    )


def landing_records(parsed: DataFrame) -> DataFrame:
    """Landed records of ``parse_landing``: five-field lines only."""
    return parsed.where(F.col("n_fields") == 5).select(*LANDING_COLUMNS)


def ingest_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: lines, landed records and dropped lines.

    One aggregation over the lines; the per-file partial counts are combined
    before the shuffle.
    """
    body = line_body(F.col("line"))
    tokens = F.regexp_extract_all(F.concat(F.lit(";"), body), F.lit(_FIELD), F.lit(1))
    width = F.when(body == "", F.lit(0)).otherwise(F.size(tokens))
    after_header = F.col("line_no") != 1
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(after_header & (width == 5)).alias("landed"),
        F.count_if(after_header & (width != 5)).alias("dropped"),
    )
    listed = files.select("file_id", "mes_referencia")
    return (
        listed.join(per_file, "file_id", "left")
        .select(
            "file_id",
            "mes_referencia",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_lines", "landed", "dropped")],
        )
    )


def counts_from_landing(lines: DataFrame, files: DataFrame, landed: DataFrame) -> DataFrame:
    """Per listed file: lines, landed records and dropped lines, without
    splitting any line again: lines are counted as they are, landed records
    are counted from the landing table (its file ids only), and the dropped
    lines are the lines after line 1 that did not land."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("line_no") != 1).alias("_after_header")
    )
    per_file_landed = landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed"))
    listed = files.select("file_id", "mes_referencia")
    joined = listed.join(per_file, "file_id", "left").join(per_file_landed, "file_id", "left")
    landed_n = F.coalesce(F.col("landed"), F.lit(0))
    return joined.select(
        "file_id",
        "mes_referencia",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        landed_n.cast("long").alias("landed"),
        (F.coalesce(F.col("_after_header"), F.lit(0)) - landed_n).cast("long").alias("dropped"),
    )


def write_landing(records: DataFrame, dest: str, months: Iterable[str] = ()) -> None:
    """Writes landed records partitioned by month. Replaces the months present
    in ``records`` and those of ``months``, which may end up empty; the others
    stay as they are."""
    replace_months(records.select(*LANDING_COLUMNS), months, dest)


def land_fleet(records: DataFrame, month: str, dest: str) -> None:
    """Stamps ``month`` on landing records that carry no month (file_id,
    line_no and the five fields) and replaces that month in the landing table
    at ``dest``; other months stay as they are."""
    stamped = records.drop("mes_referencia").withColumn("mes_referencia", F.lit(month))
    write_landing(stamped, dest, [month])


def read_landing(spark, dest: str) -> DataFrame:
    """The landing table written by ``write_landing``, columns in order."""
    schema = (
        "file_id bigint, line_no bigint, uf string, municipio string, marca_modelo string, "
        "ano_fabricacao string, qtd_veiculos string, mes_referencia string"
    )
    return spark.read.schema(schema).parquet(dest).select(*LANDING_COLUMNS)
