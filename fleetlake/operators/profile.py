"""Profiles of the raw dump before loading, and of the landing table.

All are aggregations over the parsed lines (exact counts combined on the map
side) or top-k per group with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_white_space
from fleetlake.operators.aggregates import top_per_group
from fleetlake.sources.dump import FIELDS, drop_malformed, files_with_month, line_body, read_dump, split_fields

APPROX_RSD = 0.01


def profile_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per month with lines: files, bytes (UTF-8 plus one per line), the
    header of the lowest file, records after line 1 and distinct states of
    five-field records (unstripped).

    One pass over the lines: they are first reduced per (month, file, state),
    a few rows per file, and the month figures come from that reduction.
    """
    parsed = split_fields(files_with_month(lines, files).select("file_id", "line_no", "line", "mes_referencia"))
    header_text = F.regexp_replace(line_body(F.col("line")), "^\ufeff", "")
    record_state = F.when((F.col("line_no") != 1) & (F.col("n_fields") == 5), F.col("uf"))
    per_file = parsed.groupBy("mes_referencia", "file_id", record_state.alias("_state")).agg(
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.count_if(F.col("line_no") != 1).alias("_records"),
        F.max(F.when(F.col("line_no") == 1, header_text)).alias("_header"),
    )
    return per_file.groupBy("mes_referencia").agg(
        F.count_distinct("file_id").cast("long").alias("n_files"),
        F.sum("_bytes").cast("long").alias("size_bytes"),
        F.min_by("_header", F.struct("file_id", F.col("_header").isNull())).alias("header"),
        F.sum("_records").cast("long").alias("n_records"),
        F.count_distinct("_state").cast("long").alias("n_states"),
    )


def _records_by_month(lines: DataFrame, files: DataFrame) -> DataFrame:
    return files_with_month(drop_malformed(read_dump(lines)), files)


def profile_top_values(records: DataFrame, column: str, k: int = 5, group: str = "mes_referencia") -> DataFrame:
    """Per group, the ``k`` values of ``column`` with the most records; ties
    go to the smaller value."""
    counts = records.groupBy(group, column).agg(F.count(F.lit(1)).alias("n_records"))
    return top_per_group(counts, [group], [F.desc("n_records"), F.asc(column)], k)


def profile_top_states(lines: DataFrame, files: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` states with the most five-field records."""
    top = profile_top_values(_records_by_month(lines, files), "uf", k)
    return top.select("mes_referencia", F.col("rank").cast("int"), "uf", F.col("n_records").cast("long"))


def profile_non_numeric(records: DataFrame, column: str, group: str = "mes_referencia") -> DataFrame:
    """Per group, how often each stripped value of ``column`` that is not all
    digits occurs ('' included)."""
    value = F.coalesce(strip_white_space(column), F.lit(""))
    return (
        records.select(group, value.alias("_v"))
        .where(~F.col("_v").rlike(r"^[0-9]+\z"))
        .groupBy(group, "_v")
        .agg(F.count(F.lit(1)).cast("long").alias("n_records"))
    )


def profile_non_numeric_years(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per month, the non-numeric year values of the raw dump and their counts."""
    odd = profile_non_numeric(_records_by_month(lines, files), "ano_fabricacao")
    return odd.select("mes_referencia", F.col("_v").alias("ano_value"), "n_records")


def profile_sample(lines: DataFrame, n: int = 5) -> DataFrame:
    """Per file, its first ``n`` well-formed records, raw."""
    records = drop_malformed(read_dump(lines))
    first = top_per_group(records, ["file_id"], [F.asc("line_no")], n, "_rank")
    return first.select("file_id", "line_no", *FIELDS)


def profile_distinct_approx(fleet: DataFrame, columns=("uf", "municipio", "marca_modelo"), rsd: float = APPROX_RSD) -> DataFrame:
    """Per month, HyperLogLog++ estimates of distinct non-NULL values, with
    fixed memory per group whatever the data size."""
    return fleet.groupBy("mes_referencia").agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(f"n_{c}") for c in columns]
    )


def explore_dump(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One long report of the pre-load profile: summary figures, top states,
    odd years and the sample, as (mes_referencia, section, item, value)."""
    summary = profile_summary(lines, files)
    s_long = summary.select(
        "mes_referencia",
        F.lit("summary").alias("section"),
        F.explode(
            F.create_map(
                *[
                    x
                    for c in ("n_files", "size_bytes", "header", "n_records", "n_states")
                    for x in (F.lit(c), F.col(c).cast("string"))
                ]
            )
        ).alias("item", "value"),
    )
    top = profile_top_states(lines, files).select(
        "mes_referencia",
        F.lit("top_state").alias("section"),
        F.format_string("%d %s", "rank", "uf").alias("item"),
        F.col("n_records").cast("string").alias("value"),
    )
    odd = profile_non_numeric_years(lines, files).select(
        "mes_referencia",
        F.lit("non_numeric_year").alias("section"),
        F.col("ano_value").alias("item"),
        F.col("n_records").cast("string").alias("value"),
    )
    sample = files_with_month(profile_sample(lines), files).select(
        "mes_referencia",
        F.lit("sample").alias("section"),
        F.format_string("%d:%d", "file_id", "line_no").alias("item"),
        F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in FIELDS]).alias("value"),
    )
    return s_long.unionByName(top).unionByName(odd).unionByName(sample)
