"""Prepares a corpus for training: five stages over the documents table.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again for the next one. All but the last return the
columns of documents; the last returns them with the number of copies each
document has in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import language_id
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.secret_scan import mask_secrets
from fleetlake.llm.shingle_join import shingle_components
from fleetlake.llm.source_mixing import count_words, mix_sources
from fleetlake.operators.row_marks import marked_rows
from fleetlake.sources.storage import read_table, stored, stored_result


#: Tells rows apart within a stage, as ids may be missing or repeated.
ROW_KEY = "_row_key"


def keyed(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a key for each row, written once so that every reader sees the same keys."""
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), name)


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language can be told."""
    return language_id.keep_identified(docs, language_id.train(docs))


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row, that with the smallest id, of each group of near duplicates."""
    rows = keyed(docs, "distinct_rows")

    def kept() -> DataFrame:
        groups = shingle_components(rows, ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
        # Numbers only are aggregated: first the smallest id of a group, then one of the rows that have it.
        placed = stored(groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY), "distinct_groups")
        least = placed.groupBy("component_id").agg(F.min("doc_id").alias("least"))
        first = placed.join(least, "component_id").where("doc_id <=> least")
        return first.groupBy("component_id").agg(F.min(ROW_KEY).alias(ROW_KEY)).select(ROW_KEY)

    return marked_rows(rows, stored_result(spark, kept, "distinct_kept"), ROW_KEY).select(docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that give away benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts, and counts their characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws the mix: documents with at least one copy, and how many."""
    rows = keyed(count_words(docs, docs.columns, "text", "_words"), "mixed_rows")
    copies = mix_sources(rows, row_col=ROW_KEY).where("copies > 0").select(F.col("row_key").alias(ROW_KEY), "copies")
    taken = (F.col("copies") * F.col("_words")).alias("taken")
    return marked_rows(rows, copies, ROW_KEY).select(*docs.columns, "copies", taken)


STAGES = [
    ("identify languages", identified),
    ("join near duplicates", distinct),
    ("remove benchmark leaks", decontaminated),
    ("mask secrets", masked),
    ("mix sources", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
