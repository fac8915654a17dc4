"""One job per corpus operator: each reads the whole tables of a folder,
applies the operator with its production settings and returns the full result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import language_id, toxicity
from fleetlake.llm.collocations import find_collocations
from fleetlake.llm.decontamination import benchmark_matches
from fleetlake.llm.license_scan import find_licenses
from fleetlake.llm.periodic_runs import collapse_runs
from fleetlake.llm.personal_data import find_personal_data
from fleetlake.llm.quality_resampling import resample
from fleetlake.llm.search import build_index, search
from fleetlake.llm.secret_scan import find_secrets
from fleetlake.llm.shingle_join import shingle_components
from fleetlake.llm.source_mixing import mix_sources
from fleetlake.llm.url_filter import judge_urls
from fleetlake.sources.storage import read_table


def _listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(found: str, kinds: Sequence[str]) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(*kinds))


def _digest(found: str, kinds: Sequence[str]) -> list[Column]:
    """Counts of the base kinds, a checksum of their spans, and all spans."""
    base = _of_kinds(found, kinds)
    counts = [F.size(_of_kinds(found, [k])).cast("long").alias(f"n_{k}") for k in kinds]
    return [*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col(found)).alias("spans")]


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone
    numbers, bank accounts and national ids, so they can be masked."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *_digest("found", ("email", "ip", "card", "phone")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix with weights 3, 1, 2 by source."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents whose five-word shingles overlap by 80% or more."""
    return shingle_components(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *_digest("found", ("assign", "access", "hex")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that give away a benchmark item, to be kept out of training."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~_held_out(4, 2)))
    return language_id.identify_languages(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    network = toxicity.train(docs, labels.where(~_held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, network)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, to respect their terms."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str, most_targets: int = 5000) -> DataFrame:
    """Which documents an importance resampling towards good text selects.

    The target is a sample of at most ``most_targets`` documents labelled good.
    """
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    sample = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_targets)
    return resample(read_table(spark, tables_dir, "documents"), sample)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth document's text."""
    docs = read_table(spark, tables_dir, "documents")
    return search(build_index(docs), docs.where("doc_id % 100 = 0"), id_col="doc_id")


def repeated_words(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, its longest run, and
    checksums of all runs and of the text without their repeats."""
    found = collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = found.select("*", F.array_min(order).alias("longest"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, start, period = -F.col("longest.col1"), F.col("longest.start"), F.col("longest.period")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their URL: by rule where one fits, else by how the URL is written."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed phrases of each language, as candidates for single vocabulary entries."""
    return find_collocations(read_table(spark, tables_dir, "documents"))
