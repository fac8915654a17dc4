"""Landing dump files as they arrive, with Structured Streaming.

Each dump file arrives as one or more Parquet files of its numbered lines
``(file_id, line_no, line)`` dropped into an arrivals folder. A file-source
stream picks arrivals up oldest first; every micro-batch parses its lines
exactly as the batch landing does and writes them into the landing table,
partitioned by month and batch. Parts of one dump file add up, while a batch
replayed after a restart from the checkpoint rewrites its own partitions
instead of adding rows. A late file of an earlier month lands in its own
month, however old it is. Line counts are written the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import dump as dump_src

#: Arrival files that a micro-batch takes together, by their size.
BATCH_BYTES = 256 << 20
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
LANDING_SCHEMA = (
    "file_id bigint, line_no bigint, uf string, municipio string, marca_modelo string, "
    "ano_fabricacao string, qtd_veiculos string, mes_referencia string"
)
REPORT_SCHEMA = "file_id bigint, mes_referencia string, n_lines bigint, landed bigint, dropped bigint"


def _write_batch(df: DataFrame, batch_id: int, dest: str) -> None:
    """Replaces what an earlier run of the same batch wrote, and nothing else."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mes_referencia", "batch_id")
        .parquet(dest)
    )


def land_batch(lines: DataFrame, files: DataFrame, landing_dir: str, report_dir: str, batch_id: int) -> None:
    """Lands one micro-batch and writes the counts of its lines.

    The batch is split once and cached for its two writes; a micro-batch is
    bounded, so the cache is bounded too. A few large arrival files would keep
    only a few cores busy, so their lines are dealt out before they are split.
    """
    spread = lines.repartition(2 * lines.sparkSession.sparkContext.defaultParallelism)
    parsed = dump_src.parse_landing(spread, files).persist()
    try:
        records = dump_src.landing_records(parsed)
        _write_batch(records, batch_id, landing_dir)
        batch_files = files.join(lines.select("file_id").distinct(), "file_id", "left_semi")
        _write_batch(dump_src.counts_from_landing(lines, batch_files, records.select("file_id")), batch_id, report_dir)
    finally:
        parsed.unpersist()


def start_landing_stream(
    spark: SparkSession,
    arrivals_dir: str,
    files: DataFrame,
    landing_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Starts the stream that lands every arrived dump file.

    ``files`` is the dump file list (file_id to month). With
    ``available_now`` the stream processes what has arrived and stops; otherwise
    it keeps polling. A batch takes arrival files up to ``BATCH_BYTES``, so that
    many small files share its fixed costs, or ``files_per_batch`` if given.
    Progress is kept per processed arrival file in ``checkpoint_dir``.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    arrivals = (
        spark.readStream.schema(LINES_SCHEMA)
        .options(**limit)
        .option("maxFileAge", "36500d")  # the default skips files a week older than the newest
        .parquet(arrivals_dir)
    )
    months = files.select("file_id", "mes_referencia")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, months, landing_dir, report_dir, batch_id)

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The streamed landing table, columns in landing order."""
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_dir).select(*dump_src.LANDING_COLUMNS)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Per dump file, its lines, landed records and dropped lines over all parts."""
    counts = spark.read.schema(REPORT_SCHEMA).parquet(report_dir).groupBy("file_id", "mes_referencia")
    return counts.agg(*(F.sum(c).alias(c) for c in ("n_lines", "landed", "dropped")))


def landing_paths(base: str) -> dict[str, str]:
    """Conventional layout of one streamed landing below ``base``."""
    return {
        "arrivals": os.path.join(base, "arrivals"),
        "landing": os.path.join(base, "fleet_landing"),
        "report": os.path.join(base, "ingest_report"),
        "checkpoint": os.path.join(base, "_checkpoint"),
    }
