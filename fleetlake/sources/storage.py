"""Where jobs read their inputs and keep what they write.

Tables are Parquet files named after the table inside one folder. Written
tables and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``; a local session without one gets a fresh folder.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders written by ``stored`` on the way to a result that will not need them.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session. Only a local session
    without that setting gets a new folder of its own, which is then also set
    as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fleetlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables below the shared folder."""
    return os.path.join(shared_dir(spark), "fleetlake", *parts)


def table_id(tables_dir: str) -> str:
    """A name for what is made from one folder of tables, so that a later run
    over the folder finds it and runs over other folders do not."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for jobs whose output must start empty."""
    return job_dir(spark, job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """Writes ``df`` once as Parquet to a new folder, with Spark's writer ``options``,
    and returns the written table.

    Later steps read the files, so nothing is computed twice, no earlier run's
    rows are reused, and a lost executor costs no more than its current tasks.
    """
    path = run_dir(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores what ``make`` returns, then deletes the tables that ``make`` stored on its way.

    The result is read from its own table, so nothing needs the others any more.
    """
    passing: list[str] = []
    before = _passing.set(passing)
    try:
        result = make()
    finally:
        _passing.reset(before)
    result = stored(result, name)
    for written in passing:
        path = spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def _partition_folder(month: str) -> str:
    """The folder Spark gives a month's partition, special characters escaped."""
    return "mes_referencia=" + re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", month)


def replace_months(df: DataFrame, months: Iterable[str], dest: str) -> None:
    """Replaces ``months`` in the table at ``dest``, partitioned by month.

    Other months stay as they are. A month without rows in ``df`` ends up
    empty: the partition writer skips it, so it is overwritten on its own.
    """
    seen = Observation()
    written = df.observe(seen, F.collect_set("mes_referencia").alias("months"))
    written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes_referencia").parquet(dest)
    for month in sorted(set(months) - set(seen.get["months"])):
        df.drop("mes_referencia").limit(0).write.mode("overwrite").parquet(os.path.join(dest, _partition_folder(month)))
