"""Zipped monthly dumps in a folder: many archives read in parallel.

Each archive is one binary row (at most 2 GB); its first member is unpacked
inside the task as a stream of records, so no task holds a whole unpacked dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.delivered import file_records
from fleetlake.sources.dump import FIELDS, split_fields


def read_zipped_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Every record after the header of each zip archive at ``path`` (a folder
    or glob): ``source``, ``record_no``, the five fields and their number. Line
    breaks inside quoted fields are kept."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(path).withColumnRenamed("path", "source")
    return split_fields(file_records(archives, "source").where("record_no > 1")).select("source", "record_no", *FIELDS, "n_fields")
