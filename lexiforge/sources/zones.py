"""Staging zones (raw, pre-processed, post-processed) and versioned tables.

A zone is a Parquet folder partitioned by the given columns. Writes use dynamic
partition overwrite, so writing a partition again replaces it and leaves the
others alone, and a retried task or job never duplicates rows.

A versioned table (the ledger, the published words) is a folder of
``version=<n>`` sub-folders. A new version is written beside the old ones and only
becomes visible once Spark has marked it complete with ``_SUCCESS``; readers take
the highest complete version. A table is never overwritten while it is read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_zone(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write ``df`` to the zone at ``path`` and return the zone's rows. They are read with the
    schema of ``df``, so a zone without rows is an empty table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, which cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The version folders under ``root``, and whether Spark has marked them complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = {}
    for entry in files.listStatus(path):
        number = re.fullmatch(r"version=(\d+)", entry.getPath().getName())
        if number:
            found[int(number[1])] = files.exists(hadoop.Path(entry.getPath(), "_SUCCESS"))
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest complete version; what a failed write left behind doesn't count."""
    return max((v for v, complete in _versions(spark, root).items() if complete), default=None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        return None
    return spark.read.parquet(os.path.join(root, f"version={v}"))


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return it, read
    back from storage (which also cuts the lineage). Numbers of failed writes are passed over."""
    v = max(_versions(df.sparkSession, root), default=0) + 1
    return write_table(df, os.path.join(root, f"version={v}"))
