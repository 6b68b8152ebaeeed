"""Loading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiforge.session import prepare, table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned and filters pushed
    into the Parquet scan by Catalyst as the caller narrows the frame."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))
