"""A table kept in buckets by key, so that new rows rewrite only the buckets that their keys fall into.

``data/<write>/bucket=<n>`` holds rows, and a small versioned index says which write holds each bucket now. A
write adds its folder first and the index last: until then readers see the old table, and a write that
fails changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiforge.sources.zones import read_latest, write_version

BUCKETS = 64


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _same(keys: Sequence[str]) -> list[Column]:
    """The rows "old" and "new" have equal keys, null being equal to null."""
    return [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]


def _index(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each bucket that holds rows; never more than ``BUCKETS`` entries."""
    index = read_latest(spark, f"{root}/index")
    return {} if index is None else {r["bucket"]: r["folder"] for r in index.collect()}


def _read(spark: SparkSession, index: dict[int, str], schema) -> DataFrame:
    paths = [f"{folder}/bucket={bucket}" for bucket, folder in index.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, root: str, schema, wanted: DataFrame | None = None) -> DataFrame:
    """The rows of the table at ``root``; none if nothing was written there. With ``wanted``, a table of
    keys, only their rows are given and only their buckets read."""
    index = _index(spark, root)
    if wanted is None:
        return _read(spark, index, schema)
    keys = wanted.columns
    touched = {r[0] for r in wanted.select(_bucket(keys)).distinct().collect()}
    rows = _read(spark, {b: f for b, f in index.items() if b in touched}, schema)
    return rows.alias("old").join(wanted.alias("new"), _same(keys), "left_semi")


def replace_keys(rows: DataFrame, root: str, keys: Sequence[str], replaced: DataFrame | None = None) -> DataFrame:
    """Put ``rows`` in the place of all rows whose keys occur in ``replaced`` (by default in ``rows``), and return the table.

    Keys are compared with null equal to null. A key in ``replaced`` without new rows loses its old ones."""
    spark = rows.sparkSession
    replaced = (rows if replaced is None else replaced).select(*keys).distinct()
    touched = {r[0] for r in replaced.select(_bucket(keys)).distinct().collect()}
    index = _index(spark, root)
    old = _read(spark, {b: folder for b, folder in index.items() if b in touched}, rows.schema).alias("old")
    kept = old.join(replaced.alias("new"), _same(keys), "left_anti")
    folder = f"{root}/data/{uuid.uuid4().hex}"
    bucketed = kept.unionByName(rows).withColumn("bucket", _bucket(keys))
    bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema(bucketed.schema).parquet(folder).select("bucket").distinct().collect()
    index = {b: f for b, f in index.items() if b not in touched} | {r["bucket"]: folder for r in written}
    write_version(spark.createDataFrame(sorted(index.items()), "bucket int, folder string"), f"{root}/index")
    return _read(spark, index, rows.schema)
