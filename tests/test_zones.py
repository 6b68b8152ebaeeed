"""Versioned tables survive writes that fail half way."""

import pytest
from pyspark.sql import functions as F

from lexiforge.sources.zones import latest_version, read_latest, write_version


def test_failed_write_neither_shows_nor_blocks_the_table(spark, tmp_path):
    root = str(tmp_path / "ledger")
    assert read_latest(spark, root) is None
    write_version(spark.range(3), root)
    broken = spark.range(0, 10, 1, 4).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stop"):
            write_version(broken, root)
        assert latest_version(spark, root) == 1 and read_latest(spark, root).count() == 3
    assert write_version(spark.range(5), root).count() == 5
    assert read_latest(spark, root).count() == 5


def test_version_without_rows_is_a_version(spark, tmp_path):
    root = str(tmp_path / "ledger")
    write_version(spark.range(3), root)
    write_version(spark.range(3).where("id > 5"), root)
    assert read_latest(spark, root).count() == 0
