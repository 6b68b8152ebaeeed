"""A table in buckets changes only where it is written to."""

import pytest
from pyspark.sql import functions as F

from lexiforge.sources.keyed import read_keyed, replace_keys

SCHEMA = "key string, n long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keys_are_replaced_and_other_buckets_left_alone(spark, tmp_path):
    root = str(tmp_path / "t")
    assert rows(read_keyed(spark, root, SCHEMA)) == []
    first = [(f"k{i % 200}", i) for i in range(400)] + [(None, 1)]
    replace_keys(spark.createDataFrame(first, SCHEMA), root, ["key"])
    before = set(tmp_path.rglob("*.parquet"))
    change = spark.createDataFrame([("k7", 1000), (None, 2)], SCHEMA)
    gone = spark.createDataFrame([("k7",), ("k8",), (None,)], "key string")
    expected = sorted([r for r in first if r[0] not in ("k7", "k8", None)] + [("k7", 1000), (None, 2)], key=repr)
    for _ in range(2):
        assert rows(replace_keys(change, root, ["key"], gone)) == expected
    written = [p for p in set(tmp_path.rglob("*.parquet")) - before if "data" in p.parts]
    assert 0 < len({p.parent.name for p in written}) <= 3
    assert rows(read_keyed(spark, root, SCHEMA, gone)) == [("k7", 1000), (None, 2)]
    assert rows(read_keyed(spark, root, SCHEMA, gone.limit(0))) == []


def test_failed_write_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "t")
    replace_keys(spark.createDataFrame([("a", 1)], SCHEMA), root, ["key"])
    broken = spark.createDataFrame([("a", 2)], SCHEMA).select("key", F.raise_error(F.lit("stop")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stop"):
        replace_keys(broken, root, ["key"])
    assert rows(read_keyed(spark, root, SCHEMA)) == [("a", 1)]
