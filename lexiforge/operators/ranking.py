"""Ranking helpers: top-k per group and a dense global rank.

``top_k_per_group`` is ``row_number() <= k`` over a window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
k rows per group and a hot group never reaches one task whole.

``global_rank`` numbers a sorted frame 1..n without a single-partition window: it
range-sorts, materialises the sorted rows with their per-partition position,
counts each partition (a table with one row per partition) and adds the running
offset of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` (order must be total for a
    deterministic numbering). The sorted frame is checkpointed, which cuts the
    lineage so the positions and the counts come from the same materialised rows."""
    spark = df.sparkSession
    from lexiforge.session import checkpoint_root

    checkpoint_root(spark)
    sorted_df = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    with_part = (sorted_df.withColumn("_part", F.shiftright("_row_id", 33))
                 .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a small table whose running sum gives each offset.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = with_part.join(F.broadcast(offsets), "_part")
    return (ranked.withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                              .cast("int"))
            .drop("_row_id", "_part", "_local", "_offset"))
