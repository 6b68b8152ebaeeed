"""As-of join: for each event, the latest state that is not later than it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, keys: Sequence[str], at: str, value: Column) -> DataFrame:
    """The distinct (keys, ``at``) of ``events``, each with ``value`` of the state of the same keys that
    has the latest ``at`` up to the event's; equal times go to the highest value, null if there is none.

    Both sides are stacked and the last state is carried forward in one sorted pass per key, so no event
    meets more than one state."""
    value = value.alias("_value")
    moments = events.select(*keys, at).distinct().withColumn("_value", F.lit(None)).withColumn("_event", F.lit(True))
    known = states.select(*keys, at, value).where(F.col("_value").isNotNull()).distinct().withColumn("_event", F.lit(False))
    line = Window.partitionBy(*keys).orderBy(at, "_event", "_value").rowsBetween(Window.unboundedPreceding, 0)
    carried = known.unionByName(moments).withColumn("_value", F.last("_value", ignorenulls=True).over(line))
    return carried.where("_event").drop("_event")
