"""Group summaries attached to every row, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices that a group is dealt over.
SLICES = 64


def slice_of(column: str):
    """The slice of a row, from a column that differs within its group."""
    return F.pmod(F.xxhash64(column), F.lit(SLICES)).cast("int")


def with_group_summary(rows: DataFrame, keys: list[str], value: str, largest: bool = False,
                       weight: str | None = None) -> DataFrame:
    """Add ``group_pick``, the smallest (or largest) ``value`` of each row's
    group, ``group_rows`` and, for a ``weight`` column, its sum ``group_weight``.

    Each group is summed up per slice before its slices meet, so no task ever
    holds a group: at most ``SLICES`` rows a group come together. ``rows`` is
    read twice and should be a stored table. Keys must not be null."""
    pick = F.max if largest else F.min
    dealt = rows.withColumn("_slice", slice_of(value))
    sums = [pick(value).alias("_pick"), F.count(F.lit(1)).alias("_rows")]
    slices = dealt.groupBy(*keys, "_slice").agg(*sums, *([F.sum(weight).alias("_weight")] if weight else []))
    group = Window.partitionBy(*keys)
    found = slices.select(
        *keys, "_slice", pick("_pick").over(group).alias("group_pick"), F.sum("_rows").over(group).alias("group_rows"),
        *([F.sum("_weight").over(group).alias("group_weight")] if weight else []))
    return dealt.join(found, [*keys, "_slice"]).drop("_slice")
