"""Running sums over ordered groups, however many rows a group has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import saved


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``df`` with every one of ``sums`` added up over the rows of its ``group`` up to the row itself, in order.

    All rows are sorted over the tasks together, so a large group is cut into as many parts as it fills. Each part
    is summed by itself, and the sums of the parts before it are added. ``group`` is never null; other nulls come
    first, and rows that are equal in ``order`` keep one order.
    """
    sorted_rows = df.select("*", *[value.alias(name) for name, value in sums.items()]).repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # In a saved table these numbers rise with the rows, and their upper bits name the part.
    placed = saved(sorted_rows).withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    inside = Window.partitionBy("_part", group).orderBy("_at")
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part", group).agg(*[F.sum(name).alias(name) for name in sums])
    before = parts.select("_part", group, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    within = placed.withColumns({name: F.sum(name).over(inside) for name in sums})
    return within.join(before, ["_part", group]).select(*df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])
