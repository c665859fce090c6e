"""How many other flights of the same flyer each flight overlaps.

Two flights overlap when each departs before the other arrives. A flight therefore overlaps all flights that
depart before it arrives, but for itself and those that have arrived when it departs. Both are running counts
over a flyer's departures and arrivals in order of time, so flights are never paired with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.times import parse_time
from contrail.sources.tables import MOST_BUCKETS, buckets_for

#: Bytes of flights whose departures and arrivals one task sorts and counts. Spark's estimate goes by packed files; in memory they take a hundredfold.
TASK_BYTES = 512 * 1024


def count_overlaps(flights: DataFrame) -> DataFrame:
    """``flights``, which are distinct and depart before they arrive, with ``overlaps``.

    Counts run within each flyer's days and start from the totals of the days before, so a busy flyer's flights
    are spread over many tasks. There are more tasks for more flights, so that each needs the same memory.
    """
    event = lambda time, departs: F.struct(parse_time(time).alias("time"), F.lit(departs).alias("departs"))
    # At the same time arrivals come first: a flight may depart just as another arrives.
    events = flights.select("*", F.explode(F.array(event("arrival_time", 0), event("departure_time", 1))).alias("event"))
    events = events.withColumn("day", F.to_date("event.time"))
    tasks = buckets_for(flights, TASK_BYTES)
    if tasks < MOST_BUCKETS:
        events = events.repartition(tasks, "email_address", "day")
    departed, arrived = F.sum("event.departs"), F.sum(1 - F.col("event.departs"))
    days = events.groupBy("email_address", "day").agg(departed.alias("departed"), arrived.alias("arrived"))
    earlier = Window.partitionBy("email_address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("email_address", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("departed", "arrived")])
    so_far = Window.partitionBy("email_address", "day").orderBy("event")
    counted = events.withColumns({"departed": departed.over(so_far), "arrived": arrived.over(so_far)}).join(before, ["email_address", "day"])
    share = F.when(F.col("event.departs") == 1, -F.col("arrived") - F.col("arrived_before")).otherwise(F.col("departed") + F.col("departed_before"))
    return counted.groupBy(*flights.columns).agg((F.sum(share) - 1).alias("overlaps"))
