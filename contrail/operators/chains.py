"""Longest chains of connecting flights per flyer.

Flight B connects after flight A of the same flyer when B leaves from the
airport where A lands, at or after A lands and at most a window (24 hours)
later. The longest chain that ends with B is one more than the longest that
ends with such an A, so one pass over a flyer's flights by departure finds all.

Spark sorts the flights; the pass reads them as they come and remembers, for
each airport, only landings that can still be followed. However many flights a
flyer has, a task holds about a day of them.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.times import epoch_seconds

DAY_SECONDS = 86400


class Landings:
    """Chains that ended at one airport, to be continued by departures in order of time."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.ahead: list[tuple[int, int]] = []
        self.open: deque[tuple[int, int]] = deque()
        self.early: list[tuple[int, int]] = []

    def add(self, landed: int, length: int, departed: int) -> None:
        # A flight with mixed-up times lands before it departs. It is kept apart, as the others are in order of time.
        if landed < departed:
            self.early.append((landed, length))
        else:
            heappush(self.ahead, (landed, length))

    def longest(self, departs: int) -> int:
        """The longest chain that a departure at this time can continue."""
        while self.ahead and self.ahead[0][0] <= departs:
            landed, length = heappop(self.ahead)
            # A shorter chain that landed earlier can't be the longest again.
            while self.open and self.open[-1][1] <= length:
                self.open.pop()
            self.open.append((landed, length))
        while self.open and self.open[0][0] < departs - self.window:
            self.open.popleft()
        self.early = [x for x in self.early if x[0] >= departs - self.window]
        return max([self.open[0][1] if self.open else 0, *(length for _, length in self.early)])


def longest_chain_per_flyer(flights: DataFrame, max_gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per flyer: the most flights in one chain (1 when none connect).

    ``flights`` has ``email_address``, both airport codes, ``dep`` and ``arr``. A flight that lands before it departs
    is followed only by flights that depart no earlier than itself, which keeps such flights from closing a loop.
    """

    def pass_through(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flyer, best, landings = None, 0, defaultdict(lambda: Landings(max_gap_seconds))
        for batch in batches:
            done = []
            for email, origin, target, departs, lands in batch.itertuples(index=False, name=None):
                if email != flyer:
                    if best:
                        done.append((flyer, best))
                    flyer, best = email, 0
                    landings.clear()
                length = landings[origin].longest(departs) + 1 if origin in landings else 1
                landings[target].add(lands, length, departs)
                best = max(best, length)
            yield pd.DataFrame(done, columns=["email_address", "longest_chain"])
        if best:
            yield pd.DataFrame([(flyer, best)], columns=["email_address", "longest_chain"])

    times = [epoch_seconds(F.col(c)).alias(c) for c in ("dep", "arr")]
    ordered = flights.select("email_address", "departure_airport_code", "arrival_airport_code", *times)
    ordered = ordered.repartition("email_address").sortWithinPartitions("email_address", "dep", "arr")
    return ordered.mapInPandas(pass_through, "email_address string, longest_chain long")


# The pass travels with the job, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
