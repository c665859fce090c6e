"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints within the radius meet in the middle: each emits the variants of itself within half the
radius, and equal variants bring the two together. For the odd radius three, one side has to go two steps and
the other one. Which one follows from parity, as only fingerprints of unlike parity differ in three bits: those
with an even number of ones take the second step. Of three differing bits two lie in the same half of the
fingerprint, so the two steps never need to cross halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import read_table, saved, text_slices
from contrail.llm.components import connected_components

BITS, RADIUS, SHINGLE_WORDS = 64, 3, 3

#: Bit masks of no step, one step, and two steps within a half.
STEPS = [0, *(1 << i for i in range(BITS))]
PAIRS = [1 << i | 1 << j for half in (range(32), range(32, BITS)) for i in half for j in half if i < j]


def signed(values: list[int]) -> list[int]:
    return [v - (1 << BITS) if v >> (BITS - 1) else v for v in values]


def fingerprint(words: list[bytes], size: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the XXH64 hashes of all shingles, repeats included; 0 without words."""
    if not words:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (a signed long) of every whole text; a null text counts as empty."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Bytes have just the six ASCII white-space characters and lower-case only A to Z.
            prints = [fingerprint(text.encode("utf-8", "replace").lower().split(), size) for _, run in text_slices(batch["text"]) for text in run]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(prints, dtype=np.uint64).view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(apply, docs.select("doc_id").schema.add("fingerprint", "long"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` between distinct fingerprints that differ in at most ``RADIUS`` bits.

    Those that share a variant are all linked to one of them that took at most one step to it, which keeps the
    links as few as the variants while every pair within the radius stays connected.
    """
    masks = np.array(signed(STEPS + PAIRS))
    even = F.bit_count("fingerprint") % 2 == 0
    flips = F.when(even, F.lit(masks.tolist())).otherwise(F.lit(masks[: len(STEPS)].tolist()))
    # Each fingerprint becomes hundreds of rows, so the few bytes of fingerprints are first dealt to as many tasks as the rows need.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks).select(F.posexplode(F.transform(flips, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("step", "variant"))

    def collide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, hub, near = None, 0, False
        for batch in batches:
            variant, step = batch["variant"].to_numpy(), batch["step"].to_numpy()
            own = variant ^ masks[step]
            first = np.append(True, variant[1:] != variant[:-1])
            first[0] = last is None or variant[0] != last
            # The first of each run has taken the fewest steps; a run may go on from the batch before.
            at = np.maximum.accumulate(np.where(first, np.arange(len(own)), -1))
            hubs, close = np.where(at < 0, hub, own[at]), np.where(at < 0, near, step[at] < len(STEPS))
            last, hub, near = variant[-1], hubs[-1], close[-1]
            found = close & ~first
            yield pd.DataFrame({"a": hubs[found], "b": own[found]})

    together = variants.repartition("variant").sortWithinPartitions("variant", "step").mapInPandas(collide, "a long, b long")
    return together.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The group of near duplicates of every document.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` in hexadecimal digits, and
    ``component_id``, the smallest ``doc_id`` reachable over fingerprints that differ in at most three bits.
    Texts without words, null included, have fingerprint zero and so form a group. Fingerprints are compared
    once however many documents share them. Other columns are neither read nor returned.
    """
    prints = saved(fingerprints(docs, size))
    least = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    reached = connected_components(near_links(least.select("fingerprint")))
    grouped = least.join(reached, least["fingerprint"] == reached["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
