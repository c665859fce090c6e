"""A manifest of a dataset: one hash for the whole, and for every row a short proof that it belongs to it.

Rows are the leaves of a tree. Every sixteen neighbours have a parent, the hash of their hashes, up to one root for
each source, and the sources' roots have parents in the same way. A parent keeps a copy of its hash's state before
each child. To see what root a changed row would lead to, each parent on the way up goes on from the state before
that row's place: it takes in the new hash and those to the right of it, and nothing to the left.

Spark numbers the rows of each source and gives every task stretches of 4,096 neighbours, which hold three levels
of the tree. What stands above a stretch is a tree of its own with that many times fewer leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import saved
from contrail.llm.order import running_sums

#: Children of a parent, and the characters of a hash in hexadecimal.
CHILDREN, DIGEST = 16, 64
#: Levels of parents that one task builds over a stretch of neighbours.
LEVELS = 3


def row_hash(columns: Iterable[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, and ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts]), 256)


class Parent:
    """The hash of up to sixteen children, with its state before each of them; the last state has taken in all."""

    def __init__(self, children: bytes) -> None:
        self.children, self.states = children, [hashlib.sha256()]
        for at in range(0, len(children), DIGEST):
            state = self.states[-1].copy()
            state.update(children[at : at + DIGEST])
            self.states.append(state)

    def digest(self) -> bytes:
        return self.states[-1].hexdigest().encode()

    def with_child(self, place: int, child: bytes) -> bytes:
        """What the hash would be with another child in this place."""
        state = self.states[place].copy()
        state.update(child + self.children[(place + 1) * DIGEST :])
        return state.hexdigest().encode()

    def siblings(self, place: int) -> bytes:
        return self.children[: place * DIGEST] + self.children[(place + 1) * DIGEST :]


def parents_over(leaves: bytes, fewest: int) -> list[list[Parent]]:
    """The parents over neighbours, level by level, until one is left and there are at least ``fewest`` levels."""
    levels: list[list[Parent]] = []
    while len(leaves) > DIGEST or len(levels) < fewest:
        levels.append([Parent(leaves[at : at + CHILDREN * DIGEST]) for at in range(0, len(leaves), CHILDREN * DIGEST)])
        leaves = b"".join(parent.digest() for parent in levels[-1])
    return levels


def stretch(rows: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, list[list[Parent]]]:
    """One stretch's rows in order, and the parents over them. Only a tree's first stretch can be all of a small tree."""
    rows = rows.sort_values("place")
    return rows, parents_over("".join(rows["node"]).encode(), 0 if rows["place"].iloc[0] == 0 else levels)


def in_stretches(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("stretch", F.floor(F.col("place") / CHILDREN**levels))


def tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The node over each stretch of ``nodes``, with the stretch as its place."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, over = stretch(rows, levels)
        node = over[-1][0].digest().decode() if over else rows["node"].iloc[0]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["place"].iloc[:1] // CHILDREN**levels, "node": [node]})

    return saved(in_stretches(nodes.select("tree", "place", "node"), levels).groupBy("tree", "stretch").applyInPandas(top, "tree string, place long, node string"))


PATH = "tree string, place long, top string, slots array<int>, families array<string>"


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For every node its tree's ``top`` and the way there: at each parent its place (``slots``) and all children (``families``)."""
    over = tops(nodes, levels)
    if over.where("place > 0").isEmpty():
        above = over.select("tree", "place", F.col("node").alias("top"), F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("families"))
    else:
        above = paths(over, levels)

    def extend(rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows, over = stretch(rows, levels)
        up, found = up.iloc[0], []
        for at in range(len(rows)):
            slots = [at // CHILDREN**level % CHILDREN for level in range(len(over))]
            families = [parents[at // CHILDREN ** (level + 1)].children.decode() for level, parents in enumerate(over)]
            found.append((up["tree"], rows["place"].iloc[at], up["top"], slots + list(up["slots"]), families + list(up["families"])))
        return pd.DataFrame(found, columns=["tree", "place", "top", "slots", "families"])

    stretches = in_stretches(nodes.select("tree", "place", "node"), levels).groupBy("tree", "stretch")
    return saved(stretches.cogroup(above.groupBy("tree", "place")).applyInPandas(extend, PATH))


def manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The tree over all rows, and for every row its proof and the root that the row as received leads to.

    ``rows`` holds ``doc_id``, ``source``, ``leaf``, the hash of the row when it was stored, and ``received``, its hash
    now. A source's rows go by ``doc_id``, null first, then by ``leaf``; a null source comes first and is one like any
    other. Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (the hash of all siblings on the way up), ``folded_root`` and
    ``verified``, whether that is the root. Repeated rows are leaves of their own; no rows give no root. Other columns
    are not read.
    """
    # The mark keeps a null source apart from an empty one, and before it.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", F.col("leaf").alias("node"), "received")
    leaves = saved(running_sums(saved(leaves), "tree", ["doc_id", "node"], {"place": F.lit(1)}).withColumn("place", F.col("place") - 1))
    within = paths(tops(leaves, levels), levels)
    roots = within.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node"))
    roots = saved(running_sums(roots, "tree", ["source"], {"place": F.lit(1)}).withColumn("place", F.col("place") - 1))
    across = roots.join(paths(roots, levels).drop("tree"), "place").select(F.col("source").alias("tree"), F.col("top").alias("root"), F.col("slots").alias("on"), F.col("families").alias("beyond"))
    above = within.join(across, "tree").select("tree", "place", F.col("top").alias("subroot"), "root", F.concat("slots", "on").alias("slots"), F.concat("families", "beyond").alias("families"))

    def prove(rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows, over = stretch(rows, levels)
        up = up.iloc[0]
        above = [(slot, Parent(family.encode())) for slot, family in zip(up["slots"], up["families"])]
        beyond = b"".join(parent.siblings(slot) for slot, parent in above)
        proofs, folded = [], []
        for at, received in enumerate(rows["received"]):
            way = [(at // CHILDREN**level % CHILDREN, parents[at // CHILDREN ** (level + 1)]) for level, parents in enumerate(over)]
            proofs.append(hashlib.sha256(b"".join(parent.siblings(slot) for slot, parent in way) + beyond).hexdigest())
            node = received.encode()
            for slot, parent in way + above:
                node = parent.with_child(slot, node)
            folded.append(node.decode())
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": up["subroot"], "root": up["root"], "proof_sha256": proofs, "folded_root": folded})

    # Ids travel as text, as pandas has no long that can be null.
    stretches = in_stretches(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), levels).groupBy("tree", "stretch")
    proven = stretches.cogroup(above.groupBy("tree", "place")).applyInPandas(prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.withColumn("doc_id", F.col("doc_id").cast(rows.schema["doc_id"].dataType)).withColumn("verified", F.col("folded_root") == F.col("root"))
