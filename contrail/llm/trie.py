"""The tree of beginnings that conversations share.

A conversation may be stored as a branch: the first turns of another one, followed by its own turns after as many.
Texts are read once. Each turn becomes a reference, the hash of what was said, and each beginning a fingerprint, a
polynomial in its turns. Fingerprints of parts multiply out to that of the whole: appending turns to a beginning
scales the appended sum and adds it. So every branch gets one factor and one offset that carry its own turns'
fingerprints over, and no branched conversation is ever put together.

Beginnings with equal fingerprints are one node. Its conversations must all refer to the same last turn, which, from
the root down, proves that their beginnings are equal; if two ever differ, all is done again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import saved
from contrail.llm.mixing import words
from contrail.llm.order import running_sums

#: Fingerprints are kept modulo each of these primes, whose products fit into a long.
PRIMES = (2147483647, 2147483629, 2147483587)
#: Bases of the polynomial, one for each attempt.
BASES = (1_000_003, 998_244_353, 19_260_817)
#: Neighbouring turns or ids that are handled together; longer runs are cut.
BLOCK_BITS = 12
#: At most this many nodes can each have more than one in as many of all nodes as children.
HOT_PARENTS = 10_000


def power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to the ``exponent``, which isn't negative, modulo ``prime``, by repeated squares."""
    squares = F.array(*[F.struct(F.lit(2**bit).alias("bit"), F.lit(pow(base, 2**bit, prime)).cast("long").alias("square")) for bit in range(31)])
    step = lambda product, at: F.when(exponent.bitwiseAND(at["bit"]) != 0, product * at["square"] % prime).otherwise(product)
    return F.aggregate(F.slice(squares, F.lit(1), F.length(F.bin(exponent))), F.lit(1).cast("long"), step)


def read_turns(conversations: DataFrame, base: int) -> DataFrame:
    """``place`` (from 1), ``ref``, ``words`` and ``upto``, the fingerprint of all turns up to it, of every turn; ``before`` is that without it."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    ref = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = saved(conversations.select("conv_id", "turn", ref.alias("ref"), words("text").alias("words")))
    placed = saved(running_sums(turns, "conv_id", ["turn", "ref"], {"place": F.lit(1)}))
    terms = {f"s{i}": F.pmod(F.xxhash64(F.lit(i), "ref"), F.lit(prime)) * power(base, F.col("place"), prime) % prime for i, prime in enumerate(PRIMES)}
    summed = running_sums(placed.select("*", *[term.alias(f"t{i}") for i, term in enumerate(terms.values())]), "conv_id", ["place"], {f"s{i}": F.col(f"t{i}") for i in range(len(PRIMES))})
    upto = F.array(*[F.col(f"s{i}") % prime for i, prime in enumerate(PRIMES)])
    before = F.array(*[(F.col(f"s{i}") - F.col(f"t{i}")) % prime for i, prime in enumerate(PRIMES)])
    return saved(summed.select("conv_id", "place", "ref", "words", upto.alias("upto"), before.alias("before")))


def carried(prints: str) -> Column:
    """Fingerprints of own turns as those of the branched conversation, by its ``factor`` and ``offset``."""
    return F.array(*[(F.get("offset", F.lit(i)) + F.get("factor", F.lit(i)) * F.get(prints, F.lit(i))) % prime for i, prime in enumerate(PRIMES)])


def beginnings(turns: DataFrame, branches: DataFrame, base: int) -> DataFrame:
    """A row for each beginning of each branched conversation: ``conv_id``, ``depth``, its fingerprint ``upto``, that ``before`` its last turn, ``ref``, ``words``, and whether the conversation ``ends`` there."""
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("own"))
    branches = lengths.join(branches.select("conv_id", "base_id", "head"), "conv_id", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    heads = branches.select(F.col("conv_id").alias("branch"), "base_id", "head").where("head > 0").join(turns.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head")
    heads = saved(heads.select(F.col("branch").alias("conv_id"), F.col("place").alias("depth"), "upto", "before", "ref", "words"))
    opening = heads.groupBy("conv_id").agg(F.max("depth").alias("opened"), F.max_by("upto", "depth").alias("opening"))
    replaced = turns.join(branches.select("conv_id", "head"), "conv_id").where("place = head").select("conv_id", F.col("upto").alias("replaced"))
    nothing = F.array(*[F.lit(0).cast("long")] * len(PRIMES))
    moves = branches.join(opening, "conv_id", "left").join(replaced, "conv_id", "left")
    moves = moves.select("conv_id", "own", "head", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("opening", nothing).alias("opening"), F.coalesce("replaced", nothing).alias("replaced"))
    # A turn that moves from place i to i + n is multiplied by the base to the n. Powers repeat after prime - 1.
    factor = F.array(*[power(base, F.pmod(F.col("opened") - F.col("head"), F.lit(prime - 1)), prime) for prime in PRIMES])
    offset = F.array(*[F.pmod(F.get("opening", F.lit(i)) - F.get("factor", F.lit(i)) * F.get("replaced", F.lit(i)) % prime, F.lit(prime)) for i, prime in enumerate(PRIMES)])
    moves = saved(moves.withColumn("factor", factor).withColumn("offset", offset).withColumn("length", F.col("opened") + F.greatest(F.col("own") - F.col("head"), F.lit(0))))
    # A long conversation's turns are joined with its move block by block.
    block = lambda place: F.shiftright(place, BLOCK_BITS)
    by_block = moves.select("conv_id", "head", "opened", "factor", "offset", F.explode(F.sequence(F.lit(0).cast("long"), block(F.col("own")))).alias("block"))
    own = turns.withColumn("block", block(F.col("place"))).join(by_block, ["conv_id", "block"]).where("place > head")
    own = own.select("conv_id", (F.col("place") - F.col("head") + F.col("opened")).alias("depth"), carried("upto").alias("upto"), carried("before").alias("before"), "ref", "words")
    roots = moves.select("conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("upto"), nothing.alias("before"), F.lit("").alias("ref"), F.lit(0).cast("long").alias("words"))
    ends = moves.select("conv_id", F.col("length").alias("depth"), F.lit(True).alias("ends"))
    rows = heads.unionByName(own).unionByName(roots).join(ends, ["conv_id", "depth"], "left")
    return saved(rows.withColumn("ends", F.col("ends").isNotNull()))


def end_hashes(ends: DataFrame) -> DataFrame:
    """For each node, SHA-256 of the ids of the conversations that end there, in order, comma-joined.

    ``ends`` has ``depth``, ``upto`` and ``conv_id``. Neighbouring ids are joined first, and each node's pieces are then hashed as they come, so no task holds a node's ids.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda conv_id: conv_id.cast("string"))
    pieces = ends.groupBy("depth", "upto", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(F.array_join(ids, ",").alias("piece"))
    keyed = pieces.select(F.concat_ws("/", "depth", F.col("upto").cast("array<string>")).alias("node"), "block", "piece")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, piece in zip(batch["node"], batch["piece"]):
                if node == current:
                    state.update(b",")
                else:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(piece.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    found = keyed.repartition("node").sortWithinPartitions("node", "block").select("node", "piece").mapInPandas(hashed, "node string, ends_sha256 string")
    parts = F.split("node", "/")
    return found.select(F.get(parts, F.lit(0)).cast("long").alias("depth"), F.slice(parts, 2, len(PRIMES)).cast("array<bigint>").alias("upto"), "ends_sha256")


def parent_ids(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``parent_conv_id`` of each node below the root, found by ``before``, however many children a parent has."""
    key = ["depth", "upto"]
    below = nodes.where("depth > 0").select(F.col("depth").alias("at"), F.col("upto").alias("node"), (F.col("depth") - 1).alias("depth"), F.col("before").alias("upto"))
    limit = parents.agg(F.sum("n_children")).first()[0] or 0
    known = parents.select(*key, F.col("conv_id").alias("parent_conv_id"), "n_children")
    # No more than HOT_PARENTS nodes can be this frequent, so they can go to every task; the others' children are few.
    hot = F.broadcast(known.where(F.col("n_children") * HOT_PARENTS > limit).drop("n_children"))
    others = below.join(hot.drop("parent_conv_id"), key, "left_anti").join(known.where(F.col("n_children") * HOT_PARENTS <= limit).drop("n_children"), key)
    return below.join(hot, key).unionByName(others).select(F.col("at").alias("depth"), F.col("node").alias("upto"), "parent_conv_id")


def prefix_tree(conversations: DataFrame, branches: DataFrame, bases: tuple[int, ...] = BASES) -> DataFrame:
    """One row for each beginning that a branched conversation has, from the empty one.

    ``branches`` says of a ``conv_id`` that it opens with the first ``head`` turns of ``base_id`` (all, if there are
    fewer; none, if there is no such conversation) and goes on with its own turns after its first ``head``. A
    conversation without a branch stands as it is, and branches without a conversation count for nothing.

    Turns go by ``turn``, null first, then by a hash of what was said; a repeated row is a turn of its own, and a null
    role or text is empty. Returns ``conv_id``, the smallest of a node's conversations, ``depth``, ``parent_conv_id``
    (the root's is null), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_tokens`` (words of the subtree that need not be stored again) and ``ends_sha256``. No
    conversations give no nodes. Other columns are not read.
    """
    key = ["depth", "upto"]
    for base in bases:
        rows = beginnings(read_turns(conversations.where("conv_id is not null"), base), branches, base)
        nodes = rows.groupBy(*key).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("words").alias("words"), F.min("before").alias("before"), (F.min("ref") == F.max("ref")).alias("equal"))
        nodes = saved(nodes)
        if nodes.where("not equal").isEmpty():
            break
    else:
        raise ValueError("different beginnings share a fingerprint under every base")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("upto")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    # What a node adds is booked on its smallest conversation. Summed from each conversation's end, and then over the
    # conversations of a node, that gives the sums over the node's subtree.
    booked = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("spared"))
    found = rows.select("conv_id", *key, (-F.col("depth")).alias("from_end")).join(booked, ["conv_id", "depth"], "left")
    found = running_sums(found, "conv_id", ["from_end"], {"n_leaves": F.coalesce("leaf", F.lit(0)), "saved_tokens": F.coalesce("spared", F.lit(0))})
    subtrees = found.groupBy(*key).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    complete = nodes.join(subtrees, key).join(end_hashes(rows.where("ends")), key, "left").join(parent_ids(nodes, nodes.where("n_children > 0")), key, "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return complete.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
