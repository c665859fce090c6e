"""The manifest's tree against a plain recursive one, on small invented tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each node's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf_at in members[i]:
                    proofs[leaf_at] += [nodes[j] for j in run if j != i]
        members = [[x for i in run for x in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows) -> dict:
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in by_source[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return {r: (trees[s][0], root, sha("".join(trees[s][1][i] + above[k]))) for k, s in enumerate(names) for i, r in enumerate(by_source[s])}


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_plain_tree(spark, levels):
    sizes = {"hot": 300, "é": 17, "": 16, "one": 1, None: 33, "B": 2}
    rows = [(i * 7 + 1000 * k, source, f"text {i}" if i % 5 else None) for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "one", "no id"), (None, "one", "")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("clash"))
    hashed = table.repartition(5).select("doc_id", "source", "place", manifest.row_hash(map(F.col, FIELDS)).alias("leaf"), manifest.row_hash([F.col("doc_id"), F.col("source"), F.upper("text")]).alias("received"))
    got = {(r["doc_id"], r["leaf"]): r for r in manifest.manifest(hashed, levels).collect()}
    want = plain_manifest(rows)
    assert len(got) == len(rows)
    for row, expected in want.items():
        found = got[row[0], leaf(row)]
        assert (found["subroot"], found["root"], found["proof_sha256"]) == expected
        # Only the rows whose text has letters were changed.
        assert found["verified"] == (row[2] in (None, ""))
        changed = [r if r != row else (row[0], row[1], row[2] and row[2].upper()) for r in rows]
        if row[0] in (7, 2000, None):
            # Changed rows keep their places, so only sources without ties can be rebuilt in full.
            assert row[0] is None or found["folded_root"] == plain_manifest(changed)[changed[rows.index(row)]][1]


def test_repeated_rows_and_empty_table(spark):
    row = (1, "web", manifest_leaf := sha("a"), manifest_leaf)
    table = spark.createDataFrame([row, row, row], "doc_id long, source string, leaf string, received string")
    got = manifest.manifest(table).collect()
    assert len(got) == 3 and all(r["verified"] and r["root"] == sha(manifest_leaf * 3) for r in got)
    assert manifest.manifest(table.limit(0)).count() == 0
