"""Every operator takes empty tables, null and odd texts, and columns named like its own."""

from __future__ import annotations

import pytest

from contrail.llm import chat
from tests.llm.conftest import table


def benchmark(spark):
    return spark.createDataFrame([(1, "ka lo mi ten ra su vel"), (2, None), (3, "")], "item_id long, text string")


def labels(spark, rows=((5, 1), (6, 0), (None, 1), (7, None), (999, 1))):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_odd_conversations(spark):
    # Made-up turns: repeated rows, nulls in every column but the id, and no reply at all.
    rows = [(1, 0, "user", None), (1, 0, "user", None), (1, None, None, "late"), (2, 5, "assistant", ""), (3, 1, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.digests(chat.examples(turns)).collect()}
    assert got == {1: (3, 0), 2: (1, 0), 3: (1, 0)}
    assert chat.digests(chat.examples(turns.limit(0))).count() == 0
