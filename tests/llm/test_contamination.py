"""Contaminated documents against a plain comparison of all runs of words, short items included. All texts are invented."""

from __future__ import annotations

import re

from contrail.llm import decontamination
from tests.llm.conftest import prose, table


def runs(text: str | None, count: int) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + count]) for i in range(len(words) - count + 1)}


def test_equals_a_plain_comparison(spark):
    long, items = prose(1, 60), {1: prose(2, 30), 2: prose(3, 8), 3: "Ka lo, mi!", 4: "quux", 5: None, 6: "", 7: prose(4, 5), 8: "never said here at all"}
    half = " ".join(items[1].split()[:15])
    texts = [long, f"{long} {items[1].upper()} {prose(5, 300)}", f"{long} {half}", f"quux {long}", f"{long} ka LO -- mi", "ka lo", f"{items[2]} {items[7]}", None, ""]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contaminated(table(spark, texts), benchmark).collect()}
    want = {}
    for item_id, item in items.items():
        count = min(5, len(re.findall(r"[^\W_]+", item or "")))
        for doc_id, text in enumerate(texts):
            of = runs(item, count) if count else set()
            if of and len(of & runs(text, count)) >= 0.8 * len(of):
                want[doc_id, item_id] = len(of & runs(text, count)) / len(of)
    assert got == want and {(1, 1), (3, 4), (4, 3), (6, 2), (6, 7)} <= set(want)
