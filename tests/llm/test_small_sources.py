"""Quality verdicts in sources of few documents, on invented texts."""

from __future__ import annotations

from contrail.llm import outliers
from tests.llm.conftest import prose, table


def kept(spark, sizes: dict, junk: dict) -> dict:
    """Which documents stay, by source; each source has so many ordinary documents and so many with marks at every word."""
    rows = [(source, False) for source, n in sizes.items() for _ in range(n)] + [(source, True) for source, n in junk.items() for _ in range(n)]
    texts = [prose(i, 100) if not bad else " ".join(w + "%%%" for w in prose(i, 100).split()) for i, (_, bad) in enumerate(rows)]
    found = {r["doc_id"]: r["kept"] for r in outliers.judge_quality(table(spark, texts, sources=[source for source, _ in rows])).collect()}
    return {key: [found[i] for i, row in enumerate(rows) if row == key] for key in set(rows)}


def test_verdicts_do_not_turn_with_the_number_of_rows(spark):
    for size in (3, 60, 199, 201):
        got = kept(spark, {"large": 250, "small": size, None: 30}, {"small": 1, None: 2})
        assert all(all(stays) != bad for (_, bad), stays in got.items()), size
