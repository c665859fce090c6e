"""Invented documents that the operators of this folder share; no text, name or number in them is real."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "dor", "pi", "nas", "gu", "her"]
FIELDS = "doc_id long, text string, lang string, source string, words string, kind string, step int, start int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts, langs=None, sources=None):
    """Documents numbered from 0, with more columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "web", "x", "y", 3, 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS)


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, tiny, repeated and very long texts among ordinary ones."""
    return [None, "", " \n\t ", ".", "ka", prose(1, 60), prose(1, 60), prose(2, 40_000), "ka " * 3000, "é ü 漢字 😀", *(prose(s, 80) for s in range(10, 30))]
