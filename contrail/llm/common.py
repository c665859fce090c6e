"""Helpers that several text operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

#: Characters of text that a Python worker takes apart at a time; bounds its memory whatever a batch holds.
SLICE_CHARS = 2_000_000

ALPHANUMERIC = re.compile(r"[^\W_]+")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fold(doc_id: str, of: int) -> Column:
    """A document's fold from 0 to ``of`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def text_slices(texts: pd.Series, limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about ``limit`` characters, each with the position of its first; null becomes empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def plain_words(text: str) -> list[str]:
    """Lower-case runs of letters and digits, so case, punctuation and mark-up don't matter."""
    return ALPHANUMERIC.findall(text.lower())


def hashed_words(texts: list[str], split: Callable[[str], list] = plain_words) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of ``texts`` in order, and for each the position of its text."""
    words: list = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        found = split(text)
        counts[i] = len(found)
        words += found
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, dtype=np.uint64)
    return hashes, np.repeat(np.arange(len(texts)), counts)


#: Rows of a few numbers or short texts that are sent whole to every executor at most: some 50 MB.
BROADCAST_ROWS = 500_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, a saved table, to be broadcast in joins if it has at most ``BROADCAST_ROWS`` rows, else shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
