"""Quality rules that reject documents whose statistics don't fit their language and source.

Statistics of every text's words, lines, letters and marks are brought to comparable scales. For each language and source, the minimum
covariance determinant gives a centre and spread that junk can't pull away: starting from medians, the nearest
three quarters of the rows set the next centre and covariance, again and again. Documents too far from the
centre by Mahalanobis distance are rejected. A source with few documents leans on its language's estimate. Every step is an aggregate over all rows of all groups at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import hashed_words, read_table, saved, text_slices

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPE = ["n_lines", "n_capitals", "n_marks", "n_stutters"]
SYMBOLS, SPACES, MARKS, CAPITALS = "#*$%&|<>", " \t\n\x0b\x0c\r", "!?;:=@_~^/\\[]{}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 8

#: Rows of a group that set its centre and covariance, and the rounds in which they are chosen anew.
CORE, ROUNDS = 0.75, 5
#: Documents that a language's estimate counts as much as in those of its sources.
PRIOR_ROWS = 100
#: Share of rows of a normal distribution beyond the limit, as a normal quantile: one in a million.
LIMIT_Z = 4.75
#: Spread that every statistic is granted at least, so that one which is nearly always the same rejects nobody by itself.
LEAST_SPREAD = 0.2


def repeated_words(hashes: np.ndarray, owner: np.ndarray, texts: int, window: int = REPEAT_WINDOW) -> np.ndarray:
    """For each text, its words that lie in a window of words found twice or more in it."""
    if len(hashes) < window:
        return np.zeros(texts, dtype=np.int64)
    count = len(hashes) - window + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(window):
        mixed = (mixed ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    at = np.flatnonzero(owner[:count] == owner[window - 1 :])
    # Windows of different texts are kept apart by mixing in the text.
    key = mixed[at] + owner[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    found = at[order[np.append(same, False) | np.append(False, same)]]
    edges = np.bincount(found, minlength=len(hashes) + 1) - np.bincount(found + window, minlength=len(hashes) + window + 1)[: len(hashes) + 1]
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=texts)


def statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """``BASE`` and ``SHAPE`` of each text."""
    hashes, owner = hashed_words(texts, lambda text: text.encode("utf-8", "replace").split())
    out = {"n_words": np.bincount(owner, minlength=len(texts)), "n_repeat_words": repeated_words(hashes, owner, len(texts))}
    out["n_stutters"] = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    for name in ("word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals", "n_marks"):
        out[name] = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        out["word_chars"][i] = len(text) - sum(map(text.count, SPACES))
        out["n_symbols"][i] = sum(map(text.count, SYMBOLS))
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
        out["n_lines"][i] = len(lines)
        out["n_capitals"][i] = sum(map(text.count, CAPITALS))
        out["n_marks"][i] = sum(map(text.count, MARKS))
    return out


def scaled() -> list[Column]:
    """The statistics that distances are measured in, on scales where ordinary texts differ by less than one."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return [
        F.log(F.greatest(share("word_chars", "n_words"), F.lit(0.5))) * 2,
        F.sqrt(share("n_symbols", "n_words")) * 2,
        F.sqrt(share("n_dup_lines", "n_lines")),
        F.sqrt(share("n_repeat_words", "n_words")) * 2,
        F.sqrt(share("n_capitals", "word_chars")) * 4,
        F.sqrt(share("n_marks", "n_words")) * 2,
        F.sqrt(share("n_stutters", "n_words")) * 2,
    ]


#: How many statistics ``scaled`` has.
SIZE = 7
AXES = [f"x{i}" for i in range(SIZE)]


def normal_quantile_of_distance(z: float) -> float:
    """The squared distance from the centre that corresponds to ``z`` (Wilson and Hilferty's approximation)."""
    return SIZE * (1 - 2 / (9 * SIZE) + z * (2 / (9 * SIZE)) ** 0.5) ** 3


def squared_distance() -> Column:
    """Mahalanobis distance, squared, from a row's ``centre`` under its ``precision`` matrix (row by row)."""
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(AXES)]
    return sum((off[i] * off[j] * F.col("precision")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of every whole text; a null text has no words."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pd.DataFrame(statistics(run)) for _, run in text_slices(batch["text"])]
            if parts:
                yield pd.concat([batch[["doc_id", "lang", "source"]], pd.concat(parts, ignore_index=True)], axis=1)

    schema = docs.select("doc_id", "lang", "source").schema
    for name in BASE + SHAPE:
        schema = schema.add(name, "long")
    return docs.select("doc_id", "lang", "source", "text").mapInPandas(apply, schema)


def with_precision(moments: DataFrame) -> DataFrame:
    """``centre`` and ``precision`` of every group from its count, sums and sums of products."""

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres = [np.array(s) / n for s, n in zip(batch["sums"], batch["n"], strict=True)]
            spreads = [np.array(p).reshape(SIZE, SIZE) / n - np.outer(c, c) + LEAST_SPREAD**2 * np.eye(SIZE) for p, n, c in zip(batch["products"], batch["n"], centres, strict=True)]
            yield pd.DataFrame({"family": batch["family"], "centre": centres, "precision": [np.linalg.inv(s).ravel() for s in spreads]})

    return moments.mapInPandas(invert, "family string, centre array<double>, precision array<double>")


def robust_centres(points: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant ``centre`` and ``precision`` of every ``family`` of points."""
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(x) for x in AXES]
    # The first spread comes from the quartiles, which lie 1.35 standard deviations apart.
    variance = [F.pow((F.col(x)[2] - F.col(x)[0]) / 1.35, 2) + LEAST_SPREAD**2 for x in AXES]
    start = [1 / variance[i] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    centres = saved(points.groupBy("family").agg(*quartiles).select("family", F.array(*[F.col(x)[1] for x in AXES]).alias("centre"), F.array(*start).alias("precision")))
    for _ in range(ROUNDS):
        placed = points.join(centres, "family").select("family", *AXES, squared_distance().alias("distance"))
        reach = placed.groupBy("family").agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        moments = (
            placed.join(reach, "family")
            .where("distance <= reach")
            .groupBy("family")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(x) for x in AXES]).alias("sums"), F.array(*[F.sum(F.col(x) * F.col(y)) for x in AXES for y in AXES]).alias("products"))
        )
        centres = saved(with_precision(moments))
    return centres


def drawn_together(groups: DataFrame) -> DataFrame:
    """``centre`` and ``precision`` of every source, drawn towards its language's the fewer ``rows`` it has."""

    def blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, precisions = [], []
            for row in batch.itertuples(index=False):
                own = row.rows / (row.rows + PRIOR_ROWS)
                spread = lambda precision: np.linalg.inv(np.array(precision).reshape(SIZE, SIZE))
                centres.append(own * np.array(row.centre) + (1 - own) * np.array(row.wide_centre))
                precisions.append(np.linalg.inv(own * spread(row.precision) + (1 - own) * spread(row.wide_precision)).ravel())
            yield pd.DataFrame({"family": batch["family"], "centre": centres, "precision": precisions})

    return groups.mapInPandas(blend, "family string, centre array<double>, precision array<double>")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns one row for each row of ``docs``: ``doc_id``, the counts of ``BASE``, ``base_failed`` (under 20 words,
    or over 30% of them in repeated windows), ``distance`` and ``kept``. Every source of a language has an estimate of
    its own, in which the language's counts as much as ``PRIOR_ROWS`` documents, so verdicts don't turn at a size. Null
    languages and sources form groups like any other.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = saved(text_statistics(docs).select("*", failed.alias("base_failed"), *[c.cast("double").alias(x) for c, x in zip(scaled(), AXES, strict=True)]))
    name = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    points = counted.withColumn("family", name("lang", "source")).withColumn("wide", name("lang"))
    centres = robust_centres(points.select(F.explode(F.array("family", "wide")).alias("family"), *AXES))
    sizes = points.groupBy("family", "wide").agg(F.count("*").alias("rows"))
    wide = centres.toDF("wide", "wide_centre", "wide_precision")
    placed = points.join(saved(drawn_together(sizes.join(centres, "family").join(wide, "wide"))), "family").withColumn("distance", squared_distance())
    # A covariance of the nearest rows alone is too narrow: distances shrink until the median is that of a normal distribution.
    median = lambda group: placed.groupBy(group).agg((F.percentile_approx("distance", 0.5, 1000) / normal_quantile_of_distance(0)).alias(f"{group}_median"))
    own = F.col("rows") / (F.col("rows") + PRIOR_ROWS)
    narrow = F.greatest(F.lit(1.0), own * F.col("family_median") + (1 - own) * F.col("wide_median"))
    narrow = sizes.join(median("family"), "family").join(median("wide"), "wide").select("family", narrow.alias("narrow"))
    distance = F.col("distance") / F.col("narrow")
    return placed.join(narrow, "family").select("doc_id", *BASE, "base_failed", (~F.col("base_failed") & (distance <= normal_quantile_of_distance(LIMIT_Z))).alias("kept"), distance.alias("distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"))
