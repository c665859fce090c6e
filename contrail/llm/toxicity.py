"""Toxicity scores from a logistic regression that follows the regularised leader.

The features of a text are the hashed words, word pairs and skip-grams (two words with one or two others
between them) that occur in it. FTRL-proximal training gives every weight its own learning rate, and its L1
term leaves most weights at exactly zero, so the model that travels to the executors is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import fold, hashed_words, plain_words, read_table, text_slices

#: Weights are found by this many bits of a feature's hash.
TABLE_BITS = 22
#: Words also count by this many first letters, which brings inflected and compound forms together.
STEM = 5
#: Labelled documents that a model learns from at most, the first by hashed id.
TRAINING_ROWS = 10_000
#: Features of fewer learnt texts than this are left out: the L1 term would hold their weights at zero.
LEAST_TEXTS = 3
#: Documents whose fold of five is this one are never learnt from.
FOLDS, HELD_OUT = 5, 0

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and the position of their text: words, their stems, then pairs at distances one to three."""
    shift = np.uint64(64 - TABLE_BITS)
    hashes, owner = hashed_words(texts, lambda text: [word[:STEM] for word in plain_words(text)])
    yield (hashes * ODD[1]) >> shift, owner
    hashes, owner = hashed_words(texts)
    yield (hashes * ODD[0]) >> shift, owner
    for gap in (1, 2, 3):
        within = owner[:-gap] == owner[gap:]
        mixed = (hashes[:-gap] * ODD[gap] + hashes[gap:]) * ODD[0]
        yield (mixed >> shift)[within], owner[:-gap][within]


def distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once for each text that has it, in order of text."""
    both = np.unique((owner.astype(np.uint64) << np.uint64(TABLE_BITS)) | feature.astype(np.uint64))
    return (both >> np.uint64(TABLE_BITS)).astype(np.int64), (both & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def ftrl(texts: list[str], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 16.0, l2: float = 1.0, toxic_weight: float = 4.0) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over the texts in turn: the non-zero weights' numbers, the weights, and the intercept.

    Toxic texts are few, so each counts ``toxic_weight`` times."""
    found: list[np.ndarray] = []
    for _, run in text_slices(pd.Series(texts, dtype=object)):
        parts = list(features(run))
        owner, feature = distinct(np.concatenate([o for _, o in parts]), np.concatenate([f for f, _ in parts]))
        found += np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, len(run))))
    seen = np.zeros(1 << TABLE_BITS, dtype=np.int32)
    for feature in found:
        seen[feature] += 1
    found = [feature[seen[feature] >= LEAST_TEXTS] for feature in found]
    # The last place belongs to the intercept, which has no L1 term.
    z, n = np.zeros((1 << TABLE_BITS) + 1), np.zeros((1 << TABLE_BITS) + 1)
    penalty = np.full(z.size, l1)
    penalty[-1] = 0

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0.0, -(z[at] - np.sign(z[at]) * penalty[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(17)
    for _ in range(epochs):
        for i in order.permutation(len(found)):
            at = np.append(found[i], z.size - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            slope *= toxic_weight if labels[i] else 1.0
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha * w
            n[at] += slope * slope
    w = weights(np.arange(z.size))
    kept = np.flatnonzero(w[:-1])
    return kept, w[kept], float(w[-1])


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from ``text`` and ``toxic`` of at most ``rows`` rows; without any row it scores every text one half."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *batches])
        at, w, intercept = ftrl(seen["text"].tolist(), seen["toxic"].to_numpy(dtype=float))
        yield pd.DataFrame({"at": np.append(at, -1), "w": np.append(w, intercept)})

    model = labelled.select("text", "toxic").limit(rows).repartition(1).mapInPandas(learn, "at long, w double").toPandas()
    body = model[model["at"] >= 0]
    return body["at"].to_numpy(), body["w"].to_numpy(), float(model.loc[model["at"] < 0, "w"].sum())


def scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from its whole text; an empty or null text gets the intercept's score."""
    at, w, intercept = model

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << TABLE_BITS, dtype=np.float32)
        table[at] = w
        for batch in batches:
            total = np.full(len(batch), intercept)
            for start, run in text_slices(batch["text"]):
                hits = [(o[table[f] != 0], f[table[f] != 0]) for f, o in features(run)]
                owner, feature = distinct(np.concatenate([o for o, _ in hits]), np.concatenate([f for _, f in hits]))
                total[start : start + len(run)] += np.bincount(owner, weights=table[feature], minlength=len(run))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))})

    return docs.select("doc_id", "text").mapInPandas(apply, docs.select("doc_id").schema.add("score", "double"))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Text and label of labelled documents outside the held-out fold, the first ``rows`` by hashed id."""
    chosen = (
        labels.select("doc_id", "toxic")
        .where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")


def score_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every document with a model learnt from the labelled ones.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out`` (its fold was not learnt from), ``score``
    from 0 to 1 and ``predicted``, 1 from a score of one half. Other columns are neither read nor returned; a
    repeated row is scored each time, and labels that are null or have no document teach nothing.
    """
    model = fit(training_rows(docs, labels, rows), rows)
    return scores(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
