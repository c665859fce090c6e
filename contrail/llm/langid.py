"""Language identification by a bidirectional gated recurrent network over bytes.

A text is read in windows of bytes, forwards and backwards, by units with one gate each. Every position gets
a probability for each language, and a document's probabilities are the mean over all its positions.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.common import fold, read_table, text_slices

#: Bytes that the network reads in one go, units in each direction, and windows side by side.
WINDOW, UNITS, ABREAST = 64, 8, 2048
#: Documents learnt from at most for each language, the first by hashed id, and windows taken from each.
TRAINING_ROWS, WINDOWS_EACH = 1_500, 12
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"

LETTER = re.compile(r"[^\W\d_]")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in rows of ``WINDOW``, the last of a text filled up with zeros, and each row's text."""
    raw = [np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8) for text in texts]
    rows = np.array([-(-len(x) // WINDOW) for x in raw], dtype=np.int64)
    flat, start = np.zeros(int(rows.sum()) * WINDOW, dtype=np.uint8), 0
    for x, n in zip(raw, rows, strict=True):
        flat[start : start + len(x)] = x
        start += n * WINDOW
    return flat.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), rows)


def read_through(steps: np.ndarray, embed: np.ndarray, recur: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states (step, unit, window) after each step; ``trace`` gets what backpropagation needs."""
    count, width = steps.shape
    states = np.empty((count, UNITS, width), dtype=np.float32)
    state = np.zeros((UNITS, width), dtype=np.float32)
    mixed, gate, fresh = (np.empty((n, width), dtype=np.float32) for n in (2 * UNITS, UNITS, UNITS))
    for t in range(count):
        seen = np.ascontiguousarray(embed[steps[t]].T)
        np.dot(recur, state, out=mixed)
        np.add(seen[:UNITS], mixed[:UNITS], out=gate)
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate += 1
        gate *= 0.5
        np.multiply(gate, mixed[UNITS:], out=fresh)
        fresh += seen[UNITS:]
        np.tanh(fresh, out=fresh)
        if trace is not None:
            trace.append((state, gate.copy(), fresh.copy(), mixed[UNITS:].copy()))
        np.subtract(fresh, state, out=states[t])
        states[t] *= gate
        states[t] += state
        state = states[t]
    return states


def backpropagate(slopes: np.ndarray, steps: np.ndarray, recur: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagation through time: slopes at every state to slopes of the embedding and the recurrent weights."""
    inner = np.empty((len(steps), 2 * UNITS, steps.shape[1]), dtype=np.float32)
    d_recur, carried = np.zeros_like(recur), 0
    for t in range(len(steps) - 1, -1, -1):
        state, gate, fresh, echo = trace[t]
        total = slopes[t] + carried
        d_fresh = total * gate * (1 - fresh * fresh)
        inner[t, UNITS:] = d_fresh
        inner[t, :UNITS] = (total * (fresh - state) + d_fresh * echo) * gate * (1 - gate)
        through = np.concatenate([inner[t, :UNITS], d_fresh * gate])
        d_recur += through @ state.T
        carried = total * (1 - gate) + recur.T @ through
    flat = inner.transpose(1, 0, 2).reshape(2 * UNITS, -1)
    return np.stack([np.bincount(steps.ravel(), weights=row, minlength=256) for row in flat], axis=1).astype(np.float32), d_recur


def label_positions(rows: np.ndarray, net: dict, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each position's language probabilities (step, language, window), and both directions' states."""
    steps = np.ascontiguousarray(rows.T).astype(np.intp)
    ahead = read_through(steps, net["embed0"], net["recur0"], traces and traces[0])
    back = read_through(steps[::-1], net["embed1"], net["recur1"], traces and traces[1])[::-1]
    odds = np.matmul(net["out0"], ahead)
    odds += np.matmul(net["out1"], back)
    odds += net["bias"]
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds, ahead, back


def learn(texts: list[str], labels: np.ndarray, classes: int, rounds: int = 300, width: int = 256, rate: float = 0.01) -> dict:
    """A network trained with Adam on windows drawn from all over the texts; each position should tell its text's label."""
    draw = np.random.default_rng(29)
    rows, target = [], []
    for start, run in text_slices(pd.Series(texts, dtype=object)):
        own, owner = windows(run)
        for i, chosen in enumerate(np.split(np.arange(len(own)), np.searchsorted(owner, np.arange(1, len(run))))):
            rows.append(own[draw.permutation(chosen)[:WINDOWS_EACH]])
            target += [labels[start + i]] * len(rows[-1])
    rows, target = np.concatenate(rows), np.array(target)
    shapes = {"embed0": (256, 2 * UNITS), "embed1": (256, 2 * UNITS), "recur0": (2 * UNITS, UNITS), "recur1": (2 * UNITS, UNITS), "out0": (classes, UNITS), "out1": (classes, UNITS), "bias": (classes, 1)}
    net = {k: draw.normal(0, 0.3, shape).astype(np.float32) for k, shape in shapes.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    # Languages are drawn equally often, so a common one is no safe guess.
    share = 1 / np.bincount(target, minlength=classes)[target]
    for step in range(1, rounds + 1):
        pick = draw.choice(len(rows), size=width, p=share / share.sum())
        traces: tuple[list, list] = ([], [])
        slope, ahead, back = label_positions(rows[pick], net, traces)
        slope[:, target[pick], np.arange(width)] -= 1
        slope *= (rows[pick].T != 0)[:, None, :] / np.float32(WINDOW * width)
        steps = rows[pick].T.astype(np.intp)
        slopes = {"out0": np.einsum("tcb,tub->cu", slope, ahead, optimize=True), "out1": np.einsum("tcb,tub->cu", slope, back, optimize=True), "bias": slope.sum(axis=(0, 2))[:, None]}
        slopes["embed0"], slopes["recur0"] = backpropagate(np.matmul(net["out0"].T, slope), steps, net["recur0"], traces[0])
        slopes["embed1"], slopes["recur1"] = backpropagate(np.matmul(net["out1"].T, slope)[::-1], steps[::-1], net["recur1"], traces[1])
        for k, g in slopes.items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            net[k] -= rate * (1 - step / (rounds + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in net.items()}


def fit(labelled: DataFrame) -> tuple[list[str], dict]:
    """Languages and a network from ``text`` and ``lang``; both are empty if there is nothing to learn from."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat([pd.DataFrame({"text": [], "lang": []}, dtype=object), *batches])
        seen = seen[seen["text"].map(lambda text: bool(LETTER.search(text)))]
        languages = sorted(seen["lang"].unique())
        net = learn(seen["text"].tolist(), np.searchsorted(languages, seen["lang"]), len(languages)) if languages else {}
        yield pd.DataFrame({"model": [pickle.dumps((languages, net))]})

    trained = labelled.select("text", "lang").repartition(1).mapInPandas(train, "model binary").first()
    return pickle.loads(trained["model"]) if trained else ([], {})


def training_rows(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Text and language of documents outside the held-out fold: of every language the first ``rows`` by hashed id."""
    known = docs.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", FOLDS) != HELD_OUT))
    # The share that a language's rows must be thinned to is known from its count, so no language is sorted whole.
    thin = known.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    place = (F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    return known.select("doc_id", "text", "lang").join(F.broadcast(thin), "lang").where(place < F.col("share")).orderBy("doc_id", "text", "lang").select("text", "lang")


def predict(docs: DataFrame, model: tuple[list[str], dict]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from every byte of its text."""
    languages, net = model

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, best = [UNKNOWN] * len(batch), np.zeros(len(batch))
            for start, run in text_slices(batch["text"]) if languages else ():
                rows, owner = windows(run)
                totals = np.zeros((len(run), len(languages)))
                for at in range(0, len(rows), ABREAST):
                    part = rows[at : at + ABREAST]
                    odds = label_positions(part, net)[0]
                    odds *= (part.T != 0)[:, None, :]
                    np.add.at(totals, owner[at : at + ABREAST], odds.sum(axis=0).T)
                for i, text in enumerate(run):
                    if LETTER.search(text):
                        first = int(totals[i].argmax())
                        names[start + i], best[start + i] = languages[first], min(1.0, totals[i, first] / totals[i].sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": best})

    return docs.select("doc_id", "text").mapInPandas(apply, docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a network learnt from the documents' own labels.

    Returns one row for each row of ``docs``: ``doc_id``, ``held_out`` (its fold was not learnt from),
    ``lang_pred`` and ``score``, the mean probability over all positions. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if no document has a language. Other columns are not read.
    """
    return predict(docs, fit(training_rows(docs))).select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))
