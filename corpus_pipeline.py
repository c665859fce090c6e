"""A table of documents made into a training corpus, one filter or edit after the other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, mixing, pii, simhash, toxicity
from contrail.llm.common import read_table, saved, sent_if_small
from contrail.session import new_run_dir, remove_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``rejected``."""
    return docs.join(sent_if_small(saved(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones takes for toxic go."""
    return without(docs, toxicity.score_documents(docs, read_table(spark, folder, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without(docs, decontamination.contaminated(docs, read_table(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data is replaced by its kind, and the length of the text follows."""
    clean = pii.redacted(docs, pii.personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are mixed to their target weights: documents of the mix stay, with how often each counts."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def staged(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents in ``folder``, then those after each stage, with its name. Each is there until the one after next is asked for.

    A stage is written to the shared scratch folder and read by the next, and goes once that one is written.
    """
    docs, written = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    yield "documents", docs
    for place, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{place}")
        docs = spark.read.parquet(f"{written}/{place}")
        if place:
            remove_folder(spark, f"{written}/{place - 1}")
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``.

    Null and empty texts pass through the filters as texts without words: they are near duplicates of each other, so
    one of them stays, and the mix has no use for it. Repeated rows are near duplicates too.
    """
    for _, docs in staged(spark, folder):
        pass
    return docs


def documents_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents each stage takes in and removes, per source, to compare one run with the last.

    Returns ``place`` of the stage from 1, ``stage``, ``source``, ``documents`` before it, ``removed`` and ``removed_share``.
    """
    counts = [(name, saved(docs.groupBy("source").count())) for name, docs in staged(spark, folder)]
    rows = []
    for place, ((_, before), (name, after)) in enumerate(zip(counts, counts[1:]), 1):
        both = before.join(after.toDF("left_source", "left"), F.col("source").eqNullSafe(F.col("left_source")), "left")
        removed = F.col("count") - F.coalesce("left", F.lit(0))
        rows.append(both.select(F.lit(place).alias("place"), F.lit(name).alias("stage"), "source", F.col("count").alias("documents"), removed.alias("removed"), (removed / F.col("count")).alias("removed_share")))
    return reduce(DataFrame.unionByName, rows)
