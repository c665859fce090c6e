"""Judging pages by their addresses alone, before anything is fetched or parsed.

Rules for hosts and paths come first. For all other addresses a multinomial naive Bayes model weighs the words in host
and path. Host names run words together ("freebetsonline"), so each is first split into the most likely words, given
how often words occur in the pages' own text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.common import read_table, saved

#: Host and path prefix, and the verdict for addresses that they fit.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Words that mark an address as an example of what to block. The model learns which other words go with them.
BLOCKED_WORDS = ("adult", "ads", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
#: Only words that make up at least one in this many of all words enter a model, so none has more entries than this.
LARGEST_MODEL = 200_000
#: Letters of the longest word that a host name is split into; a longer run of letters may still stand whole.
LONGEST_WORD = 20

HOST, PATH = r"^.*?://([^/?#]*)", r"^.*?://[^/?#]*([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of an address; both are empty if it is null or has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, "(?s)" + pattern, 1), F.lit(""))
    return F.translate(part(HOST), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(PATH)


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits an address, and its verdict; both are null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for domain, start, judged in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def frequent(counts: DataFrame, largest: int = LARGEST_MODEL) -> pd.DataFrame:
    """The rows whose ``n`` is at least one in ``largest`` of all, which can't be more than ``largest`` rows."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") * largest >= total).toPandas()


def page_words(html: Column) -> Column:
    """Lower-case words of a page's text, without its tags."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(html, "<[^<>]*>", " ")), F.lit("[a-z]+"), F.lit(0))


class Splitter:
    """Splits runs of letters into their most likely words, each as likely as it is frequent."""

    def __init__(self, counts: dict[str, int]) -> None:
        total = sum(counts.values()) + 1
        self.costs = {word: math.log(total / n) for word, n in counts.items() if len(word) <= LONGEST_WORD}
        self.unknown = math.log(total)
        self.split = lru_cache(100_000)(self._split)

    def cost(self, word: str) -> float:
        # An unknown word is the less likely the longer it is, so known words within it are preferred.
        return self.costs.get(word, self.unknown + len(word) * math.log(10))

    def _split(self, letters: str) -> tuple[str, ...]:
        best, came = [0.0], [0]
        for end in range(1, len(letters) + 1):
            cost, start = min((best[start] + self.cost(letters[start:end]), start) for start in range(max(0, end - LONGEST_WORD), end))
            best.append(cost)
            came.append(start)
        words, end = [], len(letters)
        while end:
            words.append(letters[came[end] : end])
            end = came[end]
        return tuple(reversed(words))


RUNS = re.compile(r"[^\W\d_]+|\d+")


def address_words(host: str, path: str, splitter: Splitter) -> list[str]:
    """What the model sees of an address: the words in its host, and those of its path behind a slash; numbers count alike."""
    words = [word for run in RUNS.findall(host) for word in (("0",) if run.isdecimal() else splitter.split(run))]
    return words + ["/0" if run.isdecimal() else "/" + run for run in RUNS.findall(path.lower())]


def with_words(addresses: DataFrame, counts: pd.DataFrame) -> DataFrame:
    """``addresses`` with the ``words`` of their ``host`` and ``path``."""
    known = dict(zip(counts["word"], counts["n"].astype(int)))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        splitter = Splitter(known)
        for batch in batches:
            yield batch.assign(words=[address_words(host, path, splitter) for host, path in zip(batch["host"], batch["path"])])

    return addresses.mapInPandas(split, T.StructType([*addresses.schema, T.StructField("words", T.ArrayType(T.StringType()))]))


def blocked_odds(words: DataFrame, blocked_words: Iterable[str]) -> tuple[float, dict[str, float]]:
    """A naive Bayes model of ``words``, with addresses that hold one of ``blocked_words`` as examples to block.

    Returns the log odds of blocking before any word is seen, and what each word adds to them.
    """
    example = words.select("words", F.arrays_overlap("words", F.array(*map(F.lit, blocked_words))).cast("int").alias("block"))
    blocked, addresses = example.agg(F.sum("block"), F.count("*")).first()
    blocked = blocked or 0
    counts = example.select(F.explode("words").alias("word"), "block").groupBy("word").agg(F.sum("block").alias("blocked"), F.count("*").alias("n"))
    counts = saved(counts)
    of_blocked, of_all = (n or 0 for n in counts.agg(F.sum("blocked"), F.sum("n")).first())
    model = frequent(counts)
    # Each side also gets one word for every entry, spread as words are spread overall, so rare words say little.
    usual = model["n"] / max(of_all, 1) * len(model)
    block = np.log((model["blocked"] + usual) / (of_blocked + len(model)))
    allow = np.log((model["n"] - model["blocked"] + usual) / (of_all - of_blocked + len(model)))
    return math.log((blocked + 1) / (addresses - blocked + 1)), dict(zip(model["word"], block - allow))


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES, blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """A verdict on every page's address.

    ``pages`` holds ``page_id``, ``url`` and ``html``, whose words say how to split host names. Returns one row for
    each of its rows: ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``verdict``, ``allow`` or ``block``, and
    the model's log ``odds`` of blocking. An address that is null or has no ``://`` has an empty host and path, no rule and no
    words, and is judged by how common examples to block are. Repeated rows are judged alike. Other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    counts = pages.select(F.explode(page_words(F.col("html"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    known = frequent(saved(counts))
    # Words that are looked for must be found within names, however rare they are in texts.
    rare = sorted(set(blocked_words) - set(known["word"]))
    known = pd.concat([known, pd.DataFrame({"word": rare, "n": [max(1, int(known["n"].sum() or 0) // LARGEST_MODEL)] * len(rare)})])
    split = saved(with_words(pages.select("page_id", host.alias("host"), path.alias("path")), known))
    prior, weights = blocked_odds(split, blocked_words)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(odds=[prior + sum(weights.get(word, 0.0) for word in words) for words in batch["words"]]).drop(columns="words")

    judged = split.mapInPandas(weigh, pages.select("page_id").schema.add("host", "string").add("path", "string").add("odds", "double"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("odds") > 0, "block").otherwise("allow")).alias("verdict"), "odds")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(read_table(spark, folder, "pages"))
