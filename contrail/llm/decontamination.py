"""Finding benchmark items inside documents.

An item is a few dozen words and a document may have thousands, so their similarity is tiny even if the whole
item is in the document, and sketches of equal length would miss it. Documents are therefore partitioned by
size, and the larger the partition, the more bins its MinHash sketches have: each bin keeps the least shingle
hash that falls into it, and a bin always holds about as many shingles, whatever the document's length. An item
is sketched for every partition at once. Equal minima make a candidate, and counting shared shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import given
from contrail.llm.common import read_table, saved, sent_if_small

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Chance of finding a shortest item that a document holds just enough of.
RECALL = 0.999
NOT_WORD = "[^\\p{L}\\p{N}]+"


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def shingles(text: str, shingle: Callable[[Column, Column], Column]) -> Column:
    """``shingle(words, i)`` of each run of five words starting at i; fewer words make one shingle, none make none."""
    words = words_of(text)
    empty = F.array().cast("array<int>")
    starts = lambda w: F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0)))).otherwise(empty)
    return given(words, lambda w: F.transform(starts(w), lambda i: shingle(w, i)))


def hashed(words: Column, i: Column) -> Column:
    return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])


def spelled(words: Column, i: Column) -> Column:
    return F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")


def shingles_per_bin(least_shared: int) -> float:
    """The fullest bins that still find an item of which ``least_shared`` shingles are in a document.

    In a bin with a Poisson number of others, a shingle is the least with probability (1 - exp(-load)) / load.
    """
    load = 8.0
    while (1 - (1 - math.exp(-load)) / load) ** least_shared > 1 - RECALL:
        load /= 2
    return load


def document_sketches(docs: DataFrame, load: float) -> DataFrame:
    """``doc_id``, the ``bits`` that number the bins of its size partition, and each bin's ``least`` hash."""
    bits = lambda hashes: F.least(F.lit(63), F.greatest(F.lit(1), F.ceil(F.log2(F.size(hashes) / load)))).cast("int")
    # In sorted order the first hash of each bin is the one whose leading bits differ from those of the hash before it.
    opens = lambda hashes, size: F.filter(hashes, lambda x, i: (i == 0) | (F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get(hashes, i - 1)), 64 - size) != 0))
    sketch = given(F.sort_array(shingles("text", hashed)), lambda h: given(bits(h), lambda b: F.struct(b.alias("bits"), opens(h, b).alias("least"))))
    return docs.select("doc_id", F.explode(F.array(sketch)).alias("sketch")).select("doc_id", "sketch.bits", F.explode("sketch.least").alias("least"))


def item_sketches(items: DataFrame) -> DataFrame:
    """``item_id`` and its hashes, each with the fewest ``from_bits`` for which it is the least of its bin."""
    shared = lambda x, before: F.lit(65) - F.length(F.bin(x.bitwiseXOR(before)))
    ranked = given(F.sort_array(F.array_distinct(shingles("text", hashed))), lambda h: F.transform(h, lambda x, i: F.struct(x.alias("least"), F.when(i == 0, 1).otherwise(shared(x, F.get(h, i - 1))).alias("from_bits"))))
    return items.select("item_id", F.explode(ranked).alias("x")).select("item_id", "x.*")


def with_short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold an item of under five words word for word, among their runs of as many words."""
    short = items.select("item_id", words_of("text").alias("words")).where(F.size("words").between(1, SHINGLE_WORDS - 1))
    short = saved(short.select("item_id", F.size("words").alias("count"), F.array_join("words", " ").alias("shingle")).distinct())
    counts = [row[0] for row in short.select("count").distinct().collect()]
    run = lambda words, count: F.transform(F.sequence(F.lit(1), F.size(words) - count + 1), lambda i: F.array_join(F.slice(words, i, count), " "))
    runs = lambda words: F.array_distinct(F.flatten(F.array(F.array().cast("array<string>"), *[F.when(F.size(words) >= count, run(words, count)).otherwise(F.array().cast("array<string>")) for count in counts])))
    held = docs.select("doc_id", F.explode(given(words_of("text"), runs)).alias("shingle")).join(sent_if_small(short), "shingle")
    one = F.lit(1).cast("long")
    return held.select("doc_id", "item_id", one.alias("shared"), one.alias("item_shingles"), F.lit(1.0).alias("containment")).distinct()


def contained(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with at least four fifths of the runs of five words of an item, which has five words or more."""
    spelled_items = saved(items.select("item_id", F.explode(F.array_distinct(shingles("text", spelled))).alias("shingle")).distinct())
    sizes = saved(spelled_items.groupBy("item_id").agg(F.count("*").alias("item_shingles")))
    shortest = sizes.agg(F.min("item_shingles")).first()[0]
    load = shingles_per_bin(math.ceil(CONTAINMENT * (shortest or 1)))
    sketched = sent_if_small(saved(item_sketches(items)))
    found = document_sketches(docs, load).join(sketched, "least").where("bits >= from_bits")
    candidates = saved(found.select("doc_id", "item_id").distinct())
    suspects = docs.select("doc_id", "text").join(sent_if_small(saved(candidates.select("doc_id").distinct())), "doc_id")
    held = suspects.select("doc_id", F.explode(F.array_distinct(shingles("text", spelled))).alias("shingle")).join(sent_if_small(spelled_items), "shingle")
    counted = held.join(candidates, ["doc_id", "item_id"], "left_semi").groupBy("doc_id", "item_id").agg(F.count_distinct("shingle").alias("shared"))
    containment = F.col("shared") / F.col("item_shingles")
    return counted.join(sizes, "item_id").select("doc_id", "item_id", "shared", "item_shingles", containment.alias("containment")).where(containment >= CONTAINMENT)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that documents hold at least four fifths of.

    Returns a row for each such pair: ``doc_id``, ``item_id``, ``shared`` and ``item_shingles`` (distinct runs of five
    words) and their ratio ``containment``. An item of fewer words is one run, and is found where a document holds it word
    for word. Case, punctuation and mark-up don't matter. Texts that are null or have no word match nothing, repeated
    rows count once, and rows without an id are passed over. Other columns are not read.
    """
    docs, items = docs.where("doc_id is not null"), items.where("item_id is not null")
    found = contained(docs, items.where(F.size(words_of("text")) >= SHINGLE_WORDS))
    short = items.where(F.size(words_of("text")).between(1, SHINGLE_WORDS - 1))
    return found if short.isEmpty() else found.unionByName(with_short_items(docs, short))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
