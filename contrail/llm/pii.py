"""Finding and redacting personal data.

Generators propose spans: strict ones for four kinds of personal data, and loose ones that also take obfuscated
addresses and odd groupings of digits, and overlap with the strict ones. Spans whose format proves them stand.
For the rest, boosted trees learn from the proven spans what format and surroundings personal data has, and a
threshold calibrated on other documents selects the loose spans that look just like it.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import fold, read_table, saved

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

#: What the strict generators take for each kind. A run is entered only at its start or where the last match ended,
#: and never given back, so no text takes more than a few readings.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What the loose generators take: addresses with spelled-out signs, and 9 to 25 digits in any grouping.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]{2,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]{2,63}+){1,6}+",
    "number": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20.()/-]{0,2}+[0-9]){8,24}+(?![0-9])",
}

#: Loose spans that trees are grown on at most, the first by hashed position, and the trees.
TRAINING_ROWS, TREES, DEPTH = 20_000, 10, 4
#: Loose spans are selected where this share of calibration spans scored as high or higher are proven.
PRECISION, LEAST_CALIBRATION = 0.95, 20
BINS = 100


def digits(text: str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def proven() -> Column:
    """Whether a strict span's format holds."""
    count = F.length(digits("value"))
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"))
        .when(F.col("kind") == "card", F.when(count.between(14, 19), F.call_function("luhn_check", digits("value"))).otherwise(False))
        .otherwise(count.between(10, 15))
    )


def proposed(docs: DataFrame) -> DataFrame:
    """The spans of all generators in every whole text: where they are, in code points, and what stands around them."""
    text = F.coalesce("text", F.lit(""))
    generators = [(kind, strict, pattern) for strict, patterns in ((True, STRICT), (False, LOOSE)) for kind, pattern in patterns.items()]
    hits = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("found"), F.when(text.rlike(p), F.split(text, p)).alias("gaps"))
            for kind, strict, p in generators
        ]
    )
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(hits).alias("hit")).select("doc_id", "row", "hit.*").where(F.size("found") > 0)
    spans = F.transform(
        "found",
        lambda value, i: F.struct(
            value.alias("value"), F.length(F.get("gaps", i)).alias("gap"), F.right(F.get("gaps", i), F.lit(24)).alias("before"), F.left(F.get("gaps", i + 1), F.lit(1)).alias("after")
        ),
    )
    each = found.select("doc_id", "row", "kind", "strict", F.posexplode(spans).alias("at", "span")).select("doc_id", "row", "kind", "strict", "at", "span.*")
    # The texts between matches and the matches themselves add up to positions.
    end = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind", "strict").orderBy("at"))
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def judged(spans: DataFrame) -> DataFrame:
    """Strict spans that are proven, and loose spans with whether they ``overlap`` one."""
    known = F.col("strict")
    by_start = Window.partitionBy("row").orderBy("start")
    ends_later = F.max(F.when(known, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow)) > F.col("start")
    starts_before = F.min(F.when(known, F.col("start"))).over(by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing)) < F.col("end")
    return spans.where(~known | proven()).withColumn("overlap", F.coalesce(ends_later, F.lit(False)) | F.coalesce(starts_before, F.lit(False)))


def described(loose: DataFrame) -> tuple[DataFrame, list[str]]:
    """Loose spans with numbers for their format and context, and the names of these."""
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    numbers = {
        "f_email": F.col("kind") == "email",
        "f_chars": F.length("value"),
        "f_digits": count("value", "[0-9]"),
        "f_groups": count("value", "[0-9]+"),
        "f_letters": count("value", "\\p{L}"),
        "f_dots": count("value", "\\."),
        "f_spaces": count("value", " "),
        "f_brackets": count("value", "[()\\[\\]]"),
        "f_plus": F.startswith("value", F.lit("+")),
        "f_at": F.contains("value", F.lit("@")),
        "f_glued": F.col("before").rlike("[\\p{L}\\p{N}_#.-]$"),
        "f_goes_on": F.col("after").rlike("[\\p{L}\\p{N}_]"),
        "f_quoted": F.col("before").rlike("[\"'=:]\\s*$"),
        "f_hinted": F.col("before").rlike("(?i)(mail|tel|phone|call|fax|contact|card|visa|write|reach)"),
    }
    return loose.select("*", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in numbers.items()]), list(numbers)


def selected(loose: DataFrame) -> DataFrame | None:
    """Loose spans beside the proven ones that the trees take for personal data; None where there is nothing to learn."""
    rows, names = described(loose)
    labelled = VectorAssembler(inputCols=names, outputCol="features").transform(rows).withColumn("label", F.col("overlap").cast("double"))
    held_out = F.coalesce(fold("doc_id", 4), F.lit(0)) == 0
    sample = saved(labelled.where(~held_out).orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start", "end").limit(TRAINING_ROWS).select("features", "label"))
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(sample)
    scored = trees.transform(labelled).select("doc_id", "row", "kind", "start", "end", "value", "overlap", held_out.alias("held_out"), F.floor(vector_to_array("probability")[1] * BINS).alias("bin"))
    higher = Window.partitionBy("kind").orderBy(F.col("bin").desc())
    bins = scored.where("held_out").groupBy("kind", "bin").agg(F.count("*").alias("n"), F.sum(F.col("overlap").cast("int")).alias("hits"))
    reached = bins.select("kind", "bin", F.sum("n").over(higher).alias("n"), F.sum("hits").over(higher).alias("hits"))
    limits = reached.where((F.col("n") >= LEAST_CALIBRATION) & (F.col("hits") >= PRECISION * F.col("n"))).groupBy("kind").agg(F.min("bin").alias("limit"))
    kind = F.when(F.col("kind") == "email", "email").when(F.length(digits("value")) < 13, "phone").otherwise("card")
    return scored.join(F.broadcast(limits), "kind").where("bin >= limit and not overlap").select("doc_id", kind.alias("kind"), "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """The spans of personal data in every text: ``doc_id``, ``kind``, ``start``, ``end`` (exclusive) and ``proven``.

    Positions count code points. A null text has no spans; rows that share a ``doc_id`` are reported together, equal
    spans once. Other columns are not read.
    """
    spans = saved(judged(proposed(docs)))
    strict = spans.where("strict").select("doc_id", "kind", "start", "end", F.lit(True).alias("proven"))
    added = selected(spans.where("not strict"))
    return strict.distinct() if added is None else strict.union(added.withColumn("proven", F.lit(False))).distinct()


def listed(only_proven: bool) -> Column:
    """A document's spans as text, ``kind:start:end`` by start, then kind."""
    spans = F.filter("spans", lambda s: s["proven"]) if only_proven else F.col("spans")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every ``doc_id`` of ``docs`` with the counts of its proven spans, their digest, and all spans as text."""
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    gathered = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "proven"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,proven:boolean>>")
    whole = docs.select("doc_id").join(gathered, "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    proven_ranks = F.transform(F.filter("spans", lambda s: s["proven"]), lambda s: s["rank"])
    counts = [(F.size(proven_ranks) - F.size(F.array_remove(proven_ranks, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS, 1)]
    return whole.select("doc_id", *counts, F.sha2(listed(True).cast("binary"), 256).alias("base_sha256"), listed(False).alias("spans"))


def redacted(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; overlapping spans become one."""
    gathered = spans.groupBy(F.col("doc_id").alias("span_doc")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("cuts"))
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring("text", (done["upto"] + 1).cast("int"), (span["start"] - done["upto"]).cast("int"))
        out = F.when(span["start"] >= done["upto"], F.concat(done["out"], kept, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), out.alias("out"))

    text = F.aggregate("cuts", start, cut, lambda done: F.concat(done["out"], F.substring("text", (done["upto"] + 1).cast("int"), F.length("text"))))
    joined = docs.join(gathered, docs["doc_id"] == gathered["span_doc"], "left")
    return joined.select(*[F.when(F.col("cuts").isNull(), docs["text"]).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return by_document(docs, personal_data(docs))
