"""What each stage of the corpus pipeline keeps and changes, on a small invented corpus."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from contrail.llm import mixing
from tests.llm.conftest import prose, table


def landed(spark, folder: str, texts: list) -> None:
    langs, sources = ["en"] * len(texts), [None if i % 9 == 0 else f"s{i % 3}" for i in range(len(texts))]
    docs = table(spark, texts, langs, sources).select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Documents from 100 on hold an insult that is made up for the test.
    spark.createDataFrame([(i, int(i >= 100)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages(spark, tmp_path):
    folder = f"{tmp_path}/corpus"
    texts = [prose(i, 80) for i in range(100)] + [f"{prose(i, 40)} zorbly grontfool {prose(i + 500, 40)}" for i in range(100, 140)]
    texts += [texts[3], f"{prose(700, 60)} {prose(900, 30)}", f"{prose(701, 60)} write to a.b@mail.example now", None, ""]
    landed(spark, folder, texts)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        columns, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns[: len(columns)] == columns
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    toxic, near, leaks, private, mix = kept.values()
    assert set(range(100)) | {140, 141, 142, 143, 144} == set(toxic)
    assert set(toxic) - set(near) == {140, 144}
    assert set(near) - set(leaks) == {141}
    assert set(private) == set(leaks) and "[EMAIL]" in private[142]["text"] and private[142]["n_chars"] == len(private[142]["text"])
    assert all(private[i]["text"] == texts[i] for i in range(100))
    assert set(mix) <= set(private) and all(r["repeats"] > 0 for r in mix.values())


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = table(spark, [prose(i, 20) for i in range(30)]).withColumns({"whole": F.lit("w"), "last": F.lit("l")})
    rows = mixing.mixed(docs).collect()
    assert rows and all((r["whole"], r["step"], r["last"]) == ("w", 3, "l") for r in rows)
