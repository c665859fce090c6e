"""The flight table that follows two growing catalog tables, against the batch job."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import avro_jobs
from contrail.session import new_run_dir
from contrail.streaming import flight_table


def test_appended_rows_appear_once(spark, small):
    run = new_run_dir(spark, "follow-test")
    base = f"{run}/landed"
    spark.read.parquet(f"{small}/schema_registry.parquet").write.parquet(f"{base}/schema_registry.parquet")
    topics = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in ("skyone_avro_topic", "sunset_topic")}
    # Every third record is appended again later, as if it had been landed twice.
    for part in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1, F.col("offset") % 3 == 0):
        for t, records in topics.items():
            records.where(part).write.mode("append").parquet(f"{base}/{t}.parquet")
        got = flight_table.consolidate_tables_stream(spark, base, f"{run}/kept-1")
        got.count()
    want = avro_jobs.consolidate_tables(spark, small)
    assert sorted(map(str, map(tuple, got.select(want.columns).collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_tables_of_one_file_are_followed(spark, small):
    run = new_run_dir(spark, "one-file-test")
    got = flight_table.consolidate_tables_stream(spark, small, f"{run}/kept-2")
    want = avro_jobs.consolidate_tables(spark, small)
    assert sorted(map(str, map(tuple, got.select(want.columns).collect()))) == sorted(map(str, map(tuple, want.collect())))
