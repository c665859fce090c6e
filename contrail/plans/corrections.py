"""Jobs that correct or clean what the topics and tables hold: prices a hundredfold too small, and one flyer's personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import avro_payloads as A
from contrail.functions import json_payloads as J
from contrail.functions.columns import computed_once
from contrail.functions.times import is_valid_time
from contrail.operators.transforms import conform_bookings, union_feeds
from contrail.plans import table_path
from contrail.plans.avro_jobs import DOUBLED_TOPICS, both_avro_topics, registry
from contrail.schemas import BOOKING_FIELDS
from contrail.session import new_run_dir
from contrail.sources.topics import airline_of, one_per_position, read_topic_table

#: Prices in this range were written in whole units rather than hundredths; true prices lie a hundredfold above.
MISSTATED_PRICES = ("5.00", "14.99")


def restated_price(price: Column) -> Column:
    return F.when(price.between(*[F.lit(p).cast("decimal(10,2)") for p in MISSTATED_PRICES]), price * 100).otherwise(price)


def restate_avro_prices(spark: SparkSession, base: str) -> DataFrame:
    """Correct misstated prices of the Avro bookings; revenue before and after, per airline and month of departure.

    Every booking is written to a table with its corrected price, in the type of booking tables, and the report is read from there.
    """
    bookings = both_avro_topics(spark, base)
    place = ["topic", "partition", "offset", "event_time"]
    corrected = bookings.select(*place, F.col("ticket_price").alias("stated_price"), *[c for c in BOOKING_FIELDS if c != "ticket_price"], restated_price(F.col("ticket_price")).alias("ticket_price"))
    table = f"{new_run_dir(spark, 'restated_prices')}/bookings"
    conform_bookings(corrected).write.parquet(table)
    month = F.when(is_valid_time("departure_time"), F.left("departure_time", F.lit(7)))
    revenue = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(20,2)")
    return (
        spark.read.parquet(table)
        .groupBy(airline_of(F.regexp_replace("topic", "_avro$", "")).alias("airline"), month.alias("departure_month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count(F.when(F.col("stated_price") != F.col("ticket_price"), 1)).alias("corrected"),
            revenue("stated_price").alias("stated_revenue"),
            revenue("ticket_price").alias("revenue"),
        )
    )


def names_flyer(email: Column, flyer: str) -> Column:
    """Whether a field holds the flyer's address, whatever the case of ASCII letters and the spaces around it; never null."""
    lower = lambda text: F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower(email) == lower(F.lit(flyer)), F.lit(False))


#: The agency's field in a JSON payload, with its text.
AGENCY_IN_JSON = r'(?<!\\)("booking_agency_email"[ \t\r\n]*:[ \t\r\n]*)"(?:[^"\\]++|\\.)*+"'


def _judged_json(records: DataFrame, flyer: str) -> DataFrame:
    """Records of a JSON topic with what becomes of them, and their value without the agency's address."""
    doc = computed_once(J.parse_payload(F.col("value")))
    read = records.select("*", doc.alias("_doc"))
    named = lambda name: names_flyer(J.string_field(F.col("_doc"), name), flyer)
    redacted = F.regexp_replace(F.col("value").cast("string"), AGENCY_IN_JSON, "$1null").cast("binary")
    return _judged(read, F.col("_doc").isNotNull(), named("email_address"), named("booking_agency_email"), redacted).drop("_doc")


def _judged_avro(records: DataFrame, writers: dict, doubled: bool, flyer: str) -> DataFrame:
    """The same for a topic of framed Avro; redacted records keep their schema and layout."""
    read = A.read_framed(records, writers, doubled)
    named = lambda name: names_flyer(A.text_field(writers, name), flyer)
    redacted = A.without_field(writers, "booking_agency_email", doubled)
    return _judged(read, F.col("avro_status") == A.DECODED, named("email_address"), named("booking_agency_email"), redacted).drop("schema_id", "avro_status", "_values")


def _judged(read: DataFrame, decodes: Column, is_flyer: Column, is_agency: Column, redacted: Column) -> DataFrame:
    outcome = F.when(F.col("value").isNull(), "kept").when(~decodes, "unreadable").when(is_flyer, "erased").when(is_agency, "redacted").otherwise("kept")
    judged = read.withColumn("outcome", outcome)
    return judged.withColumn("value", F.when(F.col("outcome") == "redacted", redacted).otherwise(F.col("value")))


def erase_flyer(spark: SparkSession, base: str, flyer: str = "FKGAAAA@mail.example") -> DataFrame:
    """Erase a flyer from every topic and the Sunset table; how many records were erased, redacted, unreadable and kept.

    Records of the flyer go. Where only the agency's address is the flyer's, it becomes null. Cleaned tables are written
    beside one another under their names, and records that can't be read go to ``<name>_unreadable`` for review.
    """
    run, writers, counts = new_run_dir(spark, "without_flyer"), registry(spark, base), []
    for name in ("skyone_topic", "sunset_topic", "flight_topic", "skyone_avro_topic", "sunset_avro_topic", "sunset_airline"):
        rows = read_topic_table(spark, table_path(base, name))
        if name == "sunset_airline":
            is_agency = names_flyer(F.col("booking_agency_email"), flyer)
            outcome = F.when(names_flyer(F.col("email_address"), flyer), "erased").when(is_agency, "redacted").otherwise("kept")
            judged = rows.withColumn("outcome", outcome).withColumn("booking_agency_email", F.when(~is_agency, F.col("booking_agency_email")))
        elif name.endswith("_avro_topic"):
            topic = name.removesuffix("_topic")
            judged = _judged_avro(one_per_position(rows), writers, topic in DOUBLED_TOPICS, flyer)
        else:
            judged = _judged_json(one_per_position(rows), flyer)
        judged.write.partitionBy("outcome").parquet(f"{run}/judged/{name}")
        judged = spark.read.schema(judged.schema).parquet(f"{run}/judged/{name}")
        judged.where("outcome in ('kept', 'redacted')").drop("outcome").write.parquet(f"{run}/{name}")
        judged.where("outcome = 'unreadable'").drop("outcome").write.parquet(f"{run}/{name}_unreadable")
        count = lambda outcome: F.count(F.when(F.col("outcome") == outcome, 1)).alias(outcome)
        counts.append(judged.agg(*map(count, ("erased", "redacted", "unreadable", "kept"))).select(F.lit(name).alias("dataset"), "*"))
    return union_feeds(counts)
