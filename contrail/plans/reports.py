"""Reports over the booking and flight topics: routes, airports, agencies, skew and feed health.

Aggregations are planned as partial + final hash aggregates, so a hot flyer
or a busy airport costs one row per map task in the shuffle. Rankings take
the top rows of already-aggregated data. Totals used as denominators are
scalar subqueries, evaluated once, never a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import json_payloads as J
from contrail.functions.columns import computed_once
from contrail.operators.chains import longest_chain_per_flyer
from contrail.operators.overlaps import count_overlaps
from contrail.functions.times import minutes_between, parse_time
from contrail.operators.transforms import future_arrivals, union_feeds
from contrail.plans import sql_fragments as S
from contrail.plans import table_path
from contrail.plans.flights import AS_OF, BOOKING_TOPICS, CONSOLIDATE_FLIGHTS_SQL, booking_feeds, consolidate
from contrail.schemas import BOOKING_FIELDS, FLIGHT_FIELDS
from contrail.sources.topics import airline_of, decode_bookings, one_per_position, read_topic_table

REVENUE_TYPE = "decimal(20,2)"


def _bookings(spark: SparkSession, base: str, fields: tuple[str, ...]) -> DataFrame:
    """Decoded records of both booking topics with ``airline``, not yet collapsed by position."""
    frames = [decode_bookings(read_topic_table(spark, table_path(base, t)), fields=fields) for t in BOOKING_TOPICS]
    return union_feeds(frames).withColumn("airline", airline_of(F.col("topic")))


def route_bookings(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per airline and route: upcoming bookings, their minutes and revenue."""
    rows = _bookings(spark, base, ("departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code", "ticket_price"))
    dep = parse_time(F.col("departure_time"))
    rows = (
        future_arrivals(rows, as_of)
        .where(dep.isNotNull() & F.col("departure_airport_code").isNotNull() & F.col("arrival_airport_code").isNotNull())
        .select("topic", "partition", "offset", "airline", "departure_airport_code", "arrival_airport_code",
                minutes_between(dep, parse_time(F.col("arrival_time"))).alias("minutes"), "ticket_price")
    )
    return (
        one_per_position(rows)
        .groupBy("airline", "departure_airport_code", "arrival_airport_code")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum("minutes").cast("long").alias("minutes"),
            F.coalesce(F.sum("ticket_price"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def arrivals_per_airport_day(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Upcoming flights of both airlines per arrival airport and arrival date."""
    rows = future_arrivals(_bookings(spark, base, ("arrival_time", "arrival_airport_code")), as_of).select(
        "topic", "partition", "offset", "arrival_airport_code", F.to_date(parse_time(F.col("arrival_time"))).alias("arrival_date")
    )
    return (
        one_per_position(rows)
        .groupBy("arrival_airport_code", "arrival_date")
        .agg(F.count(F.lit(1)).alias("flights"), F.count(F.when(F.col("topic") == "skyone", True)).alias("skyone_flights"))
    )


def top_routes(spark: SparkSession, base: str, as_of: str = AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` routes with most upcoming bookings per airline, ties by codes."""
    rows = future_arrivals(_bookings(spark, base, ("departure_airport_code", "arrival_time", "arrival_airport_code")), as_of).where(
        F.col("departure_airport_code").isNotNull() & F.col("arrival_airport_code").isNotNull()
    )
    counts = (
        one_per_position(rows.select("topic", "partition", "offset", "airline", "departure_airport_code", "arrival_airport_code"))
        .groupBy("airline", "departure_airport_code", "arrival_airport_code")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    order = Window.partitionBy("airline").orderBy(F.desc("bookings"), "departure_airport_code", "arrival_airport_code")
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("airline", "rank", "departure_airport_code", "arrival_airport_code", "bookings")
    )


def _flyer_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = _bookings(spark, base, ("email_address",)).where(F.col("email_address").isNotNull())
    return one_per_position(rows.select("topic", "partition", "offset", "email_address")).groupBy("email_address").agg(F.count(F.lit(1)).alias("records"))


def flyer_skew_report(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` flyers with most booking records and their share of all records."""
    counts = _flyer_counts(spark, base)
    total = counts.agg(F.sum("records")).scalar()
    top = counts.orderBy(F.desc("records"), "email_address").limit(n)
    order = Window.orderBy(F.desc("records"), "email_address")
    return top.select(
        F.row_number().over(order).alias("rank"), "email_address", "records", (F.col("records") / total).cast("double").alias("share")
    )


def heavy_hitter_flyers(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Flyers holding at least ``threshold`` of all booking records, with their counts.

    Counts are exact: the per-flyer aggregate is partial before the shuffle,
    so the heaviest flyer costs no more network than any other.
    """
    counts = _flyer_counts(spark, base)
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(F.col("records") >= F.lit(threshold) * total).select("email_address", F.col("records").cast("double").alias("est_records"))


def agency_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Per booking agency: bookings and revenue across both airlines."""
    rows = _bookings(spark, base, ("ticket_price", "booking_agency_email")).where(F.col("booking_agency_email").isNotNull())
    return (
        one_per_position(rows.select("topic", "partition", "offset", "booking_agency_email", "ticket_price"))
        .groupBy("booking_agency_email")
        .agg(F.count(F.lit(1)).alias("bookings"), F.coalesce(F.sum("ticket_price"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
    )


def duration_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Bookings whose stated duration differs from the minutes between their times."""
    rows = _bookings(spark, base, ("departure_time", "arrival_time", "flight_duration"))
    dep, arr = parse_time(F.col("departure_time")), parse_time(F.col("arrival_time"))
    computed = minutes_between(dep, arr)
    rows = rows.where(dep.isNotNull() & arr.isNotNull() & F.col("flight_duration").isNotNull() & (F.col("flight_duration") != computed)).select(
        "topic", "partition", "offset", F.col("flight_duration").alias("stated_minutes"), computed.alias("computed_minutes")
    )
    return one_per_position(rows)


def approx_distinct_flyers_per_route(spark: SparkSession, base: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct flyers per airline and route, by sketches that are exact lists while a route is small.

    A distinct count does not change when a record appears twice, so no
    collapse by position is needed and the only shuffle carries sketches.
    """
    rows = _bookings(spark, base, ("email_address", "departure_airport_code", "arrival_airport_code")).dropna(
        subset=["email_address", "departure_airport_code", "arrival_airport_code"]
    )
    return rows.groupBy("airline", "departure_airport_code", "arrival_airport_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("email_address", F.lit(log_size))).cast("double").alias("flyers")
    )


def approx_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 ticket price per airline (rank error about 1/accuracy)."""
    rows = _bookings(spark, base, ("ticket_price",)).where(F.col("ticket_price").isNotNull())
    q = F.percentile_approx("ticket_price", [0.5, 0.9, 0.99], accuracy)
    return (
        one_per_position(rows.select("topic", "partition", "offset", "airline", "ticket_price"))
        .groupBy("airline")
        .agg(q.alias("q"))
        .select("airline", *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


def sample_bookings(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of booking records, decided by seed and position.

    Copies of a record hash alike, so they are in or out together, and the
    collapse by position runs on the sample only.
    """
    frames = [read_topic_table(spark, table_path(base, t)) for t in BOOKING_TOPICS]
    draw = F.xxhash64(F.lit(seed), "topic", "partition", "offset").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    picked = union_feeds(frames).where(draw < fraction).select("topic", "partition", "offset", "value")
    return one_per_position(picked)


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: records, undecodable payloads, null emails, bad times and unknown fields."""
    specs = {
        "skyone_topic": BOOKING_FIELDS,
        "sunset_topic": BOOKING_FIELDS,
        "flight_topic": FLIGHT_FIELDS,
    }
    frames = []
    for table, fields in specs.items():
        env = read_topic_table(spark, table_path(base, table))
        parsed = env.select("topic", "partition", "offset", computed_once(J.parse_payload(F.col("value"))).alias("doc"), J.payload_text(F.col("value")).alias("text"))
        doc = F.col("doc")
        decoded = doc.isNotNull()
        unknown = F.size(F.array_except(F.json_object_keys(F.col("text")), F.array(*[F.lit(f) for f in fields]))) > 0
        frames.append(
            parsed.select(
                "topic",
                "partition",
                "offset",
                (~decoded).alias("undecodable"),
                (decoded & J.string_field(doc, "email_address").isNull()).alias("null_email"),
                (decoded & parse_time(J.string_field(doc, "departure_time")).isNull()).alias("bad_departure"),
                (decoded & parse_time(J.string_field(doc, "arrival_time")).isNull()).alias("bad_arrival"),
                (decoded & F.coalesce(F.when(decoded, unknown), F.lit(False))).alias("unknown_fields"),
            )
        )
    flags = ("undecodable", "null_email", "bad_departure", "bad_arrival", "unknown_fields")
    return (
        one_per_position(union_feeds(frames))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"), *[F.count(F.when(F.col(f), True)).alias(f) for f in flags])
    )


def late_records(spark: SparkSession, base: str, block_offsets: int = 1 << 20) -> DataFrame:
    """Records whose timestamp is earlier than that of some record before them in their partition.

    The running maximum over offsets is a two-level prefix scan: a running max
    within fixed offset blocks, plus the max of all earlier blocks from a small
    per-block table. No task ever holds more than one block, even when a topic
    has a single partition.
    """
    tables = ("skyone_topic", "sunset_topic", "flight_topic", "skyone_avro_topic")
    landed = union_feeds([read_topic_table(spark, table_path(base, t)).select("topic", "partition", "offset", "timestamp") for t in tables])
    block = F.floor(F.col("offset") / block_offsets).alias("block")
    # Block maxima need no collapse of copies: a copy repeats a timestamp.
    blocks = landed.groupBy("topic", "partition", block).agg(F.max("timestamp").alias("block_max"))
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("topic", "partition", "block", F.max("block_max").over(before).alias("before_block"))
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = one_per_position(landed).withColumn("block", block)
    prev_max = F.greatest(F.col("within_block"), F.col("before_block"))
    return (
        recs.withColumn("within_block", F.max("timestamp").over(in_block))
        .join(prefix, ["topic", "partition", "block"], "left")
        .where(prev_max > F.col("timestamp"))
        .select(
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("event_time"),
            ((F.unix_micros(prev_max) - F.unix_micros(F.col("timestamp"))) / 1e6).alias("lateness_seconds"),
        )
    )


def dedupe_replayed_records(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries collapsed: the first offset of each repeated payload per partition."""
    tables = ("skyone_topic", "sunset_topic", "flight_topic")
    recs = one_per_position(union_feeds([read_topic_table(spark, table_path(base, t)).select("topic", "partition", "offset", "timestamp", "value") for t in tables]))
    first = F.min(F.struct("offset", "timestamp"))
    return (
        recs.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("topic", "partition", F.col("first.offset").alias("offset"), F.col("first.timestamp").alias("event_time"), "copies")
    )


_BOTH = f"""(SELECT *, 'SkyOne' AS airline FROM {S.decoded_bookings('skyone_topic')}
 UNION ALL SELECT *, 'Sunset' AS airline FROM {S.decoded_bookings('sunset_topic')})"""
_FUTURE = f"{S.valid_time('arrival_time')} > TIMESTAMP '2026-09-01 00:00:00'"

ROUTE_BOOKINGS_SQL = f"""
SELECT airline, departure_airport_code, arrival_airport_code, count(*) AS bookings,
       CAST(sum({S.minutes(S.valid_time('departure_time'), S.valid_time('arrival_time'))}) AS BIGINT) AS minutes,
       CAST(coalesce(sum(ticket_price), 0) AS DECIMAL(20,2)) AS revenue
FROM {_BOTH} b
WHERE {_FUTURE} AND {S.valid_time('departure_time')} IS NOT NULL
  AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL
GROUP BY 1, 2, 3
"""

ARRIVALS_PER_AIRPORT_DAY_SQL = f"""
SELECT arrival_airport_code, CAST({S.valid_time('arrival_time')} AS DATE) AS arrival_date, count(*) AS flights,
       count(*) FILTER (WHERE topic = 'skyone') AS skyone_flights
FROM {_BOTH} b WHERE {_FUTURE}
GROUP BY 1, 2
"""

TOP_ROUTES_SQL = f"""
SELECT airline, rank, departure_airport_code, arrival_airport_code, bookings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY airline ORDER BY bookings DESC,
         departure_airport_code, arrival_airport_code) AS INTEGER) AS rank
  FROM (SELECT airline, departure_airport_code, arrival_airport_code, count(*) AS bookings
        FROM {_BOTH} b WHERE {_FUTURE} AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL
        GROUP BY 1, 2, 3) c) r
WHERE rank <= 10
"""

FLYER_SKEW_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, email_address) AS INTEGER) AS rank,
       email_address, records, records / sum(records) OVER () AS share
FROM (SELECT email_address, count(*) AS records FROM {_BOTH} b WHERE email_address IS NOT NULL GROUP BY 1) c
QUALIFY rank <= 20
"""

AGENCY_BOOKINGS_SQL = f"""
SELECT booking_agency_email, count(*) AS bookings, CAST(coalesce(sum(ticket_price), 0) AS DECIMAL(20,2)) AS revenue
FROM {_BOTH} b WHERE booking_agency_email IS NOT NULL GROUP BY 1
"""

DURATION_MISMATCHES_SQL = f"""
SELECT topic, partition, "offset", flight_duration AS stated_minutes,
       {S.minutes(S.valid_time('departure_time'), S.valid_time('arrival_time'))} AS computed_minutes
FROM {_BOTH} b
WHERE {S.valid_time('departure_time')} IS NOT NULL AND {S.valid_time('arrival_time')} IS NOT NULL
  AND flight_duration IS NOT NULL
  AND flight_duration <> {S.minutes(S.valid_time('departure_time'), S.valid_time('arrival_time'))}
"""

HEAVY_HITTER_FLYERS_SQL = f"""
SELECT email_address, CAST(records AS DOUBLE) AS est_records
FROM (SELECT email_address, count(*) AS records FROM {_BOTH} b WHERE email_address IS NOT NULL GROUP BY 1) c
WHERE records >= 0.01 * (SELECT count(*) FROM {_BOTH} b WHERE email_address IS NOT NULL)
"""

_LATE_RECORDS = " UNION ALL ".join(f"""SELECT topic, partition, "offset", "timestamp" FROM {S.RECORDS.format(t=t)}""" for t in ("skyone_topic", "sunset_topic", "flight_topic", "skyone_avro_topic"))

LATE_RECORDS_SQL = f"""
SELECT topic, partition, "offset", "timestamp" AS event_time,
       (epoch_us(prev) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM ({_LATE_RECORDS}) r) x
WHERE prev > "timestamp"
"""

_REPLAYS = " UNION ALL ".join(f"""SELECT topic, partition, "offset", "timestamp", value FROM {S.RECORDS.format(t=t)}""" for t in ("skyone_topic", "sunset_topic", "flight_topic"))

DEDUPE_REPLAYED_RECORDS_SQL = f"""
SELECT topic, partition, min("offset") AS "offset", arg_min("timestamp", "offset") AS event_time, count(*) AS copies
FROM ({_REPLAYS}) r WHERE value IS NOT NULL
GROUP BY topic, partition, value
"""


def _quality_one(table: str, fields: tuple[str, ...]) -> str:
    allowed = ", ".join(f"'{f}'" for f in fields)
    doc = "doc"
    return f"""
SELECT topic, count(*) AS records,
       count(*) FILTER (WHERE doc IS NULL) AS undecodable,
       count(*) FILTER (WHERE doc IS NOT NULL AND {S.string_field(doc, 'email_address')} IS NULL) AS null_email,
       count(*) FILTER (WHERE doc IS NOT NULL AND {S.valid_time(S.string_field(doc, 'departure_time'))} IS NULL) AS bad_departure,
       count(*) FILTER (WHERE doc IS NOT NULL AND {S.valid_time(S.string_field(doc, 'arrival_time'))} IS NULL) AS bad_arrival,
       count(*) FILTER (WHERE doc IS NOT NULL AND len(list_filter(json_keys(doc), lambda k: k NOT IN ({allowed}))) > 0) AS unknown_fields
FROM (SELECT *, {S.DOC} AS doc FROM {S.RECORDS.format(t=table)}) r
GROUP BY topic"""


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_quality_one("skyone_topic", BOOKING_FIELDS), _quality_one("sunset_topic", BOOKING_FIELDS), _quality_one("flight_topic", FLIGHT_FIELDS)]
)


def itinerary_chains(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per flyer, the longest chain of connecting upcoming flights across both airlines."""
    rows = future_arrivals(_bookings(spark, base, ("email_address", "departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code")), as_of)
    dep, arr = parse_time(F.col("departure_time")), parse_time(F.col("arrival_time"))
    flights = one_per_position(
        rows.where(F.col("email_address").isNotNull() & F.col("departure_airport_code").isNotNull() & F.col("arrival_airport_code").isNotNull() & dep.isNotNull())
        .select("topic", "partition", "offset", "email_address", "departure_airport_code", "arrival_airport_code", dep.alias("dep"), arr.alias("arr"))
    ).withColumn("id", F.struct("topic", "partition", "offset"))
    return longest_chain_per_flyer(flights)


def next_flight_per_flyer(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Each flyer's next upcoming flight across both airlines: the earliest valid departure.

    Ties on departure time go to the airline name, then the source partition
    and offset. ``min_by`` is aggregated partially before the shuffle, so a
    flyer with very many bookings still sends one row per map task.
    """
    rows = future_arrivals(
        _bookings(spark, base, ("email_address", "departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code", "flight_number")), as_of
    )
    dep = parse_time(F.col("departure_time"))
    rows = rows.where(F.col("email_address").isNotNull() & dep.isNotNull()).withColumn("dep", dep)
    flight = F.struct("airline", "departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code", "flight_number", "partition", "offset")
    order = F.struct("dep", "airline", "partition", "offset")
    return (
        rows.groupBy("email_address")
        .agg(F.min_by(flight, order).alias("next"))
        .select("email_address", *[F.col(f"next.{c}").alias(c) for c in ("airline", "departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code", "flight_number", "partition", "offset")])
    )


NEXT_FLIGHT_PER_FLYER_SQL = f"""
SELECT email_address, airline, departure_time, departure_airport_code, arrival_time, arrival_airport_code, flight_number, partition, "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY email_address
                                   ORDER BY {S.valid_time('departure_time')}, airline, partition, "offset") AS pick
      FROM {_BOTH} b
      WHERE {_FUTURE} AND email_address IS NOT NULL AND {S.valid_time('departure_time')} IS NOT NULL) x
WHERE pick = 1
"""


_CHAIN_FLIGHTS = f"""(SELECT topic, partition, "offset", email_address, departure_airport_code AS dep_ap, arrival_airport_code AS arr_ap,
        {S.valid_time('departure_time')} AS dep, {S.valid_time('arrival_time')} AS arr
 FROM {_BOTH} b
 WHERE {_FUTURE} AND email_address IS NOT NULL AND departure_airport_code IS NOT NULL
   AND arrival_airport_code IS NOT NULL AND {S.valid_time('departure_time')} IS NOT NULL)"""

ITINERARY_CHAINS_SQL = f"""
WITH RECURSIVE f AS (SELECT row_number() OVER () AS id, * FROM {_CHAIN_FLIGHTS} x),
edge AS (SELECT a.id AS a, b.id AS b FROM f a JOIN f b
         ON a.email_address = b.email_address AND b.dep_ap = a.arr_ap
        AND b.dep >= a.arr AND b.dep <= a.arr + INTERVAL 24 HOUR AND a.id <> b.id),
chain(id, len) AS (SELECT id, 1 FROM f
                   UNION SELECT e.b, c.len + 1 FROM chain c JOIN edge e ON e.a = c.id)
SELECT f.email_address, CAST(max(c.len) AS BIGINT) AS longest_chain FROM chain c JOIN f USING (id) GROUP BY 1
"""


def double_booked_flights(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Upcoming flights that overlap in time with others of the same flyer, on either airline, and with how many."""
    upcoming = consolidate(booking_feeds(spark, base), as_of)
    in_order = parse_time("departure_time") < parse_time("arrival_time")
    flights = upcoming.where(F.col("email_address").isNotNull() & in_order).select(*FLIGHT_FIELDS).distinct()
    return count_overlaps(flights).where("overlaps > 0")


DOUBLE_BOOKED_FLIGHTS_SQL = f"""
WITH flights AS (
  SELECT DISTINCT {", ".join(FLIGHT_FIELDS)}, {S.valid_time("departure_time")} AS departs, {S.valid_time("arrival_time")} AS arrives
  FROM ({CONSOLIDATE_FLIGHTS_SQL}) c
  WHERE email_address IS NOT NULL AND {S.valid_time("departure_time")} < {S.valid_time("arrival_time")}),
numbered AS (SELECT *, row_number() OVER () AS id FROM flights)
SELECT {", ".join(f"any_value(a.{c}) AS {c}" for c in FLIGHT_FIELDS)}, count(*) AS overlaps
FROM numbered a JOIN numbered b
  ON a.email_address = b.email_address AND a.id <> b.id AND a.departs < b.arrives AND b.departs < a.arrives
GROUP BY a.id
"""


def rebooking_options(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """For each upcoming departure the next one on its route by either airline, and how many flyers a cancellation would concern.

    The options of a route are first cut down to the best one for each time of departure, so a route's window holds no
    more rows than there are such times, however many are booked.
    """
    flights = consolidate(booking_feeds(spark, base), as_of)
    route = ["departure_airport_code", "arrival_airport_code"]
    departure = ["airline", "flight_number", *route, "departure_time", "arrival_time"]
    upcoming = flights.where(parse_time(F.col("departure_time")) > F.lit(as_of).cast("timestamp_ntz")).dropna(subset=["flight_number", *route])
    departures = upcoming.select(*departure, "email_address").distinct().groupBy(*departure).agg(F.count("email_address").alias("flyers"))
    # Valid times are padded, so their text is in order of time.
    best = departures.groupBy(*route, "departure_time").agg(F.min(F.struct("arrival_time", "airline", "flight_number")).alias("best"))
    following = F.lead(F.struct("departure_time", "best")).over(Window.partitionBy(*route).orderBy("departure_time"))
    options = best.select(*route, "departure_time", following.alias("next"))
    joined = departures.join(options, [*route, "departure_time"])
    wait = minutes_between(parse_time(F.col("departure_time")), parse_time(F.col("next.departure_time")))
    return joined.select(
        *departure,
        "flyers",
        F.col("next.best.airline").alias("next_airline"),
        F.col("next.best.flight_number").alias("next_flight_number"),
        F.col("next.departure_time").alias("next_departure_time"),
        wait.alias("wait_minutes"),
    )


REBOOKING_OPTIONS_SQL = f"""
WITH departures AS (
  SELECT airline, flight_number, departure_airport_code, arrival_airport_code, departure_time, arrival_time, count(DISTINCT email_address) AS flyers
  FROM ({CONSOLIDATE_FLIGHTS_SQL}) c
  WHERE flight_number IS NOT NULL AND departure_airport_code IS NOT NULL AND arrival_airport_code IS NOT NULL
    AND {S.valid_time("departure_time")} > TIMESTAMP '{AS_OF}'
  GROUP BY ALL)
SELECT d.* EXCLUDE (flyers), d.flyers, n.airline AS next_airline, n.flight_number AS next_flight_number, n.departure_time AS next_departure_time,
       {S.minutes(S.valid_time("d.departure_time"), S.valid_time("n.departure_time"))} AS wait_minutes
FROM departures d LEFT JOIN departures n
  ON n.departure_airport_code = d.departure_airport_code AND n.arrival_airport_code = d.arrival_airport_code AND n.departure_time > d.departure_time
QUALIFY row_number() OVER (PARTITION BY d.airline, d.flight_number, d.departure_airport_code, d.arrival_airport_code, d.departure_time, d.arrival_time
                           ORDER BY n.departure_time, n.arrival_time, n.airline, n.flight_number) = 1
"""
