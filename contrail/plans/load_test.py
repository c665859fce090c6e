"""Synthetic bookings of any number for load tests, drawn from the flyers and airports of the Sunset table.

Every value is picked by a hash of its column and the row's id, so a run gives the same rows however it is spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import table_path

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DEPARTURE = "2026-03-02 00:00:00"


def drawn(column: str, seed: int, of: int | Column) -> Column:
    """A number from 0 to below ``of`` for each id."""
    digits = F.left(F.md5(F.concat(F.lit(f"{seed}:{column}:"), F.col("id").cast("string")).cast("binary")), F.lit(8))
    return F.conv(digits, 16, 10).cast("long") % of


def letters(number: Column, count: int) -> Column:
    """A number as so many letters, the last one counting up first."""
    letter = lambda place: F.substring(F.lit(LETTERS), (F.floor(number / 26**place) % 26 + 1).cast("int"), F.lit(1))
    return F.concat(*[letter(place) for place in reversed(range(count))])


def numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct values in code-point order as ``name``, with their ``place`` from 0.

    Values are counted in groups by their first letters, so no task numbers them all.
    """
    values = values.select(F.col(values.columns[0]).alias(name)).distinct().withColumn("group", F.left(name, F.lit(3)))
    before = F.coalesce(F.sum("count").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = values.groupBy("group").count().select("group", before.alias("start"))
    within = F.row_number().over(Window.partitionBy("group").orderBy(name)) - 1
    return values.withColumn("within", within).join(starts, "group").select((F.col("start") + F.col("within")).alias("place"), name)


def generate_bookings(spark: SparkSession, base: str, per_row: int = 10, seed: int = 42) -> DataFrame:
    """``per_row`` invented bookings for each row of the Sunset table, taken from both airlines in turn."""
    table = spark.read.parquet(table_path(base, "sunset_airline"))
    flyers = numbered(table.select("email_address"), "flyer")
    airports = numbered(table.select("departure_airport_code").union(table.select("arrival_airport_code")), "airport")
    rows, n_flyers, n_airports = table.count(), flyers.count(), airports.count()
    if not rows:
        rows = n_flyers = 0
    draw = lambda column, of: drawn(column, seed, of)
    origin = draw("departure_airport_code", max(n_airports, 1))
    ids = spark.range(rows * per_row).select(
        "id",
        draw("email_address", max(n_flyers, 1)).alias("flyer_place"),
        draw("booking_agency_email", max(n_flyers, 1)).alias("agency_place"),
        origin.alias("from_place"),
        ((origin + 1 + draw("arrival_airport_code", max(n_airports - 1, 1))) % max(n_airports, 1)).alias("to_place"),
    )
    pick = lambda df, values, place, name: df.join(values.toDF(place, name), place)
    named = pick(pick(ids, flyers, "flyer_place", "email_address"), flyers, "agency_place", "booking_agency_email")
    named = pick(pick(named, airports, "from_place", "departure_airport_code"), airports, "to_place", "arrival_airport_code")
    minutes = draw("flight_duration", 1260) + 60
    departs = F.lit(FIRST_DEPARTURE).cast("timestamp_ntz") + F.make_dt_interval(mins=draw("departure_time", 525600).cast("int"))
    text = lambda time: F.left(time.cast("string"), F.lit(19))
    prefix = F.when(F.col("id") % 2 == 0, "SKY1").otherwise("SUN")
    return named.select(
        "id",
        "email_address",
        text(departs).alias("departure_time"),
        "departure_airport_code",
        text(departs + F.make_dt_interval(mins=minutes.cast("int"))).alias("arrival_time"),
        "arrival_airport_code",
        minutes.alias("flight_duration"),
        F.concat(prefix, draw("flight_number", 1000).cast("string")).alias("flight_number"),
        F.concat(prefix, letters(draw("confirmation_code", 26**6), 6)).alias("confirmation_code"),
        (draw("ticket_price", 1000) + 500).cast("decimal(10,2)").alias("ticket_price"),
        F.concat(F.lit("Aircraft"), letters(draw("aircraft", 26**3), 3)).alias("aircraft"),
        "booking_agency_email",
    )


def _draw_sql(column: str, of: str) -> str:
    return f"(('0x' || substr(md5('42:{column}:' || id), 1, 8))::BIGINT % {of})"


def _letters_sql(number: str, count: int) -> str:
    return " || ".join(f"chr(65 + (({number} // {26**place}) % 26)::INTEGER)" for place in reversed(range(count)))


GENERATE_BOOKINGS_SQL = f"""
WITH flyers AS (SELECT list(v ORDER BY v) AS f, len(f) AS n FROM (SELECT DISTINCT email_address AS v FROM sunset_airline)),
airports AS (SELECT list(v ORDER BY v) AS a, len(a) AS m FROM (SELECT departure_airport_code AS v FROM sunset_airline UNION SELECT arrival_airport_code FROM sunset_airline)),
ids AS (SELECT unnest(range(10 * (SELECT count(*) FROM sunset_airline))) AS id),
drawn AS (
  SELECT *, CASE WHEN id % 2 = 0 THEN 'SKY1' ELSE 'SUN' END AS p, {_draw_sql('departure_airport_code', 'm')} AS origin,
         TIMESTAMP '{FIRST_DEPARTURE}' + to_minutes({_draw_sql('departure_time', '525600')}) AS departs, 60 + {_draw_sql('flight_duration', '1260')} AS minutes
  FROM ids, flyers, airports)
SELECT id, f[1 + {_draw_sql('email_address', 'n')}] AS email_address, strftime(departs, '%Y-%m-%d %H:%M:%S') AS departure_time, a[1 + origin] AS departure_airport_code,
       strftime(departs + to_minutes(minutes), '%Y-%m-%d %H:%M:%S') AS arrival_time, a[1 + (origin + 1 + {_draw_sql('arrival_airport_code', '(m - 1)')}) % m] AS arrival_airport_code,
       minutes AS flight_duration, p || {_draw_sql('flight_number', '1000')} AS flight_number, p || {_letters_sql(_draw_sql('confirmation_code', str(26**6)), 6)} AS confirmation_code,
       CAST(500 + {_draw_sql('ticket_price', '1000')} AS DECIMAL(10,2)) AS ticket_price, 'Aircraft' || {_letters_sql(_draw_sql('aircraft', str(26**3)), 3)} AS aircraft,
       f[1 + {_draw_sql('booking_agency_email', 'n')}] AS booking_agency_email
FROM drawn
"""
