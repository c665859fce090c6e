"""DuckDB SQL that restates the decoding rules, used by the tests as reference.

Each query module builds its own reference statement from these pieces, so
the decoding rules are written once. ``{t}`` stands for a topic table name.
"""

# One row per broker record position; copies landed twice are identical rows.
RECORDS = """(SELECT DISTINCT ON (partition, "offset") * FROM {t})"""

# Payload text when the value is UTF-8 JSON object text, else null.
DOC = """CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN try(decode(value)) END"""


def string_field(doc: str, name: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{name}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{name}') END"


def long_field(doc: str, name: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({doc}, '$.{name}') AS BIGINT) END"


def price_field(doc: str, name: str = "ticket_price") -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
        f"THEN TRY_CAST(json_extract_string({doc}, '$.{name}') AS DECIMAL(10,2)) END"
    )


def valid_time(col: str) -> str:
    """A TIMESTAMP for exactly-shaped, real times; null otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def minutes(dep: str, arr: str) -> str:
    return f"CAST(trunc((epoch({arr}) - epoch({dep})) / 60) AS BIGINT)"


BOOKING_STRINGS = (
    "email_address",
    "departure_time",
    "departure_airport_code",
    "arrival_time",
    "arrival_airport_code",
    "flight_number",
    "confirmation_code",
    "aircraft",
    "booking_agency_email",
)


def decoded_bookings(table: str) -> str:
    """A subquery: decoded booking records of one topic table, one per position."""
    cols = ",\n       ".join(
        [string_field("doc", n) + f" AS {n}" for n in BOOKING_STRINGS]
        + [long_field("doc", "flight_duration") + " AS flight_duration", price_field("doc") + " AS ticket_price"]
    )
    return f"""(SELECT topic, partition, "offset", "timestamp" AS event_time,
       {cols}
FROM (SELECT *, {DOC} AS doc FROM {RECORDS.format(t=table)}) r
WHERE doc IS NOT NULL)"""


def decoded_flights(table: str) -> str:
    """A subquery: decoded flight records, with the older confirmation field as fallback."""
    names = ["email_address", "departure_time", "departure_airport_code", "arrival_time", "arrival_airport_code", "flight_number"]
    cols = [string_field("doc", n) + f" AS {n}" for n in names]
    cols.append(f"coalesce({string_field('doc', 'confirmation_code')}, {string_field('doc', 'confirmation')}) AS confirmation_code")
    cols.append(string_field("doc", "airline") + " AS airline")
    body = ",\n       ".join(cols)
    return f"""(SELECT topic, partition, "offset", "timestamp" AS event_time,
       {body}
FROM (SELECT *, {DOC} AS doc FROM {RECORDS.format(t=table)}) r
WHERE doc IS NOT NULL)"""
