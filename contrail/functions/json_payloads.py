"""JSON payloads of broker records.

A value decodes when it is valid UTF-8 text of one JSON object. Fields are
looked up by exact name; an unknown field is ignored, and a missing, null or
wrong-typed field reads as null. Parsing uses Spark's VARIANT type, so each
value is parsed once and every field is then a cheap keyed lookup in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.columns import given
from contrail.schemas import PRICE_TYPE

# Decode outcomes, in order of precedence.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
DECODED = "ok"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_OBJECT_START = r"^[ \t\r\n]*\{"
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"


def payload_text(value: Column) -> Column:
    """Binary value -> text, or null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def parse_json_text(text: Column) -> Column:
    """Text that is exactly one JSON value -> its VARIANT, else null.

    The parser stops after the first value, so the text is parsed as the only
    element of a list: anything behind it then breaks the list or adds to it.
    Text that closes the list itself must also do as the member of an object.
    """

    def only_element(parsed: Column) -> Column:
        single = F.try_variant_get(parsed, "$[0]", "variant").isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
        member = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()).otherwise(True)
        return F.when(single & member, F.try_variant_get(parsed, "$[0]", "variant"))

    # An object without inner braces ends with its text, so the parser can't stop early.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(text.rlike(_FLAT_OBJECT), F.try_parse_json(text)).otherwise(given(listed, only_element))


def parse_payload(value: Column) -> Column:
    """Binary value -> VARIANT of a JSON object, or null if it does not decode."""
    text = payload_text(value)
    return F.when(text.rlike(_OBJECT_START), parse_json_text(text))


def payload_status(value: Column) -> Column:
    """Why a value does or does not decode: null_value, not_json, not_object or ok."""
    text = payload_text(value)
    parsed = parse_json_text(text)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(parsed.isNull(), F.lit(NOT_JSON))
        .when(~text.rlike(_OBJECT_START), F.lit(NOT_OBJECT))
        .otherwise(F.lit(DECODED))
    )


def _member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_type(doc: Column, name: str) -> Column:
    """The JSON type name of a member (STRING, BIGINT, VOID...), null if absent."""
    return F.schema_of_variant(_member(doc, name))


def string_field(doc: Column, name: str) -> Column:
    """A member that is a JSON string, else null."""
    member = _member(doc, name)
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def long_field(doc: Column, name: str) -> Column:
    """A member that is a JSON integer within 64 bits, else null."""
    member = _member(doc, name)
    return F.when(F.schema_of_variant(member).isin(*_INTEGER_TYPES), F.try_variant_get(member, "$", "bigint"))


def price_field(doc: Column, name: str = "ticket_price") -> Column:
    """A JSON number or numeric text that fits DECIMAL(10,2), else null."""
    member = _member(doc, name)
    kind = F.schema_of_variant(member)
    numeric = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT", "STRING") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(member, "$", PRICE_TYPE.simpleString()))


def encode_json(*cols: Column | str) -> Column:
    """Columns -> one JSON object text, nulls written out rather than omitted."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
