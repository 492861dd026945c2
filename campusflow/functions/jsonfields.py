"""Typed access to JSON text through Spark's VARIANT type.

LMS bodies and event payloads are untrusted JSON.  A field is taken only when
its JSON type is the expected one: a string field holding a number, or a grade
written as text, yields NULL instead of being silently converted.  Parsing is
done once per document with ``try_parse_json``; malformed text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse(text: Column | str) -> Column:
    """JSON text to a VARIANT, NULL when the text is not exactly one valid JSON value.

    ``try_parse_json`` ignores whatever follows a complete value.  The text is
    therefore parsed as the first of two array elements, the second being its
    own hash: text that goes on after its value, or closes the array itself,
    does not leave that hash in second place.
    """
    text = F.col(text) if isinstance(text, str) else text
    check = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    # The lambda names the parsed pair, so that it is parsed once.
    first = F.transform(
        F.array(both),
        lambda pair: F.when(F.try_variant_get(pair, "$[1]", "bigint") == check, F.try_variant_get(pair, "$[0]", "variant")),
    )
    return F.get(first, F.lit(0))


def json_type(v: Column) -> Column:
    """The JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def array_elements(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def field(v: Column, name: str) -> Column:
    """The raw variant of a top-level field; NULL when it is missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def string_field(v: Column, name: str) -> Column:
    """A top-level field that is a JSON string, exactly as written; NULL otherwise."""
    f = field(v, name)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def boolean_field(v: Column, name: str) -> Column:
    """A top-level field that is a JSON boolean; text such as "yes" or a number gives NULL."""
    f = field(v, name)
    return F.when(json_type(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def integral_field(v: Column, name: str) -> Column:
    """A top-level JSON number with an integral value as BIGINT (4 and 4.0 give 4).

    Text, fractional numbers, NULL or a missing field give NULL.
    """
    f = field(v, name)
    t = json_type(f)
    as_double = F.try_variant_get(f, "$", "double")
    whole_double = t.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double))
    # As text a decimal keeps all its digits; as a double it might be rounded to a whole number.
    whole_decimal = t.startswith("DECIMAL") & F.try_variant_get(f, "$", "string").rlike(r"^-?\d+(\.0*)?\z")
    whole_number = whole_double | whole_decimal
    return F.when(t.isin(*_INTEGER_TYPES) | whole_number, F.try_variant_get(f, "$", "bigint"))
