"""Typed accessors for semi-structured JSON stored as ``variant``.

The cleaning rules distinguish between ``12``, ``12.0``, ``"12"``, ``null`` and a missing key, so
values are checked for their JSON type instead of being coerced. A missing key is SQL null.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# End-of-input sentinel for parsing. Randomly generated so input data cannot spoof it.
END_TOKEN = f"end{secrets.token_hex(8)}"


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into a document for ``read``.

    Spark's parser ignores trailing content after the first value. Wrapping the text in an array
    that ends with a sentinel forces the parser to consume the entire input.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_TOKEN}"]')))


def read(document: Column | str, path: str = "", kind: str = "variant") -> Column:
    """Extract the value at a path such as ``.data.stat`` and cast it to ``kind``.

    Return null if the value is missing or cannot be cast, or if the text was not exactly one JSON
    value. Reading an object as a struct of variants traverses it only once.
    """
    is_single_value = F.try_variant_get(document, "$[1]", "string") == END_TOKEN
    return F.when(is_single_value, F.try_variant_get(document, f"$[0]{path}", kind))


def variant_struct_schema(field_names: Iterable[str]) -> str:
    """Build a struct DDL string with a variant field for each of ``field_names``."""
    return f"struct<{', '.join(f'`{name}`: variant' for name in field_names)}>"


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_blank(value: Column) -> Column:
    """Check whether the value is missing, null, false, 0 or an empty string, array or object."""
    falsy_literals = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
    return value.isNull() | F.to_json(value).isin(*falsy_literals)


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``string``, ``array``, ``object`` or ``number``."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(is_number(value), "number")
        .when(variant_type == "VOID", "null")
        .otherwise(F.lower(variant_type))
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero; return null on 64-bit overflow."""
    # The cast clamps 2^63 to the maximum bigint, which no other double maps to.
    return F.nullif(number.try_cast("bigint"), F.lit(2**63 - 1))


def as_long(value: Column) -> Column:
    """Truncate a JSON number toward zero; return null for other types or on 64-bit overflow."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "BIGINT", F.to_json(value).cast("bigint"))
        .when(variant_type.startswith("DECIMAL"), value.try_cast("bigint"))
        .when(variant_type == "DOUBLE", truncate_to_long(value.try_cast("double")))
    )


def is_success(body: Column | str) -> Column:
    """Check whether a parsed response body is an object whose ``code`` is the number 0."""
    code = read(body, ".code")
    return F.coalesce(is_number(code) & (code.try_cast("double") == 0), F.lit(False))
