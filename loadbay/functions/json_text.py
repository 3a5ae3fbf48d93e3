"""Strict JSON parsing: anything other than one complete value of the expected type yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def validate_json(text: Column, opening_char: str) -> Column:
    """Return ``text`` if it is exactly one JSON value starting with ``opening_char``, otherwise null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the second
    element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    trailing_elements = F.slice(
        from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return when(
        text.rlike(rf"\A[ \t\r\n]*\{opening_char}")
        & (trailing_elements == array(sentinel)),
        text,
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Missing keys are null, and string fields accept numbers."""
    return from_json(validate_json(text, "{"), schema, _STRICT_JSON_OPTIONS)


def has_key(text: Column, key: str) -> Column:
    """Check whether a JSON object has the top-level ``key``, even if its value is null."""
    return array_contains(json_object_keys(text), key)


def parse_mixed_array(text: Column) -> Column:
    """Parse a mixed-type JSON array into structs holding each element's type and value.

    The types are str, int, float, bool, none, list and dict. A number is an int if it is
    written without a fraction or exponent, so ``1`` and ``1.0`` differ.
    """
    # "42" and 42 are indistinguishable once parsed as strings, so prefix each string literal first.
    prefixed_json = regexp_replace(validate_json(text, "["), _STRING_LITERAL, '"s$1"')

    def parse_element(element: Column) -> Column:
        is_string = element.startswith("s")
        is_bool = element.isin("true", "false")
        element_type = (
            when(element.isNull(), "none")
            .when(is_string, "str")
            .when(is_bool, "bool")
            .when(element.startswith("["), "list")
            .when(element.startswith("{"), "dict")
            .when(element.rlike(r"\A-?[0-9]+\z"), "int")
            .otherwise("float")
        )
        # A number that overflows a double is serialized as a quoted "Infinity".
        number = btrim(element, lit('"')).try_cast("double")
        return struct(
            element_type.alias("element_type"),
            when(is_string, substr(element, lit(2))).alias("text_value"),
            when(element_type.isin("int", "float"), number).alias("number_value"),
            when(is_bool, element == "true").alias("bool_value"),
        )

    return transform(
        from_json(prefixed_json, "array<string>", _STRICT_JSON_OPTIONS), parse_element
    )
