"""Parsing, validation, formatting and type inference for column values.

No expression here raises an error or depends on ANSI mode or the session time zone.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    lit,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadbay.functions.forms import (
    TYPE_PATTERNS,
    TYPED_CANDIDATE_PATTERN,
    get_validation_pattern,
)

# Maps each type name that an export header may declare to its Spark type.
DECLARED_TYPES = {
    "string": "string",
    "varchar": "string",
    "text": "string",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "float": "double",
    "double": "double",
    "numeric": "decimal(38,18)",
    "decimal": "decimal(38,18)",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

# Candidate types for schema inference, narrowest first; "decimal" holds integers only.
INFERRED_TYPES = (
    "int",
    "bigint",
    "decimal",
    "double",
    "boolean",
    "date",
    "timestamp",
    "string",
)

# Maps a value's narrowest valid Spark type to the inferred types that can represent it.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "decimal", "double"),
    "date": ("date", "timestamp"),
    "boolean": ("boolean",),
    "timestamp_ntz": ("timestamp",),
    "bigint": ("bigint", "decimal", "double"),
    "decimal(38,0)": ("decimal", "double"),
    "double": ("double",),
}

# Format categories for string values, independent of the column's declared type.
_SHAPE_BY_TYPE = {
    "decimal(38,0)": "whole",
    "double": "fraction",
    "boolean": "boolean",
    "date": "date",
    "timestamp_ntz": "timestamp",
}
VALUE_SHAPES = ("empty", *_SHAPE_BY_TYPE.values(), "text")


def parse_value(text: Column, spark_type: str) -> Column:
    """Parse ``text`` as ``spark_type``, returning null if it is not valid for that type."""
    if spark_type == "string":
        return text
    return when(text.rlike(get_validation_pattern(spark_type)), text).try_cast(
        spark_type
    )


def is_valid(
    text: Column, spark_type: Column, allowed_literal: str | None = None
) -> Column:
    """Check whether a non-null ``text`` is valid for ``spark_type``, which may vary by row."""
    valid = when(spark_type == "string", True)
    for name in TYPE_PATTERNS:
        valid = valid.when(
            spark_type == name,
            text.rlike(get_validation_pattern(name, allowed_literal)),
        )
    return valid


def canonical_text(text: Column, spark_type: Column) -> Column:
    """Normalize a valid ``text`` to Spark's string representation, e.g. the int ``" 007"`` becomes ``"7"``."""
    timestamp_text = concat(trim(text), lit(" 00:00:00")).substr(
        1, len("yyyy-MM-dd HH:mm:ss")
    )
    formatted = (
        when(spark_type == "string", text)
        .when(spark_type == "date", trim(text))
        .when(spark_type == "timestamp_ntz", timestamp_text)
    )
    for name in ("int", "decimal(38,18)", "boolean", "double"):
        formatted = formatted.when(
            spark_type == name, text.try_cast(name).cast("string")
        )
    return formatted.otherwise(text.try_cast("decimal(38,0)").cast("string"))


def compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the ``INFERRED_TYPES`` that can represent ``text``, or null for null input.

    Aggregating the masks with ``bit_and`` gives the types compatible with the entire column.
    """

    def build_mask(*type_names: str) -> int:
        return sum(1 << INFERRED_TYPES.index(name) for name in (*type_names, "string"))

    masks = {
        spark_type: build_mask(*compatible)
        for spark_type, compatible in _COMPATIBLE_TYPES.items()
    }
    return _match_first_valid_type(text, masks, build_mask())


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type in a :func:`compatible_types_mask` result, or string if the mask is null."""
    lowest_bit = bit_count(type_mask.bitwiseXOR(type_mask - 1))
    return coalesce(element_at(string_array(INFERRED_TYPES), lowest_bit), lit("string"))


def value_shape(text: Column) -> Column:
    """Classify a non-null ``text`` as one of ``VALUE_SHAPES``."""
    return when(text == "", "empty").otherwise(
        _match_first_valid_type(text, _SHAPE_BY_TYPE, "text")
    )


def build_schema(names: Sequence[str], spark_types: Sequence[str]) -> StructType:
    """Build a schema of nullable columns. Column names may contain any characters."""
    placeholder_ddl = ", ".join(
        f"c{index} {name}" for index, name in enumerate(spark_types)
    )
    typed_fields = StructType.fromDDL(placeholder_ddl) if placeholder_ddl else []
    return StructType(
        [StructField(name, f.dataType) for name, f in zip(names, typed_fields)]
    )


def string_array(texts: Sequence[str]) -> Column:
    """Build a string array literal. Calling ``lit`` on a list would make several JVM calls per element."""
    return from_json(lit(json.dumps(list(texts))), "array<string>")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, using null for missing columns and incompatible values."""
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.select(
        *(
            _convert(source_fields.get(target.name.lower()), target.dataType).alias(
                target.name
            )
            for target in schema
        )
    )


def select_matching_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, using null for columns that are missing or have a different type."""
    target_fields = {(target.name, target.dataType) for target in schema}
    matching_cols = [
        column_named(field.name)
        for field in df.schema
        if (field.name, field.dataType) in target_fields
    ]
    return conform_to_schema(df.select(*matching_cols), schema)


def _convert(source_field: StructField | None, target_type: DataType) -> Column:
    if source_field is None:
        return lit(None).cast(target_type)
    value = column_named(source_field.name)
    source_type = source_field.dataType
    if source_type == target_type:
        return value
    for type_family in (NumericType, (DateType, TimestampNTZType)):
        if isinstance(source_type, type_family) and isinstance(
            target_type, type_family
        ):
            converted = value.try_cast(target_type)
            return when(converted.try_cast(source_type) == value, converted)
    return parse_value(value.cast("string"), target_type.simpleString())


def _match_first_valid_type(
    text: Column, result_by_type: Mapping[str, object], default: object
) -> Column:
    def match_first(spark_types: Iterable[str]) -> Column:
        cases = (
            when(text.rlike(get_validation_pattern(name)), result_by_type[name])
            for name in spark_types
        )
        return coalesce(*cases, lit(default))

    # Run cheap checks first so that most values are tested against only one pattern.
    return (
        when(~text.rlike(TYPED_CANDIDATE_PATTERN), default)
        .when(text.contains("."), match_first(["double"]))
        .when(text.contains(":"), match_first(["timestamp_ntz"]))
        .when(
            text.isNotNull(),
            match_first(name for name in result_by_type if name != "timestamp_ntz"),
        )
    )
