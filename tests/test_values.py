"""Check the value validation patterns against the standard library's parsers."""

import re
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loadbay.functions.forms import TYPED_CANDIDATE_PATTERN, get_validation_pattern
from loadbay.functions.values import DECLARED_TYPES, conform_to_schema, parse_value
from loadbay.sinks.arrow_columns import from_lines
from tests import awkward, brute_force
from tests.build import frame

TYPES = {
    kind: DECLARED_TYPES[kind]
    for kind in brute_force.KIND_BY_TYPE.values()
    if kind != "string"
}


def parse_or_none(text: str, kind: str):
    try:
        return brute_force.parse(text, kind)
    except ValueError:
        return None


def matches(pattern: str, text: str) -> bool:
    return bool(re.search(pattern.replace(r"\z", r"\Z"), text, re.ASCII))


def assert_matches_reference(text: str, kind: str) -> None:
    is_valid = parse_or_none(text, kind) is not None
    assert matches(get_validation_pattern(TYPES[kind]), text) == is_valid
    assert matches(TYPED_CANDIDATE_PATTERN, text) or not is_valid


def test_date_pattern_matches_exactly_the_valid_calendar_dates():
    for year, month, day in product(
        (0, 1, 4, 400, 1900, 2000, 2023, 2024, 2100, 9996), range(14), range(33)
    ):
        assert_matches_reference(f"{year:04}-{month:02}-{day:02}", "date")
    for year in range(10_000):
        assert_matches_reference(f"{year:04}-02-29", "date")


@given(
    st.sampled_from([0, 2**31, 2**63, 10**20]),
    st.integers(-3, 3) | st.integers(-(10**19), 10**19),
    st.sampled_from(["{}", "-{}", "+000{}", " {} ", "{}.5", "{}."]),
    st.sampled_from(["int", "bigint", "decimal", "double"]),
)
def test_numeric_patterns_match_reference_near_type_limits(
    limit, offset, template, kind
):
    assert_matches_reference(template.format(abs(limit + offset)), kind)


@pytest.mark.parametrize(
    "number", [10**308, int(sys.float_info.max), 18 * 10**307, 10**309]
)
def test_double_pattern_accepts_only_finite_values(number):
    assert_matches_reference(str(number), "double")


def test_spark_parsing_matches_standard_library(spark):
    texts = [
        text
        for cases in (awkward.VALID_VALUES, awkward.INVALID_VALUES)
        for samples in cases.values()
        for text in samples
    ]
    texts += [
        "9223372036854775807",
        "-9223372036854775808",
        "9" * 20,
        "1" + "0" * 20,
        "0" * 50 + "1",
        "1\n",
    ]
    parsed_columns = (
        parse_value(col("text"), spark_type) for spark_type in TYPES.values()
    )
    actual = (
        frame(spark, [(text,) for text in texts], "text string")
        .select(*parsed_columns)
        .toArrow()
    )
    for kind, column in zip(TYPES, actual.columns):
        assert column.to_pylist() == [parse_or_none(text, kind) for text in texts]


def test_arrow_parsing_matches_spark_for_valid_fields(spark):
    texts = [
        text
        for samples in awkward.VALID_VALUES.values()
        for text in samples
        if "," not in text
    ]
    numbers = [
        "0",
        "0" * 90 + "1",
        "2147483648",
        "9" * 20,
        "9" * 300,
        "0." + "0" * 400 + "1",
        "0.1" + "2" * 90,
    ]
    numbers += ["0." + "0" * 18 + suffix for suffix in ("49", "5")] + [
        "9" * 19 + "." + "9" * 19
    ]
    texts += [f" {sign}{number}  " for sign in ("", "+", "-") for number in numbers]
    texts += ["tRuE ", " 0001-01-01", "9999-12-31 23:59:59", "1582-10-10 00:00:00"]
    df = frame(spark, [(text,) for text in texts], "text string")
    for spark_type in TYPES.values():
        valid_df = df.where(col("text").rlike(get_validation_pattern(spark_type)))
        raw, expected = (
            valid_df.select("text", parse_value(col("text"), spark_type))
            .toArrow()
            .columns
        )
        assert (
            from_lines(raw.combine_chunks(), [spark_type])[0].to_pylist()
            == expected.to_pylist()
        )
    padded = from_lines(
        pa.array(["", "None,None,None", " None,1"]), ["string", "int", "string"]
    )
    assert [column.to_pylist() for column in padded] == [
        ["", None, " None"],
        [None, None, 1],
        ["", None, ""],
    ]


def test_conform_to_schema_casts_only_compatible_values(spark):
    source_df = frame(
        spark, [(1.0, "2", 1), (1.5, "1e3", 2)], "a double, B string, d int"
    )
    target_schema = frame(spark, [], "a int, b int, c date, d string").schema
    assert conform_to_schema(source_df, target_schema).collect() == [
        (1, 2, None, "1"),
        (None, None, None, "2"),
    ]
