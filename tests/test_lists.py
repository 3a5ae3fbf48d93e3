"""Tests that compare the list helpers with Python's built-in lists, dicts and JSON parsing."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    parse_json,
    struct,
    to_json,
    transform,
)

from loadbay.functions import lists
from loadbay.queries import quotes
from tests.build import frame, read_rows
from tests.compare import as_dicts, assert_same_rows

items = st.lists(st.sampled_from(["a", "b", "", "é", None]), max_size=6)
positions = st.integers(-8, 8)
cases = st.lists(
    st.tuples(items, positions, st.none() | positions, st.none() | positions),
    min_size=30,
    max_size=60,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(cases)
def test_helpers_match_python_list_semantics(spark, rows):
    xs, i = col("xs"), col("i")
    enumerated = transform(xs, lambda x, n: struct(x.alias("x"), n.alias("n")))
    result_df = frame(spark, rows, "xs array<string>, i int, lo int, hi int").select(
        lists.item_at(xs, i),
        lists.list_slice(xs, col("lo"), col("hi")),
        lists.delete_at(xs, i),
        lists.index_of(xs, lit("b")),
        lists.to_set(xs),
        lists.dict_items(enumerated, lambda e: e.x, lambda e: e.n),
    )
    for (xs, i, lo, hi), row in zip(rows, result_df.collect(), strict=True):
        in_bounds = -len(xs) <= i < len(xs)
        after_delete = list(xs)
        if in_bounds:
            del after_delete[i]
        assert row[:5] == (
            xs[i] if in_bounds else None,
            xs[lo:hi],
            after_delete,
            xs.index("b") if "b" in xs else None,
            sorted(set(xs), key=lambda x: (x is None, x or "")),
        )
        assert list(map(tuple, row[5])) == list(
            {x: n for n, x in enumerate(xs) if x is not None}.items()
        )


def test_helpers_support_variant_arrays(spark):
    values = ["liz", 1.73, "emma", 1.68, "mom", 1.71, "dad", 1.89]
    variant_array = parse_json(lit(json.dumps(values))).cast("array<variant>")
    results = (
        lists.item_at(variant_array, lit(3)),
        lists.item_at(variant_array, lit(-1)),
        lists.list_slice(variant_array, lit(3), lit(5)),
        lists.list_slice(variant_array, stop=lit(4)),
        lists.delete_at(variant_array, lit(2)),
        concat(variant_array, lists.list_slice(variant_array, lit(6))),
    )
    actual = (
        spark.range(1).select(*(to_json(array(result)) for result in results)).first()
    )
    expected = [
        values[3],
        values[-1],
        values[3:5],
        values[:4],
        values[:2] + values[3:],
        values + values[6:],
    ]
    assert [json.loads(text)[0] for text in actual] == expected


def test_map_from_array_maps_tags_to_lengths(spark, data_dir):
    expected = [
        {
            "list_id": row["list_id"],
            "tag_lengths": (
                None
                if row["tags"] is None
                else {t.upper(): len(t) for t in row["tags"] if t is not None}
            ),
        }
        for row in read_rows(data_dir, "quote_lists")
    ]
    assert_same_rows(quotes.map_from_array(spark, data_dir), expected)


def test_scalar_expressions(spark, data_dir):
    def apply_null_safe(func, *args):
        return None if None in args else func(*args)

    expected = [
        {
            "list_id": row["list_id"],
            "amount": apply_null_safe(float.__mul__, row["unit_price"], row["units"]),
            "units_squared": apply_null_safe(pow, row["units"], 2),
            "title_upper": apply_null_safe(str.upper, row["title"]),
            "title_length": apply_null_safe(len, row["title"]),
        }
        for row in read_rows(data_dir, "quote_lists")
    ]
    assert_same_rows(quotes.scalar_exprs(spark, data_dir), expected)


def test_reports_element_types_of_mixed_lists(spark, data_dir):
    def reject_constant(constant):
        raise ValueError(constant)

    expected = []
    for row in read_rows(data_dir, "quote_lists"):
        try:
            parsed = json.loads(row["mixed"], parse_constant=reject_constant)
        except (ValueError, TypeError):
            continue
        for index, value in enumerate(parsed if isinstance(parsed, list) else []):
            type_name = "none" if value is None else type(value).__name__
            expected.append(
                {
                    "list_id": row["list_id"],
                    "element_no": index,
                    "element_type": type_name,
                    "text_value": value if type_name == "str" else None,
                    "number_value": (
                        float(value) if type_name in ("int", "float") else None
                    ),
                    "bool_value": value if type_name == "bool" else None,
                }
            )
    assert_same_rows(as_dicts(quotes.mixed_list_types(spark, data_dir)), expected)
