"""Tests that check sketches against exact counts and models against held-out labels or injected anomalies."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import avg, col, expr

from loadbay.learning.anomalies import score_exports
from loadbay.learning.attribute_groups import suggest_groups
from loadbay.operators import sketches
from loadbay.queries import estimates
from loadbay.sources.tables import LOOKUP_COLUMNS
from tests.brute_force import read_export_files
from tests.build import make_export_lines, exports, frame, read_files, read_rows
from tests.compare import assert_same_rows


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def all_fields(data_dir):
    """Yield the file metadata, column index, column name and text of every non-null field."""
    for metadata, file in read_export_files(data_dir):
        for fields in file.well_formed():
            yield from (
                (metadata, n, file.names[n], text)
                for n, text in enumerate(fields)
                if text is not None
            )


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    values = defaultdict(list)
    for file, _, name, text in all_fields(data_dir):
        if name in LOOKUP_COLUMNS:
            values[name, None].append(text)
            values[name, file["modified_at"].date()].append(text)
    actual = estimates.approx_key_cardinality(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(values.keys())
    for name, day, count, estimate in actual:
        assert count == len(values[name, day])
        assert estimate == pytest.approx(len(set(values[name, day])), rel=0.05, abs=2)


def test_approx_hot_keys_are_within_error_bounds(spark, data_dir):
    counts = Counter(
        (name, text)
        for _, _, name, text in all_fields(data_dir)
        if name in LOOKUP_COLUMNS
    )
    totals = Counter(name for name, _ in counts.elements())
    actual = {
        row[:2]: row for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.total_count == totals[key[0]]
        assert counts[key] >= 0.005 * row.total_count
        assert abs(row.count_estimate - counts[key]) <= math.ceil(
            0.0025 * row.total_count
        )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value = expr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END"
    )
    (hot_key,) = sketches.find_frequent_values(
        spark.range(300_000).select(value.alias("part")), ["part"]
    ).collect()
    assert (hot_key.key_value, hot_key.count_estimate) == (
        "",
        pytest.approx(3000, abs=750),
    )


def test_length_quantiles(spark, data_dir):
    lengths_by_column = defaultdict(list)
    for _, _, name, text in all_fields(data_dir):
        lengths_by_column[name].append(len(text))
    expected = [
        {
            "column_name": name,
            "value_count": len(lengths),
            "max_length": max(lengths),
            **{
                f"p{p}": sorted(lengths)[-(-p * len(lengths) // 100) - 1]
                for p in (50, 90, 99)
            },
        }
        for name, lengths in lengths_by_column.items()
    ]
    assert_same_rows(estimates.approx_field_length_quantiles(spark, data_dir), expected)


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    stored_parts = {row["partnumber"] for row in read_rows(data_dir, "attr_stage")}
    lookup_rows = [
        row
        for row in read_rows(data_dir, "attr_lookups")
        if row["partnumber"] is not None
    ]
    actual = estimates.approx_part_membership(spark, data_dir).collect()
    assert sorted(row.lookup_id for row in actual) == sorted(
        row["lookup_id"] for row in lookup_rows
    )
    assert all(row.maybe_present for row in actual if row.partnumber in stored_parts)
    assert (
        len({row.partnumber for row in actual if row.maybe_present} - stored_parts) <= 3
    )


def test_full_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    parts_df = spark.range(400_000).selectExpr(
        "concat('P', id) AS part", "id < 200000 AS stored"
    )
    bloom_filter = sketches.BlockedBloomFilter(spark, str(tmp_path / "filter"))
    bloom_filter.build(parts_df.where("stored"), "part")
    positive_rates = dict(
        bloom_filter.screen(parts_df, "part")
        .groupBy("stored")
        .agg(avg(expr("int(maybe_present)")))
        .collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.01
    assert sum(map(len, read_files(tmp_path).values())) < 4 * 200_000


def test_predicts_column_types_from_values(spark, data_dir, larger_sample_dir):
    predictions_df = estimates.learn_column_types(spark, data_dir)
    actual = predictions_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        {(f["file_id"], n) for f, n, _, _ in all_fields(data_dir)}
    )
    assert {row.predicted_kind for row in actual} <= {
        row.declared_kind for row in actual if not row.held_out
    }
    if data_dir == larger_sample_dir:
        is_correct = [
            row.predicted_kind == row.declared_kind for row in actual if row.held_out
        ]
        assert len(is_correct) >= 200 and sum(is_correct) >= 0.9 * len(is_correct)
        assert_same_rows(estimates.learn_column_types(spark, data_dir), predictions_df)


def test_predicts_attribute_groups_from_labels(spark, data_dir, larger_sample_dir):
    rows = [
        row
        for row in read_rows(data_dir, "attr_stage")
        if (row["label"] or "").strip(" ")
    ]
    held_out = [
        row
        for row in rows
        if row["attrgroup"] and (row["partnumber"] or "").endswith(("0", "5"))
    ]
    actual = {
        row.label: row
        for row in estimates.learn_missing_attrgroup(spark, data_dir).collect()
    }
    missing_counts = Counter(r["label"] for r in rows if not r["attrgroup"])
    held_out_counts = Counter(r["label"] for r in held_out)
    assert set(actual) == {row["label"] for row in rows}
    assert all(
        row[1:3] == (missing_counts[label], held_out_counts[label])
        for label, row in actual.items()
    )
    assert all(row.predicted_group for row in actual.values())
    assert len(
        {
            (label.strip(" ").lower(), row.predicted_group)
            for label, row in actual.items()
        }
    ) == len({label.strip(" ").lower() for label in actual})
    if data_dir == larger_sample_dir:
        is_correct = [
            actual[row["label"]].predicted_group == row["attrgroup"] for row in held_out
        ]
        assert len(is_correct) >= 500 and sum(is_correct) >= 0.65 * len(is_correct)


def test_held_out_rows_are_excluded_from_training(spark):
    rows = [("rotor", "fan", True), ("rotor", None, False)]
    df = frame(spark, rows, "label string, attrgroup string, held boolean")
    suggestions_df, accuracy = suggest_groups(df, col("held"))
    assert (tuple(suggestions_df.first()), accuracy) == (("rotor", 1, 1, None), 0)


def test_flags_injected_anomalies_but_not_normal_variation(spark):
    rng = random.Random(5)

    def generate_export(rows=120, nulls=0.05, price=50, groups="abcdefghijkl"):
        body = (
            f"{rng.choice(groups)},{'None' if rng.random() < nulls else rng.randint(1, 9)},"
            f"{price * rng.uniform(0.5, 2):.2f}"
            for _ in range(int(rows * rng.uniform(0.95, 1.05)))
        )
        return make_export_lines("AttrGroup,Qty,Price", "String,Int,Decimal", *body)

    anomalies = {
        "rows": {"rows": 20},
        "null_share": {"nulls": 0.7},
        "level": {"price": 5000},
        "mix": {"groups": "a"},
    }
    files = {
        f"{n}/table{t}.csv": generate_export() for t in range(20) for n in range(4)
    }
    files |= {
        f"4/table{t}.csv": generate_export(**overrides)
        for t, overrides in enumerate(anomalies.values())
    }
    files |= {
        "5/table0.csv": generate_export(),
        "5/table9.csv": generate_export(rows=0),
        "0/broken.csv": ["x"],
    }
    paths = dict(enumerate(files, 1))

    def score_files(export_files):
        source = exports(spark, export_files)
        daily_timestamp = expr(
            "modified_at + make_dt_interval(CAST(substring_index(path, '/', 1) AS int))"
        )
        source = replace(
            source, files=source.files.withColumn("modified_at", daily_timestamp)
        )
        return {paths.get(row.file_id): row for row in score_exports(source).collect()}

    scores = score_files(files)
    flagged = {
        path: row.measure.rstrip("_0123")
        for path, row in scores.items()
        if row.is_abnormal
    }
    assert flagged == {
        "5/table9.csv": "rows",
        **{f"4/table{t}.csv": name for t, name in enumerate(anomalies)},
    }
    assert (scores["0/table0.csv"].score, scores["5/table0.csv"].baseline_exports) == (
        None,
        5,
    )
    assert set(scores) == set(files) - {"0/broken.csv"}
    later_scores = score_files(
        files
        | {
            f"6/table{t}.csv": generate_export(rows=5, nulls=0.9, price=1)
            for t in range(20)
        }
    )
    assert {path: later_scores[path] for path in scores} == scores


def test_scores_every_export_with_valid_header(spark, data_dir):
    valid_file_ids = [
        row["file_id"] for row, file in read_export_files(data_dir) if file.names
    ]
    actual = estimates.learn_export_anomalies(spark, data_dir).collect()
    assert sorted(row.file_id for row in actual) == sorted(valid_file_ids)
    assert all(math.isfinite(row.score) for row in actual if row.baseline_exports)
