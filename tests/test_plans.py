import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from loadbay.plans.joins import count_keys, lookup_join
from loadbay.plans.ordering import find_consecutive_runs, number_rows, with_adjacent_row
from loadbay.plans.staging import new_staging_path, get_checkpoint_dir, stage
from tests.build import frame
from tests.compare import assert_same_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and some keys are null."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id") % 1000)
    return spark.range(0, 40_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(900).selectExpr("id AS key", "repeat('x', 100) AS payload")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("spread_by", [["id"], []])
def test_hot_key_is_split_across_partitions(
    no_broadcasts, skewed, lookup, how, spread_by
):
    joined = lookup_join(skewed, lookup, ["key"], how, spread_by)
    assert_same_rows(joined, skewed.join(lookup, "key", how))
    hot_rows_per_task = joined.where("key = 0").groupBy(spark_partition_id()).count()
    assert hot_rows_per_task.agg(F.max("count")).first()[0] < 12_000


def test_hot_key_is_split_using_precomputed_key_counts(no_broadcasts, skewed, lookup):
    joined = lookup_join(
        skewed,
        lookup,
        ["key"],
        "left",
        key_counts=count_keys(skewed.where("id < 9000"), ["key"]),
    )
    assert_same_rows(joined, skewed.join(lookup, "key", "left"))
    hot_rows_per_task = joined.where("key = 0").groupBy(spark_partition_id()).count()
    assert hot_rows_per_task.agg(F.max("count")).first()[0] < 12_000


def test_int_and_bigint_join_keys_match(no_broadcasts, skewed, lookup):
    int_lookup = lookup.withColumn("key", col("key").cast("int"))
    assert (
        lookup_join(skewed, int_lookup, ["key"], spread_by=["id"]).count()
        == skewed.join(lookup, "key").count()
    )


def test_measured_size_determines_whether_to_broadcast(settings, skewed, lookup):
    staged = stage(lookup)
    assert staged.size_bytes > 900 * 100 > staged.select("key").size_bytes
    with settings({"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(skewed, staged, ["key"])
        )
        assert "hashpartitioning" not in get_executed_plan(
            lookup_join(skewed, staged.select("key"), ["key"])
        )


def test_rows_are_numbered_across_partitions(spark, no_broadcasts):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "a", "z"]), rng.random()) for _ in range(500)]
    numbered = number_rows(
        frame(spark, rows, "name string, value double"), ["name", "value"], "n"
    )
    lagged_rows = (
        with_adjacent_row(numbered, "n", -1, ["name"], before="value")
        .orderBy("n")
        .collect()
    )
    rows.sort()
    expected_lag = [
        None,
        *(
            prev[1] if prev[0] == curr[0] else None
            for prev, curr in zip(rows, rows[1:])
        ),
    ]
    assert [(row.name, row.value) for row in lagged_rows] == rows
    assert [row.n for row in lagged_rows] == list(range(1, 501))
    assert [row.before for row in lagged_rows] == expected_lag


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "n").count() == 0


def test_consecutive_runs_are_merged_across_blocks(spark):
    rng = random.Random(2)
    densities = {"a": 0.9, "b": 0.4, None: 1}
    groups = {
        name: [n for n in range(200) if rng.random() < density]
        for name, density in densities.items()
    }
    df = frame(
        spark,
        [(name, n, -n) for name, ns in groups.items() for n in ns],
        "name string, n bigint, tag bigint",
    )
    expected = Counter()
    for name, positions in groups.items():
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0]):
            run = [n for _, n in run]
            expected[name, run[0], run[-1], -run[0]] += 1
    runs_df = find_consecutive_runs(df, ["name"], "n", of_first=["tag"], block=7)
    assert Counter(map(tuple, runs_df.collect())) == expected


@pytest.mark.parametrize(("largest_group", "shuffles"), [(7, 1), (8, 2), (None, 2)])
def test_groups_within_block_size_are_shuffled_once(spark, largest_group, shuffles):
    positions = [5, 6, 7, 8, 13, 14, 20]
    df = frame(
        spark,
        [(name, n) for name in ("a", None) for n in positions],
        "name string, n bigint",
    )
    runs_df = find_consecutive_runs(
        df, ["name"], "n", block=7, largest_group=largest_group
    )
    assert get_executed_plan(runs_df).count("Exchange hashpartitioning") == shuffles
    expected = [
        (name, *run) for name in ("a", None) for run in [(5, 8), (13, 14), (20, 20)]
    ]
    assert Counter(map(tuple, runs_df.collect())) == Counter(expected)


def test_staging_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_staging_path(spark, "x").startswith(get_checkpoint_dir(spark))
    assert new_staging_path(spark, "x") != new_staging_path(spark, "x")
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert get_checkpoint_dir(spark).endswith(configured_dir.rstrip("/"))
