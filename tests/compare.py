"""Helpers for comparing results as multisets of rows and running DuckDB SQL over a data directory."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{parquet_glob}'")
        return connection.sql(sql).to_arrow_table()


def frozen(value):
    """Convert a value to a hashable form in which NaNs compare equal."""
    match value:
        case dict():
            return tuple(
                sorted(((key, frozen(item)) for key, item in value.items()), key=repr)
            )
        case list() | tuple():
            return tuple(map(frozen, value))
        case float() if math.isnan(value):
            return "NaN"
    return value


def as_dicts(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        result.to_pylist(maps_as_pydicts="strict")
        if isinstance(result, pa.Table)
        else result
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
):
    actual_counts, expected_counts = (
        Counter(map(frozen, as_dicts(result))) for result in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )
