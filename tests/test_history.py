"""Tests for the validity periods of part quantities (SCD Type 2 history). All input data is synthetic."""

from collections import Counter

from loadbay.operators.history import compute_quantity_periods
from tests.build import at, make_export_lines, exports


def version(*body):
    return make_export_lines("model,partnumber,qty", "String,String,Int", *body)


def test_handles_null_duplicate_and_missing_rows_with_single_window(
    spark, no_broadcasts
):
    files = {
        "run_1/t.csv": version("M,P,1", "M,P,1", "M,Q,None", "None,P,1", ",,3", ""),
        "run_2/t.csv": version("M,P,9", "M,P,1", "M,P,bad", "M,Q,None"),
        "run_3/t.csv": version(),
        "run_4/t.csv": version("M,P,1"),
        "run_4/u.csv": version("M,P,1"),
    }
    periods_df = compute_quantity_periods(exports(spark, files))
    assert (
        periods_df._jdf.queryExecution().executedPlan().toString().count("Window [")
        == 1
    )
    assert Counter(map(tuple, periods_df.collect())) == Counter(
        [
            ("t", "M", "P", 1, 1, at(1), at(3), 2),
            ("t", "M", "Q", 1, None, at(1), at(3), 2),
            ("t", "", "", 1, 3, at(1), at(2), 1),
            ("t", "M", "P", 4, 1, at(4), None, 1),
            ("u", "M", "P", 5, 1, at(5), None, 1),
        ]
    )


def test_returns_no_periods_without_versions(spark):
    assert (
        compute_quantity_periods(
            exports(spark, {"t.csv": make_export_lines("other", "Int", "1")})
        ).count()
        == 0
    )
