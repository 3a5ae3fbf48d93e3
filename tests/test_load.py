from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from loadbay import storage
from loadbay.jobs import merge
from loadbay.operators import lookups, rows
from loadbay.operators.headers import header_to_schema, stage_headers
from loadbay.sinks.tables import CatalogTable, ParquetTable
from loadbay.sources.tables import LOOKUP_COLUMNS
from tests.build import make_export_lines, exports, frame

WIDE_EXPORT = make_export_lines(
    "Model,AttrGroup,PartNumber,Qty,Label",
    "String,String,String,Integer,String",
    "M1,power,P1,2,left\\right",
    "None,power,P2,None,None",
    "M2,case,P3,1,",
    "M2,case,P4,3,No\\ne",
    'M2,case,P5,4,"none"',
)
NARROW_EXPORT = make_export_lines(
    "Model,AttrGroup,PartNumber", "String,String,String", "M3,fan,P6", "M3,fan,P6"
)
INVALID_EXPORT = make_export_lines(
    "Model,AttrGroup,PartNumber,Qty",
    "String,String,String,Int",
    "M4,fan,P7,",
    'M4,"a,b",P8,1',
)
EXPECTED_ROWS = [
    ("M1", "power", "P1", 2, "leftright"),
    (None, "power", "P2", None, None),
    ("M2", "case", "P3", 1, ""),
    ("M2", "case", "P4", 3, None),
    ("M2", "case", "P5", 4, '"none"'),
    ("M3", "fan", "P6", None, ""),
    ("M3", "fan", "P6", None, ""),
]


def collect_sorted_rows(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "rejected"))


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), LOOKUP_COLUMNS)


@pytest.fixture
def catalog(spark, tmp_path):
    return CatalogTable(spark, tmp_path.name, LOOKUP_COLUMNS)


@pytest.fixture(params=["parquet", "catalog", "derby"])
def target(request):
    return request.getfixturevalue(request.param)


def test_table_stays_readable_when_interrupted_between_renames(
    spark, parquet, monkeypatch
):
    def interrupt_second_rename(
        session, source, destination, original_rename=storage.rename
    ):
        if ".incoming-" in source:
            raise KeyboardInterrupt
        original_rename(session, source, destination)

    parquet.replace(spark.range(1))
    parquet.replace(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "rename", interrupt_second_rename)
        parquet.replace(spark.range(3))
    assert parquet.read().count() == 2
    assert parquet.replace(spark.range(4)) == parquet.read().count() == 4


def test_search_uses_data_skipping_on_every_lookup_column(
    spark, parquet, no_broadcasts
):
    parts_df = spark.range(700_000).selectExpr(
        "concat('m', id % 500) AS model",
        "concat('g', id % 7) AS attrgroup",
        "concat('p', id) AS partnumber",
    )
    parquet.replace(parts_df)
    for column, value, expected_count in (
        ("model", "m7", 1400),
        ("attrgroup", "g3", 100_000),
        ("partnumber", "p77777", 1),
    ):
        result_df = lookups.search(parquet.read(), **{column: value})
        assert result_df.toArrow().num_rows == expected_count
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < 700_000 / 3


def test_merge_is_idempotent_and_failed_write_leaves_table_unchanged(
    spark, parquet, quarantine
):
    schema = "model string, attrgroup string, partnumber string, qty int, label string"
    parquet.replace(
        frame(
            spark,
            [("M3", "fan", "P6", 9, "kept")] * 2 + [("M1", "power", "P1", 9, "old")],
            schema,
        )
    )
    source = exports(spark, {"a.csv": WIDE_EXPORT[:7], "b.csv": NARROW_EXPORT})
    expected = [
        ("M1", "power", "P1", 2, "leftright"),
        *[("M3", "fan", "P6", 9, "kept")] * 2,
    ]
    for _ in range(2):
        merge.merge_exports(source, parquet, LOOKUP_COLUMNS, quarantine)
        assert collect_sorted_rows(parquet) == expected
    assert [row.reason for row in quarantine.read().collect()] == ["no_key"]
    with pytest.raises(Exception, match="made to fail"):
        parquet.replace(
            parquet.read().withColumn(
                "label", raise_error("made to fail").cast("string")
            )
        )
    assert collect_sorted_rows(parquet) == expected
