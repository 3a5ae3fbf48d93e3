"""Helpers for building small test inputs: landing tables, export files and archives."""

import io
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.sources.exports import Exports
from loadbay.sources.tables import SCHEMAS


def at(minutes: float = 0) -> datetime:
    return datetime(2024, 3, 1) + timedelta(minutes=minutes)


def arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of a landing table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    pq.write_table(
        arrow_table(rows, SCHEMAS[table_name]), data_dir / f"{table_name}.parquet"
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_export_lines(names: str, types: str, *body: str) -> list[str]:
    """Return the lines of an export file: the five-line header followed by ``body``."""
    return ["begin table header", names, types, "", "end table header", *body]


def exports(spark: SparkSession, files: dict[str, list[str]]) -> Exports:
    """Build ``Exports`` from a mapping of file path to lines.

    File ids start at 1, and ids and timestamps increase in insertion order.
    A ``run_<n>/`` path prefix sets the run id.
    """
    file_rows, line_rows = [], []
    for file_id, (path, lines) in enumerate(files.items(), 1):
        run_id = (
            int(path.split("/")[0].removeprefix("run_"))
            if path.startswith("run_")
            else 0
        )
        file_rows.append((file_id, run_id, path, at(file_id)))
        line_rows += [(file_id, line_no, text) for line_no, text in enumerate(lines, 1)]
    return Exports(
        frame(spark, file_rows, "export_files"), frame(spark, line_rows, "export_lines")
    )


def write_files(root_dir: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root_dir)


def read_files(root_dir: Path) -> dict[str, bytes]:
    file_paths = (path for path in root_dir.rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in file_paths}


def archive(
    *entries: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as zip_file:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in entries:
            zip_file.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()
