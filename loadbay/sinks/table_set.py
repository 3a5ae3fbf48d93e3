"""Write many tables with different schemas in a single Spark job.

Spark's writers accept one schema per job, and one job per run or request would not scale.
Instead, Spark cleans, validates and groups the rows into parts of bounded size, and each task
serializes its parts as standard Parquet or CSV files::

    <root>/data/<write>/<table>/part-<part>.<format>
    <root>/catalog/

Every write targets a new directory and commits by appending its tables to the catalog, where the
latest entry per name wins. Tables therefore become visible atomically, and failed or retried
writes are safe. Superseded directories are retained; :meth:`TableSet.expired_locations` lists them.
"""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay import storage
from loadbay.functions.object_keys import sanitize_path
from loadbay.functions.plain_csv import format_record
from loadbay.functions.values import column_named, string_array, build_schema
from loadbay.plans.evaluation import evaluate_once, estimate_task_count
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import checkpoint, materialize, stage
from loadbay.sinks.arrow_columns import from_cells, from_lines
from loadbay.sinks.clustering import z_order_row_groups, with_z_order_position
from loadbay.sinks.drafts import Drafts, drafts_for
from loadbay.sinks.versions import new_version_id

PART_ROWS = 100_000

# Parts hold about PART_ROWS rows of up to this size, a quarter as many rows of 4 times this size, and so on.
PART_ROW_BYTES = 1024

# Consecutive lines of a source are assigned to the same part in ranges of this length.
_STRETCH_LINES = 1000

_CLUSTERED_GROUP_ROWS = 5000
_CLUSTERED_PAGE_ROWS = 500

_CATALOG_SCHEMA = (
    "table string, format string, names array<string>, spark_types array<string>, origin string, "
    "row_count bigint, folder string, written string"
)


@dataclass(frozen=True)
class TableSet:
    """A collection of tables that share a root directory and a catalog.

    Table metadata consists of ``table`` (the name), ``format``, ``names``, ``spark_types`` and
    ``origin``, a lineage note. A table with null ``names`` has no columns or rows. A row is an array
    of canonical strings or, for Parquet, a cleaned and validated export body line, which is cheaper
    to shuffle and is converted to typed values only once.

    Parquet tables are clustered by whichever ``lookup_columns`` they contain and written with a page
    index, so a filter on any one of those columns can skip files, row groups and pages.
    """

    spark: SparkSession
    root: str
    lookup_columns: Sequence[str] = ()

    def write_table(self, name: str, rows: DataFrame, origin: str = "") -> DataFrame:
        """Write one Parquet table from typed rows. Only data types that exports can declare are supported."""
        cells = array(
            *(column_named(column).cast("string") for column in rows.columns)
        ).alias("row")
        staged_lines = stage(
            rows.select(cells, monotonically_increasing_id().alias("line_no")),
            materialize,
        )
        size_cols = {
            "table": lit(name),
            "table_lines": lit(staged_lines.count).cast("bigint"),
        }
        names, spark_types = map(string_array, zip(*rows.dtypes))
        metadata_cols = {
            "format": lit("parquet"),
            "names": names,
            "spark_types": spark_types,
            "origin": lit(origin),
        }
        table_df = self.spark.range(1).withColumns(size_cols | metadata_cols)
        return self.write_rows(
            table_df, staged_lines.rows.withColumns(size_cols | {"source": lit(origin)})
        )

    def write_rows(self, tables: DataFrame, rows: DataFrame) -> DataFrame:
        """Write ``tables`` from ``rows``, which has the columns table, source, line_no and row.

        Both also have ``table_lines``, an upper bound on the table's row count. It determines the number
        of parts, so a small table becomes one file and a large one is spread across many tasks. Wide rows
        go to additional parts with fewer rows each, so no part is much larger than 100 MB.
        """
        part_count = ceil(col("table_lines") / PART_ROWS)
        size_ratio = octet_length(concat_ws(",", "row")) / PART_ROW_BYTES
        scale = (
            when(size_ratio > 1, F.pow(4, ceil(log(4.0, size_ratio))))
            .otherwise(1)
            .cast("bigint")
        )
        range_hash = xxhash64(
            "source", floor(col("line_no") * col("scale") / _STRETCH_LINES)
        )
        scaled_part_count = ceil(col("table_lines") * col("scale") / PART_ROWS)
        part_index = pmod(
            coalesce(floor(col("place") * scaled_part_count), range_hash),
            scaled_part_count,
        )
        parts_df = (
            self._placed(tables, evaluate_once(rows, "row", col("row")))
            .withColumn("scale", scale)
            .withColumns(
                {
                    "share": pmod(part_index, part_count),
                    "part": concat_ws("-", "scale", part_index),
                }
            )
            # A single shuffle serves both the aggregation and the join with the table metadata.
            .repartition(estimate_task_count(self.spark), "table", "share")
            .groupBy("table", "share", "part")
            .agg(collect_list("row").alias("rows"))
        )
        salted_tables_df = tables.withColumn(
            "share", explode(sequence(lit(0), part_count - 1))
        )
        return self.write_parts(
            tables,
            parts_df.join(salted_tables_df.hint("shuffle_hash"), ["table", "share"]),
        )

    def write_parts(self, tables: DataFrame, parts: DataFrame) -> DataFrame:
        """Write ``tables`` from ``parts``, which has the table metadata plus ``part`` and ``rows``.

        Returns the new catalog entries. A table without parts is recorded as empty.
        """
        version_id = new_version_id()
        folder = concat(lit(f"data/{version_id}/"), sanitize_path(col("table")))
        is_csv = col("format") == "csv"
        records = (
            col("rows") if ("rows", "array<string>") not in parts.dtypes else array()
        )
        csv_lines = transform(array_prepend(records, col("names")), format_record)
        files_df = parts.select(
            "table",
            concat(folder, lit("/part-"), "part", lit("."), "format").alias("path"),
            "names",
            "spark_types",
            array_size("rows").cast("bigint").alias("row_count"),
            when(~is_csv, col("rows")).alias("rows"),
            when(is_csv, concat(array_join(csv_lines, "\n"), lit("\n"))).alias("text"),
        )
        catalog_cols = (
            *("table", "format", "names", "spark_types", "origin"),
            coalesce("row_count", lit(0)).alias("row_count"),
            when(col("row_count").isNotNull(), folder).alias("folder"),
            lit(version_id).alias("written"),
        )
        with drafts_for(self.spark, self.root, inside=True) as staging_area:
            write_batches = partial(_store, staging_area, tuple(self.lookup_columns))
            written_df = files_df.mapInArrow(
                write_batches, "table string, row_count long"
            )
            row_counts_df = written_df.groupBy("table").agg(
                F.sum("row_count").alias("row_count")
            )
            entries_df = checkpoint(
                tables.join(row_counts_df, "table", "left").select(*catalog_cols)
            )
        entries_df.write.parquet(f"{self.root}/catalog", "append")
        return entries_df

    def retire(self, tables: DataFrame) -> None:
        """Soft-delete each ``table`` from the catalog. Its directory is retained, as for any superseded table."""
        tombstones = stage(
            tables.select("table", lit(new_version_id()).alias("written"))
        )
        if tombstones.count:
            aligned_df = (
                self._entries()
                .limit(0)
                .unionByName(tombstones.rows, allowMissingColumns=True)
            )
            aligned_df.write.parquet(f"{self.root}/catalog", "append")

    def expired_locations(self, retention: timedelta) -> DataFrame:
        """Return ``table`` and ``location`` for each directory superseded or retired at least ``retention`` ago."""
        cutoff = f"{time.time_ns() - int(retention.total_seconds() * 1e9):020d}"
        old_entries_df = self._entries().where(col("written") < cutoff)
        latest_at_cutoff_df = old_entries_df.groupBy("table").agg(
            F.max("written").alias("then_current")
        )
        superseded_df = lookup_join(
            old_entries_df, latest_at_cutoff_df, ["table"], spread_by=["written"]
        ).where("written < then_current")
        location = concat(
            lit(f"{storage.qualify(self.spark, self.root)}/"), "folder"
        ).alias("location")
        return superseded_df.select("table", location).dropna()

    def catalog(self) -> DataFrame:
        """Return the current catalog entry for each table; ``folder`` is relative to the root."""
        entries_df = self._entries()
        latest_entry = max_by(struct(*entries_df.columns[1:]), "written").alias("entry")
        return (
            entries_df.groupBy("table")
            .agg(latest_entry)
            .select("table", "entry.*")
            .dropna(subset="format")
        )

    def read(self, table: str) -> DataFrame:
        entry = self.catalog().where(col("table") == table).first()
        if entry is None:
            raise KeyError(f"{self.root} has no table {table!r}")
        schema = build_schema(entry.names or [], entry.spark_types or [])
        if entry.folder is None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("header", True)
        return reader.load(
            storage.literal_path(f"{self.root}/{entry.folder}"), entry.format
        )

    def read_text_columns(self, tables: DataFrame, names: Sequence[str]) -> DataFrame:
        """Read string columns from many Parquet ``tables``, given as catalog entries, in a single scan.

        Each row has ``table``, ``origin`` and the columns in ``names``. A column is null if it is
        missing from the row's table or is not a string there.
        """
        root_folder = storage.Folder.of(self.spark, self.root)

        def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in (row for batch in batches for row in batch.to_pylist()):
                for page in filter(None, root_folder.pages(table["folder"])):
                    paths = (f"{table['folder']}/{part.base_name}" for part in page)
                    yield pa.RecordBatch.from_pylist(
                        [{**table, "path": path} for path in paths]
                    )

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (row for batch in batches for row in batch.to_pylist()):
                with root_folder.open(part["path"]) as source:
                    parquet_file = pq.ParquetFile(source)
                    string_cols = [
                        f.name
                        for f in parquet_file.schema_arrow
                        if f.name in names and f.type == pa.string()
                    ]
                    arrow_table, row_count = (
                        parquet_file.read(string_cols, use_threads=False),
                        parquet_file.metadata.num_rows,
                    )
                columns = {
                    name: pa.repeat(part[name], row_count)
                    for name in ("table", "origin")
                }
                columns |= {
                    name: (
                        arrow_table[name]
                        if name in string_cols
                        else pa.nulls(row_count, pa.string())
                    )
                    for name in names
                }
                yield from pa.table(columns).to_batches()

        num_partitions = estimate_task_count(self.spark)
        non_empty_df = (
            tables.where("row_count > 0")
            .select("table", "origin", "folder")
            .repartition(num_partitions)
        )
        parts_df = non_empty_df.mapInArrow(
            list_parts, "table string, origin string, folder string, path string"
        )
        schema = build_schema(
            ["table", "origin", *names], ["string"] * (len(names) + 2)
        )
        return (
            parts_df.where("path RLIKE '/part-[^/]*$'")
            .repartition(num_partitions, "path")
            .mapInArrow(read_parts, schema)
        )

    def _placed(self, tables: DataFrame, rows: DataFrame) -> DataFrame:
        """Add each row's Z-order position as ``place``; null unless its table has lookup columns and multiple parts."""
        unclustered_df = rows.withColumn("place", lit(None).cast("double"))
        if not self.lookup_columns:
            return unclustered_df
        key_indices = transform(
            string_array(self.lookup_columns),
            lambda name: array_position("names", name) - 1,
        )
        is_large = col("table_lines") > PART_ROWS
        large_tables = stage(
            tables.where(is_large).select(
                "table", key_indices.cast("array<int>").alias("positions")
            )
        )
        if not large_tables.count:
            return unclustered_df
        joined_df = lookup_join(
            rows.where(is_large),
            large_tables,
            ["table"],
            spread_by=["source", "line_no"],
        )
        cells = split("row", ",") if ("row", "string") in rows.dtypes else col("row")
        cluster_keys = transform(
            "positions", lambda index: coalesce(get("cells", index), lit(""))
        )
        keyed_df = evaluate_once(joined_df, "cells", cells).select(
            *rows.columns,
            cluster_keys.alias("keys"),
            xxhash64("source", "line_no").alias("lot"),
        )
        return unclustered_df.where(~is_large).union(
            with_z_order_position(keyed_df, len(self.lookup_columns)).select(
                *unclustered_df.columns
            )
        )

    def _entries(self) -> DataFrame:
        """Return the full catalog history. An entry with a null format is a tombstone for its table."""
        path = f"{self.root}/catalog"
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], _CATALOG_SCHEMA).limit(0)
        return self.spark.read.schema(_CATALOG_SCHEMA).parquet(
            storage.literal_path(path)
        )


def _store(
    drafts: Drafts, lookup_columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each part and move it to its final path immediately; readers only find it through the catalog."""
    for batch in batches:
        for index, part in enumerate(
            batch.select(["path", "names", "spark_types"]).to_pylist()
        ):
            text = batch["text"][index]
            if text.is_valid:
                content = text.as_buffer()
            else:
                content = _serialize_parquet(
                    batch["rows"][index].values,
                    part["names"],
                    part["spark_types"],
                    lookup_columns,
                )
            drafts.place(*drafts.write([content]), part["path"])
        yield batch.select(["table", "row_count"])


def _serialize_parquet(
    rows: pa.Array,
    names: list[str],
    spark_types: list[str],
    lookup_columns: Sequence[str],
) -> pa.Buffer:
    columns = (from_cells if pa.types.is_list(rows.type) else from_lines)(
        rows, spark_types
    )
    table = pa.table(columns, names)
    sink = pa.BufferOutputStream()
    row_groups, writer_options = [table], {}
    if cluster_keys := [name for name in lookup_columns if name in names]:
        row_groups = z_order_row_groups(table, cluster_keys, _CLUSTERED_GROUP_ROWS)
        writer_options = {
            "write_page_index": True,
            "max_rows_per_page": _CLUSTERED_PAGE_ROWS,
        }
    if len(cluster_keys) == 1:
        writer_options["sorting_columns"] = [
            pq.SortingColumn(names.index(cluster_keys[0]))
        ]
    with pq.ParquetWriter(
        sink, table.schema, store_schema=False, **writer_options
    ) as writer:
        for row_group in row_groups:
            writer.write_table(row_group)
    return sink.getvalue()
