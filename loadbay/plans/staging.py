"""Stage intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from loadbay import storage

_SLOT_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loadbay-"))
    return (
        storage.qualify(spark, configured_dir)
        if configured_dir
        else sc.getCheckpointDir()
    )


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/loadbay/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage; the cheaper option for per-file or per-key data."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back; preferred for large data and iterative jobs.

    Unlike a checkpoint, the Parquet copy allows column pruning in later scans, and gives the
    optimizer the actual size instead of an estimate that compounds with every join in a loop.
    """
    path = new_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        storage.literal_path(path)
    )


def materialize_structs(rows: DataFrame, *struct_cols: str) -> tuple[DataFrame, ...]:
    """Materialize ``rows`` once and return, for each struct column, its non-null values flattened.

    Parquet is columnar, so each returned DataFrame reads only its own data.
    """
    materialized_df = materialize(rows.select(*struct_cols))
    return tuple(
        materialized_df.where(isnotnull(name)).select(f"{name}.*")
        for name in struct_cols
    )


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its in-memory size and any metrics observed while writing it."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def size_bytes(self) -> int:
        return self.count * _SLOT_BYTES + sum(self.column_bytes.values())

    def select(self, *names: str, **aliases: str) -> "Staged":
        """Select a subset of the columns; keyword arguments rename them as ``new_name="source_column"``."""
        column_mapping = {**dict(zip(names, names)), **aliases}
        column_bytes = {
            name: self.column_bytes[source_col]
            for name, source_col in column_mapping.items()
        }
        rows = self.rows.select(*column_mapping.values()).toDF(*column_mapping)
        return replace(self, rows=rows, column_bytes=column_bytes)

    def where(self, condition: Column | str) -> "Staged":
        """Filter the rows; the count and sizes are not recomputed and become upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def stage(
    rows: DataFrame,
    persist_fn: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> Staged:
    """Store ``rows`` with ``persist_fn``, measuring their size and computing ``metrics`` in the same job."""
    size_exprs = {
        c.name: _value_size_sql(_quote_identifier(c.name), c.dataType)
        for c in rows.schema
    }
    observation = Observation()
    staged_df = persist_fn(
        rows.observe(
            observation,
            F.expr("count(1) AS __count"),
            F.expr(
                f"array({', '.join(f'sum({expr})' for expr in size_exprs.values())}) AS __bytes"
            ),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = observation.get
    column_bytes = {
        name: total or 0 for name, total in zip(size_exprs, observed["__bytes"])
    }
    return Staged(
        staged_df,
        observed["__count"],
        column_bytes,
        {name: observed[name] for name in metrics},
    )


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    match data_type:
        case StringType() | BinaryType():
            variable_size = f"octet_length({expr})"
        case ArrayType(elementType=StringType()):
            variable_size = (
                f"octet_length(concat_ws('', {expr})) + 16L * array_size({expr})"
            )
        case ArrayType(elementType=IntegralType()):
            variable_size = f"8L * array_size({expr})"
        case ArrayType() | MapType():
            variable_size = f"4L * octet_length(to_json({expr}))"
        case StructType():
            field_sizes = (
                _value_size_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType)
                for f in data_type
            )
            variable_size = " + ".join(field_sizes)
        case DecimalType():
            variable_size = "16"
        case _:
            return f"{_SLOT_BYTES}L"
    return f"({_SLOT_BYTES}L + coalesce({variable_size}, 0))"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
