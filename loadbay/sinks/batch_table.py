"""A streaming sink table with one partition per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from loadbay import storage


@dataclass(frozen=True)
class BatchTable:
    """A table with idempotent micro-batch writes. When Spark replays the last batch after a restart, it
    overwrites that batch's partition, so every row is stored exactly once and earlier batches are never rewritten.
    """

    spark: SparkSession
    path: str
    columns: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.path}/batch={batch_id}", "overwrite")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        return self._scan(before).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan(None).where(col("batch") == batch_id).drop("batch")

    def latest(
        self, key_columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the table with upsert semantics, returning each key's row from the latest batch that wrote it."""
        df = self._scan(before)
        value_columns = [
            name for name in df.columns if name not in (*key_columns, "batch")
        ]
        latest_df = df.groupBy(*key_columns).agg(
            max_by(struct(*value_columns), "batch").alias("row")
        )
        return latest_df.select(*key_columns, "row.*").select(*df.drop("batch").columns)

    def _scan(self, before: int | None) -> DataFrame:
        schema = f"{self.columns}, batch bigint"
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(storage.literal_path(self.path))
        return df if before is None else df.where(col("batch") < before)
