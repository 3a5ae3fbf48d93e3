"""Write one text file per source, preserving line order."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from loadbay.plans.joins import fits_broadcast, lookup_join
from loadbay.plans.staging import Staged, checkpoint
from loadbay.sinks.drafts import MANIFEST_SCHEMA, Drafts, drafts_for

BLOCK_LINES = 20_000
BLOCK_BYTES = 32 << 20

_MANIFEST_ROWS = 10_000

# Sentinel line range for rows with a null line_no, since null join keys never match.
_NULL_LINE_NO = -(1 << 63)


def concat_lines_into_blocks(
    lines: DataFrame, key: str, lookup: Staged | None = None
) -> DataFrame:
    """Concatenate consecutive lines per ``key`` into blocks with ``block`` (the first line_no) and ``text``.

    A block ends at a multiple of ``BLOCK_LINES``, or earlier if it reaches ``BLOCK_BYTES``.
    If ``lookup`` is given, it is joined to the blocks on ``key`` without reshuffling their text.
    """
    line_bytes = octet_length("line") + 1
    byte_offset = (
        F.sum(line_bytes).over(Window.partitionBy(key, "stretch").orderBy("line_no"))
        - line_bytes
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    bucketed_df = lines.withColumn(
        "stretch", coalesce(floor(col("line_no") / BLOCK_LINES), lit(_NULL_LINE_NO))
    )
    blocks_df = (
        bucketed_df.withColumn("piece", floor(byte_offset / BLOCK_BYTES))
        .groupBy(key, "stretch", "piece")
        .agg(
            F.min("line_no").alias("block"),
            array_join(sorted_lines, "\n").alias("text"),
        )
    )
    if lookup is not None:
        blocks_df = _copartitioned_join(blocks_df, bucketed_df, lookup, key)
    return blocks_df.drop("stretch", "piece")


def _copartitioned_join(
    blocks_df: DataFrame, bucketed_df: DataFrame, lookup: Staged, key: str
) -> DataFrame:
    """Join ``lookup`` to the blocks, replicating its rows to reuse their partitioning by key and line range."""
    if fits_broadcast(lookup):
        return lookup_join(blocks_df, lookup, [key])
    line_ranges_df = checkpoint(bucketed_df.select(key, "stretch").distinct())
    replicated_df = lookup_join(line_ranges_df, lookup, [key], spread_by=["stretch"])
    # A shuffle hash join hashes one small row per line range and avoids sorting the block text.
    return blocks_df.join(replicated_df.hint("shuffle_hash"), [key, "stretch"])


def write_text_files(blocks_df: DataFrame, root: str) -> DataFrame:
    """Write the blocks (name, block, text) to one file per name, overwriting any existing file.

    Each file is written by a single task. All per-line work is distributed upstream, so that
    task only streams finished blocks, one at a time. Blocks with null text are skipped.
    Files are committed only after all have been written. Returns each file's ``name`` and ``size_bytes``.
    """
    with drafts_for(blocks_df.sparkSession, root) as staging_area:
        manifest_df = stage_text_files(blocks_df, staging_area)
        staging_area.commit(manifest_df)
    return manifest_df.drop("draft")


def stage_text_files(blocks_df: DataFrame, drafts: Drafts) -> DataFrame:
    """Run the staging phase of :func:`write_text_files`, returning the checkpointed manifest of uncommitted files."""
    sorted_df = (
        blocks_df.select("name", "block", concat("text", lit("\n")).alias("content"))
        .repartition("name")
        .sortWithinPartitions("name", "block")
    )
    return checkpoint(sorted_df.mapInArrow(partial(_write, drafts), MANIFEST_SCHEMA))


def _write(
    drafts: Drafts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_file(name: str, blocks: Iterator[tuple[str, pa.Scalar]]) -> dict:
        staged_file, size_bytes = drafts.write(
            content.as_buffer() for _, content in blocks if content.is_valid
        )
        return {"name": name, "draft": staged_file, "size_bytes": size_bytes}

    rows = chain.from_iterable(
        zip(batch["name"].to_pylist(), batch["content"]) for batch in batches
    )
    for manifest_rows in batched(
        starmap(write_file, groupby(rows, itemgetter(0))), _MANIFEST_ROWS
    ):
        yield pa.RecordBatch.from_pylist(manifest_rows)
