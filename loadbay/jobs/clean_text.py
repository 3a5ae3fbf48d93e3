"""Write a cleaned copy of a download directory for tools that cannot handle backslashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from loadbay.functions.export_format import UNDERSCORE_BACKSLASH, clean_text
from loadbay.functions.object_keys import sanitize_path
from loadbay.plans.staging import stage
from loadbay.sinks.tables import ParquetTable
from loadbay.sinks.text_files import concat_lines_into_blocks, write_text_files
from loadbay.sources import files
from loadbay.sources.exports import Exports
from loadbay.storage.commit_markers import require_no_pending_commit

# Hash-partition the copies across this many folders, because file systems limit entries per directory.
_NUM_FOLDERS = 16


def save_cleaned_text(
    exports: Exports, root: str, replacement: str = UNDERSCORE_BACKSLASH
) -> int:
    """Copy each non-empty listed file to ``<root>/text``, replacing its backslashes.

    All other content is preserved, including the preamble. ``<root>/index`` maps each ``path`` to
    the ``name`` of its copy. A rerun overwrites the copies and the index; if a file is no longer
    listed, its copy is retained but dropped from the index. Returns the number of files.
    """
    folder = pmod(xxhash64("path"), lit(_NUM_FOLDERS))
    # Regardless of the source file name, readers must not treat the copy as compressed or incomplete.
    output_name = concat(
        folder, lit("/"), sanitize_path(col("path"), flat=True), lit(".txt")
    )
    listing = stage(exports.files.select("file_id", "path", output_name.alias("name")))
    cleaned_df = exports.lines.withColumn("line", clean_text(col("line"), replacement))
    blocks_df = concat_lines_into_blocks(
        cleaned_df, "file_id", listing.select("file_id", "name")
    )
    written_df = write_text_files(blocks_df, f"{root}/text")
    return ParquetTable(exports.spark, f"{root}/index").replace(
        listing.rows.join(written_df, "name")
    )


def read_cleaned_text(spark: SparkSession, root: str) -> DataFrame:
    """Read the cleaned copies as rows of source ``path``, 1-based ``line_index`` and ``line``."""
    require_no_pending_commit(spark, f"{root}/text")
    index_df = ParquetTable(spark, f"{root}/index").read()
    source_paths_df = index_df.select(
        files.file_id(col("name")).alias("file_id"), col("path").alias("source")
    )
    copies_df = index_df.select(col("name").alias("path"), "size_bytes")
    lines_df = files.read_lines(
        f"{root}/text", copies_df, keep_bom=True, per_file=source_paths_df
    )
    return lines_df.select(
        col("source").alias("path"), col("line_no").alias("line_index"), "line"
    )
