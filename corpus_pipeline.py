"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the columns of ``docs``. :func:`run` checkpoints each stage's output as Parquet
in the shared directory, so losing an executor recomputes at most part of one stage.

Every stage handles very long texts without truncation, returns empty output for empty input, and passes
extra columns through unchanged, even if their names collide with the stage's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from loadbay.llm import byte_bpe, decontamination, near_duplicates, quality, repeats
from loadbay.llm.queries import BYTE_RANKS
from loadbay.llm.scratch import store
from loadbay.llm.tables import read_table, resolve_tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including null and empty texts.

    Rows are evaluated independently, so duplicate rows and nulls in other columns pass through.
    """
    return quality.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each cluster of exact or near duplicates.

    Null and empty texts form one cluster. Null ids sort last, and ties are broken by the text's hash.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of any duplicated 200-byte substring, keeping rows even if they become empty.

    Null texts stay null. A duplicate row counts as a second occurrence, regardless of its id.
    """
    return repeats.remove_duplicate_spans(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``ids`` for each row. A null text has no tokens."""
    encoded_df = byte_bpe.encode_documents(
        docs, byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
