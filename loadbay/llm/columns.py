"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    xxhash64,
)

# The ASCII whitespace characters that delimit words.
WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst would otherwise re-evaluate the expression at every reference, which inside a
    higher-order function means once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same id and text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("long"))
