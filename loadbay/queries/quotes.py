"""List, set and dictionary operations on the array columns of price quotes.

Each operation takes its arguments from columns in the same row, and none requires a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    upper,
)

from loadbay.functions import lists
from loadbay.functions.json_text import parse_mixed_array
from loadbay.sources.tables import read_table

TAX_RATE = 0.08
VOWELS = ("a", "e", "i", "o", "u")


def array_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a flat array, a nested array and an array of (tag, price) pairs from each row's columns."""
    return _select_per_quote(
        spark,
        data_dir,
        flat=array(col("units").cast("double"), "unit_price"),
        nested=array("tags", "extra_tags"),
        pairs=lists.zip_shortest(tag=col("tags"), price=col("prices")),
    )


def mixed_list_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and value of each element in a mixed-type JSON array."""
    elements = posexplode(parse_mixed_array(col("mixed"))).alias(
        "element_no", "element"
    )
    quotes_df = read_table(spark, data_dir, "quote_lists")
    return quotes_df.select("list_id", elements).select(
        "list_id", "element_no", "element.*"
    )


def array_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag and price at index ``pos``."""
    tags, position = col("tags"), col("pos")
    return _select_per_quote(
        spark,
        data_dir,
        tag_at=lists.item_at(tags, position),
        price_at=lists.item_at(col("prices"), position),
        tag_in_range=lists.in_range(tags, position),
    )


def array_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices ``tags[lo:hi]``, ``tags[:hi]`` and ``tags[lo:]``."""
    tags = col("tags")
    start = col("lo")
    stop = col("hi")
    return _select_per_quote(
        spark,
        data_dir,
        sliced=lists.list_slice(tags, start, stop),
        before_hi=lists.list_slice(tags, stop=stop),
        from_lo=lists.list_slice(tags, start),
    )


def array_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate ``tags`` and ``extra_tags``."""
    combined = concat("tags", "extra_tags")
    return _select_per_quote(
        spark, data_dir, combined=combined, combined_length=array_size(combined)
    )


def array_delete_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the tag at index ``pos``."""
    tags, position = col("tags"), col("pos")
    return _select_per_quote(
        spark,
        data_dir,
        remaining=lists.delete_at(tags, position),
        removed=lists.in_range(tags, position),
    )


def array_to_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each quote's tags."""
    tags = col("tags")
    return _select_per_quote(
        spark,
        data_dir,
        tag_set=lists.to_set(tags),
        set_size=array_size(array_distinct(tags)),
    )


def array_max_len(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum element and the length of both ``prices`` and ``tags``."""
    return _select_per_quote(
        spark,
        data_dir,
        max_price=array_max("prices"),
        price_count=array_size("prices"),
        max_tag=array_max("tags"),
        tag_count=array_size("tags"),
    )


def array_index_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of the first occurrence of ``wanted`` in ``tags``."""
    return _select_per_quote(
        spark, data_dir, found_at=lists.index_of(col("tags"), col("wanted"))
    )


def explode_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each quote into one row per tag, title character, number in ``[lo, hi)`` and ``choices`` entry."""

    def build_source_struct(
        name: str, values: Column, keys: Column | None = None
    ) -> Column:
        keys = lit(None).cast("array<string>") if keys is None else keys
        return struct(
            lit(name).alias("source"), keys.alias("keys"), values.alias("values")
        )

    numbers = lists.half_open_range(col("lo"), col("hi")).cast("array<string>")
    sources = array(
        build_source_struct("list", col("tags")),
        build_source_struct("string", lists.split_chars(col("title"))),
        build_source_struct("range", numbers),
        build_source_struct("dict", col("items.value"), col("items.key")),
    )
    items = lists.dict_items(
        col("choices"), lambda c: c["name"], lambda c: c["setting"]
    )
    return (
        read_table(spark, data_dir, "quote_lists")
        .withColumn("items", items)
        .select("list_id", inline(sources))
        .select(
            "list_id",
            "source",
            "keys",
            posexplode("values").alias("element_no", "item_value"),
        )
        .select(
            "list_id",
            "source",
            "element_no",
            get("keys", col("element_no")).alias("item_key"),
            "item_value",
        )
    )


def array_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add tax to each price."""
    with_tax = transform("prices", lambda price: price * (1 + TAX_RATE))
    return _select_per_quote(spark, data_dir, with_tax=with_tax)


def array_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title's lowercase vowels and the non-null tags other than ``wanted``."""
    return _select_per_quote(
        spark,
        data_dir,
        vowels=F.filter(
            lists.split_chars(col("title")), lambda letter: letter.isin(*VOWELS)
        ),
        other_tags=F.filter(
            "tags", lambda tag: tag.isNotNull() & ~tag.eqNullSafe(col("wanted"))
        ),
    )


def map_from_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map from each uppercased tag to its length."""
    return _select_per_quote(
        spark, data_dir, tag_lengths=lists.to_dict(col("tags"), upper, length)
    )


def map_from_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map from each distinct non-null number in ``grid`` to its square."""
    numbers = array_compact(array_distinct(lists.flatten(col("grid"))))
    return _select_per_quote(
        spark,
        data_dir,
        squares=map_from_arrays(numbers, transform(numbers, lists.square)),
    )


def scalar_exprs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's amount, squared units, uppercased title and title length."""
    return _select_per_quote(
        spark,
        data_dir,
        amount=col("units") * col("unit_price"),
        units_squared=lists.square(col("units")),
        title_upper=upper("title"),
        title_length=length("title"),
    )


def _select_per_quote(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return read_table(spark, data_dir, "quote_lists").select(
        "list_id", *aliased_columns
    )
