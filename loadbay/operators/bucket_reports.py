"""Reports for inspecting the landing bucket before conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    explode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from loadbay.functions import object_keys, plain_csv
from loadbay.operators.csv_records import with_headers
from loadbay.plans.joins import lookup_join
from loadbay.plans.ordering import number_rows, with_adjacent_row
from loadbay.plans.staging import checkpoint


def _object_verdict() -> Column:
    return object_keys.validate_object(col("object_key"), col("size_bytes"))


def build_manifest(objects_df: DataFrame) -> DataFrame:
    """List each object with its size, validation verdict, output name and whether its content is blank."""
    return objects_df.select(
        "object_key",
        "size_bytes",
        _object_verdict().alias("verdict"),
        plain_csv.header_line(col("content")).isNull().alias("no_columns"),
        object_keys.output_name(col("object_key")).alias("out_name"),
    )


def compute_folder_totals(objects_df: DataFrame) -> DataFrame:
    """Compute recursive totals of files, bytes and accepted files for each folder.

    Objects are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    parent_totals_df = objects_df.groupBy(
        object_keys.parent_folder(col("object_key")).alias("folder")
    ).agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if(_object_verdict() == "ok").alias("accepted_count"),
        F.max("modified_at").alias("newest_at"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("file_count", "total_bytes", "accepted_count")
    ]
    return (
        parent_totals_df.withColumn(
            "folder", explode(object_keys.ancestor_folders(col("folder")))
        )
        .groupBy("folder")
        .agg(*sum_exprs, F.max("newest_at").alias("newest_at"))
    )


def detect_header_drift(objects_df: DataFrame) -> DataFrame:
    """Return uploads whose header differs from that of the previous upload in the same folder."""
    uploads_df = checkpoint(
        with_headers(objects_df).select(
            object_keys.parent_folder(col("object_key")).alias("folder"),
            "modified_at",
            "object_key",
            transform("names", plain_csv.folded_name).alias("names"),
        )
    )
    numbered_df = number_rows(
        uploads_df, ["folder", "modified_at", "object_key"], "place"
    )
    with_previous_df = with_adjacent_row(
        numbered_df,
        "place",
        -1,
        ["folder"],
        previous_key="object_key",
        previous_names="names",
    )
    return with_previous_df.where(col("names") != col("previous_names")).select(
        "object_key",
        "previous_key",
        sort_array(array_except("names", "previous_names")).alias("added"),
        sort_array(array_except("previous_names", "names")).alias("removed"),
    )


def find_duplicate_uploads(objects_df: DataFrame) -> DataFrame:
    """Return each duplicate upload along with the key of the earliest object with identical content.

    Contents are compared by size and SHA-256, so they are read once and never shuffled.
    """
    join_keys = ["size_bytes", "digest"]
    digests_df = checkpoint(
        objects_df.where(object_keys.is_large_enough(col("size_bytes"))).select(
            "object_key",
            "modified_at",
            "size_bytes",
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    originals_df = (
        digests_df.groupBy(*join_keys)
        .agg(
            F.min(struct("modified_at", "object_key"))["object_key"].alias(
                "original_key"
            ),
            count("*").alias("copy_count"),
        )
        .where(col("copy_count") > 1)
    )
    return (
        lookup_join(digests_df, originals_df, join_keys, spread_by=["object_key"])
        .where(col("object_key") != col("original_key"))
        .select("object_key", "original_key", "size_bytes", "copy_count")
    )
