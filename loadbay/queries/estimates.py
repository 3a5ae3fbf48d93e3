"""Approximate queries based on data sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.learning import anomalies, attribute_groups, column_kinds
from loadbay.operators import sketches
from loadbay.plans.staging import new_staging_path
from loadbay.sources.exports import Exports
from loadbay.sources.tables import LOOKUP_COLUMNS, read_table


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each lookup column, per delivery date and overall."""
    keys_df = sketches.select_key_fields(
        Exports.from_tables(spark, data_dir), LOOKUP_COLUMNS
    )
    return sketches.estimate_cardinalities(keys_df, LOOKUP_COLUMNS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that account for roughly 1% or more of a lookup column."""
    keys_df = sketches.select_key_fields(
        Exports.from_tables(spark, data_dir), LOOKUP_COLUMNS
    )
    return sketches.find_frequent_values(keys_df, LOOKUP_COLUMNS)


def approx_field_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of field length for each exported column."""
    return sketches.compute_length_quantiles(Exports.from_tables(spark, data_dir))


def approx_part_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the attribute table's part numbers and test the saved searches against it."""
    bloom_filter = sketches.BlockedBloomFilter(spark, new_staging_path(spark, "parts"))
    bloom_filter.build(read_table(spark, data_dir, "attr_stage"), "partnumber")
    searches_df = (
        read_table(spark, data_dir, "attr_lookups")
        .select("lookup_id", "partnumber")
        .dropna()
    )
    return bloom_filter.screen(searches_df, "partnumber", spread_by=["lookup_id"])


def learn_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each exported column's type from its values, holding out every fifth file from training."""
    is_holdout = col("file_id") % 5 == 0
    predictions_df, _ = column_kinds.predict_column_kinds(
        Exports.from_tables(spark, data_dir), is_holdout
    )
    return predictions_df


def learn_missing_attrgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an attribute group for each label, holding out part numbers ending in 0 or 5 from training."""
    is_holdout = col("partnumber").rlike(r"[05]\z")
    suggestions_df, _ = attribute_groups.suggest_groups(
        read_table(spark, data_dir, "attr_stage"), is_holdout
    )
    return suggestions_df


def learn_export_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each export for anomalies against earlier exports of the same source table."""
    return anomalies.score_exports(Exports.from_tables(spark, data_dir))
