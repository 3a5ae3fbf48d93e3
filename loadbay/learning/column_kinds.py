"""Infer a column's kind (type category) from dirty values, to validate or recover a header's type line."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from loadbay.functions.values import VALUE_SHAPES, value_shape
from loadbay.learning.decision_list import DecisionList
from loadbay.operators.field_profiles import (
    explode_header_columns,
    explode_field_values,
    stage_valid_headers,
)
from loadbay.plans.staging import checkpoint, stage
from loadbay.sources.exports import Exports

log = logging.getLogger(__name__)

# Maps Spark types to kinds. Unlisted types use the type name as their kind.
KIND_BY_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "fraction",
    "decimal(38,18)": "fraction",
    "timestamp_ntz": "timestamp",
}

_COLUMN_KEY = ["file_id", "col_no"]


def predict_column_kinds(
    exports: Exports, held_out: Column
) -> tuple[DataFrame, float | None]:
    """Train on the declared types of the files that aren't ``held_out``, and predict for all files.

    Features come only from a column's value counts per shape, never from its name or position.
    Returns one row per column with a non-null value, and the accuracy on the held-out columns.
    """
    headers = stage_valid_headers(exports)
    shape_counts = (
        explode_field_values(exports, headers.select("file_id", "width"))
        .where(isnotnull("value"))
        .withColumn("shape", value_shape(col("value")))
        .groupBy(*_COLUMN_KEY)
        .agg(*(count_if(col("shape") == shape).alias(shape) for shape in VALUE_SHAPES))
    )
    examples = checkpoint(
        explode_header_columns(headers.rows)
        .replace(KIND_BY_TYPE, subset="spark_type")
        .join(shape_counts, _COLUMN_KEY)
        .select(
            *_COLUMN_KEY,
            col("spark_type").alias("declared_kind"),
            held_out.alias("held_out"),
            _build_features().alias("clues"),
        )
    )
    model = DecisionList.learn(
        examples.where("NOT held_out"), col("clues"), "declared_kind", lit(1)
    )
    is_correct = col("predicted_kind") == col("declared_kind")
    predictions = stage(
        model.predict(
            examples, col("clues"), [*_COLUMN_KEY, "declared_kind", "held_out"]
        )
        .withColumn("predicted_kind", coalesce("prediction", lit("string")))
        .drop("prediction"),
        accuracy=avg(when(col("held_out"), is_correct.cast("int"))),
    )
    log.info("held-out accuracy of column kinds: %s", predictions.metrics["accuracy"])
    return predictions.rows, predictions.metrics["accuracy"]


def _build_features() -> Column:
    """Build features from the most common shape: alone, with all shapes present, and with its share in quarters."""
    non_empty_shapes = [shape for shape in VALUE_SHAPES if shape != "empty"]
    top = greatest(
        *(
            struct(col(s).alias("count"), lit(s).alias("shape"))
            for s in non_empty_shapes
        )
    )
    top_shape = when(top["count"] > 0, top["shape"]).otherwise("empty")
    present_shapes = concat_ws(
        "+", *(when(col(shape) > 0, shape) for shape in VALUE_SHAPES)
    )
    share_bucket = floor(4 * top["count"] / sum(map(col, VALUE_SHAPES)))
    return array(
        top_shape,
        concat_ws(" of ", top_shape, present_shapes),
        concat_ws("/", top_shape, share_bucket),
    )
