"""Predict an attribute group from a part's label, for rows that were loaded without one."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    trim,
    try_divide,
    when,
)

from loadbay.learning.decision_list import DecisionList
from loadbay.plans.staging import checkpoint, stage

log = logging.getLogger(__name__)


def suggest_groups(
    table: DataFrame, held_out: Column
) -> tuple[DataFrame, float | None]:
    """Predict attribute groups from label tokens, training on the rows that aren't ``held_out``.

    Returns one row per distinct label, with its count of rows missing a group, its count of
    held-out rows and the ``predicted_group``; and the accuracy on the held-out rows.
    """
    has_group = coalesce(col("attrgroup") != "", lit(False))
    split = when(~has_group, "missing").when(held_out, "held_out").otherwise("training")
    label_counts = checkpoint(
        table.where(trim("label") != "")
        .groupBy("label", "attrgroup", split.alias("role"))
        .count()
    )
    tokens = regexp_extract_all(lower("label"), lit(r"[\p{L}\p{N}]+"), 0)
    model = DecisionList.learn(
        label_counts.where("role = 'training'"), tokens, "attrgroup", col("count")
    )
    predictions = model.predict(
        label_counts.select("label").distinct(), tokens, ["label"]
    )

    def count_rows_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    scored = stage(
        label_counts.join(
            predictions.withColumnRenamed("prediction", "predicted_group"), "label"
        )
        .groupBy("label", "predicted_group")
        .agg(
            count_rows_where("role = 'missing'").alias("missing_rows"),
            count_rows_where("role = 'held_out'").alias("held_out_rows"),
            count_rows_where("role = 'held_out' AND attrgroup = predicted_group").alias(
                "right_rows"
            ),
        ),
        accuracy=try_divide(F.sum("right_rows"), F.sum("held_out_rows")),
    )
    log.info("held-out accuracy of attribute groups: %s", scored.metrics["accuracy"])
    suggestions = scored.rows.select(
        "label", "missing_rows", "held_out_rows", "predicted_group"
    )
    return suggestions, scored.metrics["accuracy"]
