"""A decision list classifier (Yarowsky, 1994): predict with the most confident matching rule.

The model is a table with one rule per feature, so it scales with the data. It is trained
on exact counts, which makes it deterministic, and any prediction can be explained by a
single rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, explode, lit, struct

from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage

# Added to a feature's total support when computing confidence, so rare features aren't overconfident.
_SMOOTHING = 3

# Every example has this feature. Its rule predicts the majority class, used when no other applies.
_DEFAULT_FEATURE = ""


@dataclass(frozen=True)
class DecisionList:
    """A trained model. ``rules`` has the columns ``clue`` (the feature), ``prediction`` and ``confidence``."""

    rules: Staged

    @classmethod
    def learn(
        cls, examples: DataFrame, features: Column, label_column: str, weight: Column
    ) -> "DecisionList":
        """Train on ``examples``, each with an array of ``features``, a label and a sample ``weight``."""
        support = col("support")
        top_label = F.max(struct(support, "answer"))
        return cls(
            stage(
                examples.select(
                    _explode_features(features),
                    col(label_column).alias("answer"),
                    weight.alias("weight"),
                )
                .groupBy("clue", "answer")
                .agg(F.sum("weight").alias("support"))
                .groupBy("clue")
                .agg(
                    top_label["answer"].alias("prediction"),
                    (F.max(support) / (F.sum(support) + _SMOOTHING)).alias(
                        "confidence"
                    ),
                )
            )
        )

    def predict(self, df: DataFrame, features: Column, key: Sequence[str]) -> DataFrame:
        """Return the ``prediction`` for each ``key`` in ``df``; null if the model has no rules."""
        matched = lookup_join(
            df.select(*key, _explode_features(features)),
            self.rules,
            ["clue"],
            "left",
            key,
        )
        best_prediction = F.max(struct("confidence", "prediction"))["prediction"]
        return matched.groupBy(*key).agg(best_prediction.alias("prediction"))


def _explode_features(features: Column) -> Column:
    return explode(array_union(features, array(lit(_DEFAULT_FEATURE)))).alias("clue")
