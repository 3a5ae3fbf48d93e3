"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams.

Parsing, rules, features and scores are column expressions, so classification needs no shuffle.
Only training on the small labelled table uses numpy.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from loadbay.llm.columns import let

_NGRAM_SIZES = (3, 4, 5)
_SEPARATOR_PATTERN = "[/._+-]+"
_HOST_PATH_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket and an intercept."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # Parsing from JSON constant-folds the weights into one literal instead of one plan node per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def compute_margin(features: Column) -> Column:
            weight_sum = aggregate(
                features, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.bias + weight_sum / sqrt(greatest(F.size(features), lit(1)))

        return 1 / (
            1 + exp(-let(url_features(host, path, len(self.weights)), compute_margin))
        )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing ASCII letters."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?``, ``#`` or the end."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def url_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the character n-grams, hashing host and path separately.

    Separators and string boundaries are normalized to ``/``, so a word has the same features in any position.
    """

    def hash_ngrams(component: str, characters: Column, size: int) -> Column:
        starts = sequence(lit(1), greatest(F.size(characters) - size + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: F.hash(lit(component), F.slice(characters, start, size)),
        )
        return transform(hashes, lambda value: pmod(value, lit(buckets)))

    def featurize(component: str, text: Column) -> Column:
        # Slicing an array takes constant time, whereas substring scans from the start of the string.
        characters = split(
            regexp_replace(concat(lit("/"), text, lit("/")), _SEPARATOR_PATTERN, "/"),
            "",
        )
        return let(
            characters,
            lambda chars: concat(
                *(hash_ngrams(component, chars, n) for n in _NGRAM_SIZES)
            ),
        )

    return array_distinct(
        concat(featurize("host", host), featurize("path", lower(path)))
    )


def fit_url_model(
    labelled_df: DataFrame,
    buckets: int = 1 << 14,
    max_examples: int = 50_000,
    penalty: float = 1e-5,
    num_steps: int = 1000,
) -> UrlModel:
    """Fit a model on the ``url`` and ``blocked`` columns using accelerated gradient descent with an L2 penalty.

    Uses at most ``max_examples`` distinct rows, sampled by hash. Rows with a null in either column are dropped.
    With no examples, every URL scores 0.5 and is allowed at the default threshold.
    """
    url = col("url")
    examples = (
        labelled_df.select("url", col("blocked").cast("boolean").alias("blocked"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(url_features(extract_host(url), extract_path(url), buckets), "blocked")
        .collect()
    )
    if not examples:
        return UrlModel((0.0,) * buckets, 0.0)
    feature_counts = np.array([len(features) for features, _ in examples])
    feature_indices = np.concatenate([features for features, _ in examples])
    row_offsets = np.cumsum(feature_counts) - feature_counts
    scale = feature_counts**-0.5
    labels = np.array([label for _, label in examples], float)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        margin = (
            np.add.reduceat(params.take(feature_indices), row_offsets) * scale
            + params[-1]
        )
        error = (1 / (1 + np.exp(-margin)) - labels) / len(examples)
        weight_grad = np.bincount(
            feature_indices, np.repeat(error * scale, feature_counts), buckets
        )
        return np.append(weight_grad + penalty * params[:-1], error.sum())

    # Feature vectors have unit norm and the intercept adds 1 to the squared norm, so the loss curvature is at most 0.5.
    learning_rate = 1 / (0.5 + penalty)
    coefficients = lookahead = np.zeros(buckets + 1)
    for step in range(num_steps):
        previous = coefficients
        coefficients = lookahead - learning_rate * compute_gradient(lookahead)
        lookahead = coefficients + step / (step + 3) * (coefficients - previous)
    return UrlModel(tuple(coefficients[:-1].round(6).tolist()), float(coefficients[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` based on the ``url`` column.

    The longest matching rule takes precedence, with ties broken by order in ``rules``. If no rule matches,
    the verdict is ``block`` above ``threshold`` and ``allow`` otherwise. A null URL, or one without ``://``,
    is scored with an empty host and path. Rows are classified independently, so duplicates have no effect.
    Very long URLs are not truncated.
    """
    host = col("host")
    path = col("path")
    probability = col("block_probability")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_field(field: str) -> Column:
        matches = (
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                getattr(rule, field),
            )
            for rule in sorted_rules
        )
        return coalesce(*matches, lit(None).cast("string"))

    model_verdict = when(probability > threshold, "block").otherwise("allow")
    return (
        pages_df.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumns(
            {
                "rule": get_matching_rule_field("name"),
                "verdict": coalesce(get_matching_rule_field("verdict"), model_verdict),
            }
        )
    )
