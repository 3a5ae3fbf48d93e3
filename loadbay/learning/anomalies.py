"""Anomaly detection for exports that are valid but differ from their source table's earlier exports.

Each export is summarized as measures: its row count and, per column, its null and empty rates,
the typical magnitude of its values and their distribution. Each measure is compared with its
median over the table's previous exports, in standard errors for that sample size. The normal
spread of these deviations is fitted across all tables on earlier days, so a volatile column needs
a larger change to be flagged than a stable one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asin,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    expm1,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    nullif,
    percentile,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from loadbay.functions.values import parse_value
from loadbay.operators.field_profiles import explode_field_values
from loadbay.operators.history import versions
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, materialize, stage
from loadbay.sources.exports import Exports

# The number of earlier exports in a baseline, and the minimum score of an anomalous export.
# A score is the maximum over about eighty measures, so it often exceeds 3 by chance alone.
BASELINE_EXPORTS = 5
ANOMALY_THRESHOLD = 5.0

# A column's distribution ("mix") is the fraction of its values in each of this many hash buckets.
_MIX_BUCKETS = 4

# Noise floors, so that small changes score low however large the file: 10% in row count or
# magnitude, and a few percentage points in a proportion.
_MIN_LOG_CHANGE = 0.1
_MIN_SHARE_CHANGE = 0.05

# The prior variance of a column's log values, and the weight of that prior as a pseudo-count.
_PRIOR_VARIANCE = 2.0
_PRIOR_WEIGHT = 5

# Lower bound on a measure's spread, in standard errors, however stable the measure is.
_MIN_SPREAD = 0.6

# Spreads are fitted on this many earlier days. A measure with few samples gets a wide spread.
TRAINING_WINDOW_DAYS = 28
_MIN_DEVIATION_SAMPLES = 20
_DEFAULT_SPREAD = 1.5

_VERSIONS_PER_BLOCK = 1000
_NUMERIC_TYPES = ("int", "bigint", "double", "decimal(38,18)")
_MEASURE_KEY = ["column_name", "measure"]


def score_exports(
    exports: Exports,
    threshold: float = ANOMALY_THRESHOLD,
    baseline_exports: int = BASELINE_EXPORTS,
) -> DataFrame:
    """Return one row per file with a valid header, scored against earlier exports only.

    ``measure`` and ``column_name`` identify the largest deviation, from ``usual`` to ``observed``.
    A source table's first export has no baseline, so it has no score and is never flagged.
    """
    files = stage(versions(exports.headers()))
    baselines = _with_baselines(_compute_measures(exports, files), baseline_exports)
    deviations = materialize(_compute_deviations(baselines)).dropna(subset="deviation")
    return _compute_scores(files, deviations, fit_spreads(deviations), threshold)


def fit_spreads(deviations: DataFrame, days: int = TRAINING_WINDOW_DAYS) -> DataFrame:
    """Estimate the spread of deviations for each measure and ``day`` from the preceding ``days`` days."""
    abs_deviation = F.round(F.abs("deviation"), 1).alias("size")
    histogram = deviations.groupBy(*_MEASURE_KEY, "day", abs_deviation).count()
    scoring_day = explode(sequence(date_add("day", 1), date_add("day", days)))
    # 90% of a normal distribution lies within 1.645 standard deviations of the mean.
    robust_stddev = percentile("size", 0.9, col("count")) / 1.645
    min_spread = when(
        F.sum("count") < _MIN_DEVIATION_SAMPLES, _DEFAULT_SPREAD
    ).otherwise(_MIN_SPREAD)
    spread = greatest(robust_stddev, min_spread).alias("spread")
    return (
        histogram.withColumn("day", scoring_day)
        .groupBy(*_MEASURE_KEY, "day")
        .agg(spread)
    )


def _compute_scores(
    files: Staged, deviations: DataFrame, spreads: DataFrame, threshold: float
) -> DataFrame:
    score = F.round(
        F.abs("deviation") / coalesce("spread", lit(_DEFAULT_SPREAD)), 3
    ).alias("score")
    max_scores = (
        lookup_join(
            deviations, spreads, [*_MEASURE_KEY, "day"], "left", spread_by=["file_id"]
        )
        .groupBy("file_id")
        .agg(
            F.max("baseline_exports").alias("baseline_exports"),
            F.max(struct(score, "measure", "column_name", "observed", "usual")).alias(
                "worst"
            ),
        )
    )
    return files.rows.join(max_scores, "file_id", "left").select(
        "file_id",
        "source_table",
        coalesce("baseline_exports", lit(0)).alias("baseline_exports"),
        "worst.score",
        coalesce(col("worst.score") >= threshold, lit(False)).alias("is_abnormal"),
        "worst.measure",
        nullif("worst.column_name", lit("")).alias("column_name"),
        F.round("worst.observed", 4).alias("observed"),
        F.round("worst.usual", 4).alias("usual"),
    )


def _compute_measures(exports: Exports, files: Staged) -> DataFrame:
    """Compute ``measures`` per version and column_name, each with a name, a value and a sample size.

    The file's row count is stored as the only measure under an empty column name.
    """
    value = col("value")
    row_count = col("rows")
    value_count = col("values")
    is_numeric = get("spark_types", col("col_no")).isin(*_NUMERIC_TYPES)
    magnitude = when(is_numeric, F.abs(parse_value(value, "double"))).otherwise(
        length(value)
    )
    bucket = when(value.isNotNull(), pmod(xxhash64(value), lit(_MIX_BUCKETS)))
    bucket_names = [f"mix_{i}" for i in range(_MIX_BUCKETS)]
    column_stats = (
        explode_field_values(exports, files.select("file_id", "width", "spark_types"))
        .withColumns({"bucket": bucket, "log_size": log1p(magnitude)})
        .groupBy("file_id", "col_no")
        .agg(
            count("*").alias("rows"),
            count(value).alias("values"),
            count_if(value == "").alias("empties"),
            expm1(avg("log_size")).alias("level"),
            var_pop("log_size").alias("variance"),
            *(
                count_if(col("bucket") == i).alias(name)
                for i, name in enumerate(bucket_names)
            ),
        )
    )

    def build_measure(name: str, measure_value: Column, sample_size: Column) -> Column:
        fields = (lit(name), measure_value.cast("double"), sample_size.cast("double"))
        return struct(*map(Column.alias, fields, ("measure", "value", "samples")))

    def build_profile(name: Column, *measures: Column) -> Column:
        return struct(name.alias("column_name"), array(*measures).alias("measures"))

    file_row_count = coalesce(row_count, lit(0))
    # Higher variance lowers the effective sample size of the level. Variance estimates from small
    # samples are unreliable, so shrink them towards the prior.
    variance = (value_count * col("variance") + _PRIOR_WEIGHT * _PRIOR_VARIANCE) / (
        value_count + _PRIOR_WEIGHT
    )
    file_profile = build_profile(
        lit(""), build_measure("rows", file_row_count, file_row_count)
    )
    column_profile = build_profile(
        get("names", col("col_no")),
        build_measure("null_share", 1 - value_count / row_count, row_count),
        build_measure("empty_share", col("empties") / row_count, row_count),
        build_measure("level", col("level"), value_count / variance),
        *(
            build_measure(name, try_divide(name, value_count), value_count)
            for name in bucket_names
        ),
    )
    profiles = array(
        when(coalesce("col_no", lit(0)) == 0, file_profile), column_profile
    )
    return (
        files.rows.join(column_stats, "file_id", "left")
        .select(
            "file_id",
            "source_table",
            "version",
            to_date("modified_at").alias("day"),
            inline(profiles),
        )
        .dropna(subset="column_name")
    )


def _with_baselines(measures: DataFrame, baseline_exports: int) -> DataFrame:
    """Return one row per measure, with ``observed`` and the ``earlier`` values from preceding versions.

    Windows are partitioned by blocks of versions, with the last few of each block replicated into
    the next, so no single task processes a source table's entire history.
    """
    version = col("version")
    primary_block = floor(version / _VERSIONS_PER_BLOCK)
    blocks = sequence(
        primary_block, floor((version + baseline_exports) / _VERSIONS_PER_BLOCK)
    )
    baseline_window = (
        Window.partitionBy("source_table", "column_name", "block")
        .orderBy(version)
        .rangeBetween(-baseline_exports, -1)
    )
    measure_history = transform(
        "history", lambda past_measures: past_measures[col("place")]
    )
    return (
        measures.withColumn("block", explode(blocks))
        .withColumn("history", collect_list("measures").over(baseline_window))
        .where((col("block") == primary_block) & (array_size("history") > 0))
        .select(
            "file_id",
            "day",
            "column_name",
            "history",
            posexplode("measures").alias("place", "now"),
        )
        .select(
            "file_id",
            "day",
            "column_name",
            "now.measure",
            "now.samples",
            col("now.value").alias("observed"),
            sort_array(
                F.filter(measure_history, lambda measure: measure.value.isNotNull())
            ).alias("earlier"),
        )
    )


def _compute_deviations(baselines: DataFrame) -> DataFrame:
    """Compute each measure's deviation from its baseline median, in standard errors."""
    baseline_count = array_size("earlier")
    median = get("earlier", (baseline_count / 2).cast("int"))
    observed = col("observed")
    expected = median["value"]
    max_samples, min_samples = (
        func("samples", median["samples"]) for func in (greatest, least)
    )

    def standard_error(sample_size: Column, noise_floor: float) -> Column:
        return sqrt(1 / (sample_size + 1) + noise_floor**2)

    def anscombe_transform(proportion: Column) -> Column:
        return 2 * asin(
            sqrt((proportion * min_samples + 3 / 8) / (min_samples + 3 / 4))
        )

    # The log and Anscombe transforms stabilize variance: n samples have a standard error of 1 / sqrt(n).
    log_change = log1p(observed) - log1p(expected)
    proportion_change = anscombe_transform(observed) - anscombe_transform(expected)
    deviation = (
        when(
            col("measure") == "rows",
            log_change / standard_error(max_samples, _MIN_LOG_CHANGE),
        )
        .when(
            col("measure") == "level",
            log_change / standard_error(min_samples, _MIN_LOG_CHANGE),
        )
        .otherwise(proportion_change / standard_error(min_samples, _MIN_SHARE_CHANGE))
    )
    return baselines.select(
        "file_id",
        "day",
        *_MEASURE_KEY,
        baseline_count.alias("baseline_exports"),
        observed,
        expected.alias("usual"),
        deviation.alias("deviation"),
    )
