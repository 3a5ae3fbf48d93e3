"""Term distribution divergence between the sources of a language, and each source's distinctive terms.

A *group* is the set of documents with the same language and source. It assigns every term in the
language's vocabulary a smoothed probability p, in parts per billion. The term's *cost* against another
probability q is the chi-square summand ``floor((p - q)^2 / q)``. All arithmetic is exact and uses integers.

Term counts are pre-aggregated within each task before the shuffle. To compare groups, the vocabulary
is hash-partitioned into segments and the sources into blocks, so a task processes a tile of bounded
size regardless of skew. It builds the tile's :class:`~loadbay.llm.count_trees.CountForest` and computes
the cost of each distinct pair of counts once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from loadbay.llm.batches import Words, get_bytes_and_offsets, slice_batches
from loadbay.llm.count_trees import CountForest
from loadbay.llm.scratch import estimate_partition_count, store
from loadbay.plans.evaluation import use_all_cores
from loadbay.plans.joins import lookup_join
from loadbay.plans.staging import Staged, stage

SHARE_SCALE = 10**9

# Terms consist of ASCII letters, which are lowercased, and any non-ASCII characters.
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower(),
    np.uint8,
)

_GROUP_KEY = ["lang", "source"]
_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 1_000_000
_STORED_BYTES_PER_TASK = 16 << 20
_COSTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "item": pa.string(),
        "value": pa.int64(),
    }
)


@dataclass(frozen=True)
class AuditConfig:
    """Source audit settings. ``segment_terms`` and ``block_sources`` affect only tile size, not the result."""

    min_documents: int = 3
    top_terms: int = 200
    segment_terms: int = 30_000
    block_sources: int = 32


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, with columns ``part``, ``item``, ``value`` and ``rank``.

    * ``pair``: every other source of the language, with the total cost against that source's distribution.
    * ``term``: the ``top_terms`` terms most overrepresented in the group relative to its language, with their cost.

    A language's vocabulary is the set of terms that occur in at least ``min_documents`` of its rows,
    including duplicate rows. A null text, lang or source is treated as an empty string, and ``doc_id``
    is not read. A group with no terms is still compared, with a cost of 0 if the vocabulary is empty.
    Ranks start at 1 and are ordered by descending value, with ties broken by item in ascending UTF-8
    order. A very long text is not split and is counted by a single task. An empty input returns no rows.
    """
    texts = docs.select(
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*_GROUP_KEY, "text")
        )
    )
    counts = store(_count_vocabulary(texts, config.min_documents))
    group_totals = _compute_group_totals(texts, counts)
    counts_with_totals = lookup_join(
        counts, group_totals, _GROUP_KEY, spread_by=["term"]
    )
    num_partitions = estimate_partition_count(counts, _STORED_BYTES_PER_TASK // 4)
    ranked_pairs = _rank_costs(
        _compute_pair_costs(
            counts_with_totals, group_totals.rows, config, num_partitions
        ),
        "pair",
    )
    ranked_terms = _rank_costs(_compute_term_costs(counts_with_totals), "term").where(
        col("rank") <= config.top_terms
    )
    return ranked_pairs.union(ranked_terms)


def _count_vocabulary(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each vocabulary term's per-group ``count`` and ``lang_count``; ``is_first`` flags one row per term."""
    partial_counts = use_all_cores(texts).mapInArrow(
        _count, "lang string, source string, term string, count long, docs long"
    )
    # The aggregation and the window share one shuffle. A window partition holds one small row per source.
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_counts.repartition(
            estimate_partition_count(texts, _STORED_BYTES_PER_TASK), "lang", "term"
        )
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "docs": F.sum("docs").over(term_window),
                "is_first": col("source") == F.min("source").over(term_window),
            }
        )
        .where(col("docs") >= min_documents)
        .drop("docs")
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys = [*_GROUP_KEY, "term"]
        grouped = pa.Table.from_batches(partial_counts).group_by(
            keys, use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum"), ("docs", "sum")])
            .rename_columns([*keys, "count", "docs"])
            .to_batches()
        )

    buffer = []
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        buffer.append(_count_slice(batch))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the term frequency and document frequency for each group and term."""
    data, offsets = get_bytes_and_offsets(batch["text"])
    normalized = pa.LargeStringArray.from_buffers(
        len(batch), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data])
    )
    words = Words.of(normalized)
    num_terms = max(len(words.distinct), 1)
    row_term_keys, occurrences = np.unique(
        words.owners * num_terms + words.codes, return_counts=True
    )

    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEY
    )
    _, first_rows, group_ids = np.unique(
        lang_ids * len(batch) + source_ids, return_index=True, return_inverse=True
    )
    group_term_keys, key_indices = np.unique(
        group_ids[row_term_keys // num_terms] * num_terms + row_term_keys % num_terms,
        return_inverse=True,
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(first_rows[group_term_keys // num_terms])
                for name in _GROUP_KEY
            },
            "term": words.distinct.cast(pa.string()).take(group_term_keys % num_terms),
            "count": np.bincount(key_indices, occurrences).astype(np.int64),
            "docs": np.bincount(key_indices),
        }
    )


def _compute_group_totals(texts: DataFrame, counts: DataFrame) -> Staged:
    """Return every group with its ``vocabulary`` size and its smoothed ``total`` and ``lang_total``."""
    zero_counts = texts.select(
        *_GROUP_KEY, lit(0).alias("count"), lit(False).alias("is_first")
    )
    group_counts = store(
        counts.select(*zero_counts.columns)
        .union(zero_counts)
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("count").alias("count"), count_if("is_first").alias("terms"))
    )
    lang_totals = group_counts.groupBy("lang").agg(
        F.sum("terms").alias("vocabulary"),
        F.sum(col("count") + col("terms")).alias("lang_total"),
    )
    total = (col("count") + col("vocabulary")).alias("total")
    joined = lookup_join(group_counts, lang_totals, ["lang"], spread_by=["source"])
    return stage(joined.select(*_GROUP_KEY, "vocabulary", total, "lang_total"))


def _compute_term_costs(counts_with_totals: DataFrame) -> DataFrame:
    def smoothed_probability(count_col: str, total_col: str) -> Column:
        # Fall back to slower decimal division only on overflow, which takes a count of many billions.
        long_expr = f"try_multiply({count_col} + 1, {SHARE_SCALE}) div {total_col}"
        decimal_expr = (
            f"(CAST({count_col} + 1 AS decimal(20)) * {SHARE_SCALE}) div {total_col}"
        )
        return expr(f"1 + coalesce({long_expr}, {decimal_expr})")

    probabilities = counts_with_totals.withColumns(
        {
            "p": smoothed_probability("count", "total"),
            "q": smoothed_probability("lang_count", "lang_total"),
        }
    )
    return probabilities.where("p > q").selectExpr(
        *_GROUP_KEY, "term AS item", "(p - q) * (p - q) div q AS value"
    )


def _compute_pair_costs(
    counts_with_totals: DataFrame,
    group_totals: DataFrame,
    config: AuditConfig,
    num_partitions: int,
) -> DataFrame:
    """Sum pairwise costs over tiles (one term segment by two source blocks). Tiles include groups with no counts."""
    block_counts = group_totals.groupBy("lang").agg(
        ceil(count("*") / config.block_sources).alias("blocks")
    )
    num_segments = greatest(ceil(col("vocabulary") / config.segment_terms), lit(1))
    term_rows = counts_with_totals.select(
        *_GROUP_KEY,
        "term",
        "count",
        pmod(xxhash64("term"), num_segments).alias("segment"),
    )
    group_rows = group_totals.drop("lang_total").withColumn(
        "segment", explode(sequence(lit(0), num_segments - 1))
    )
    tile_key = ["lang", "segment", "low", "high"]
    tiled = (
        lookup_join(
            term_rows.unionByName(group_rows, allowMissingColumns=True),
            block_counts,
            ["lang"],
            spread_by=["segment"],
        )
        .withColumn("block", pmod(xxhash64("source"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
        .repartition(num_partitions, *tile_key)
    )
    tile_costs = tiled.groupBy(*tile_key).applyInArrow(
        _compute_tile_costs, "lang string, source string, item string, value long"
    )
    return tile_costs.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _compute_tile_costs(tile: pa.Table) -> pa.Table:
    """Compute the partial pairwise costs for one tile.

    Segment 0 adds a baseline cost that treats every vocabulary term as absent from both groups.
    Each segment then adds the correction for its actual counts.
    """
    group_rows = tile.filter(tile["term"].is_null()).combine_chunks()
    term_rows = tile.filter(tile["term"].is_valid())
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(group_rows), len(terms.dictionary)), np.int64)
    group_indices = pc.index_in(term_rows["source"], group_rows["source"]).to_numpy()
    counts[group_indices, terms.indices.to_numpy()] = term_rows["count"].to_numpy()
    # Sort terms by frequency so that rare terms are adjacent and most of their subtrees can be shared.
    forest = CountForest.of(counts[:, np.argsort(-counts.sum(axis=0), kind="stable")])

    groups = group_rows.to_pylist()
    scaled_counts = (forest.leaf_counts.astype(object) + 1) * SHARE_SCALE
    probabilities = [
        1
        + np.minimum(scaled_counts // max(group["total"], 1), SHARE_SCALE).astype(
            np.int64
        )
        for group in groups
    ]

    def build_cost_row(
        p_idx: int,
        q_idx: int,
        p_leaves: np.ndarray,
        q_leaves: np.ndarray,
        frequencies: np.ndarray,
    ) -> dict:
        group = groups[p_idx]
        baseline_cost = _chi_square_cost(
            probabilities[p_idx][0], probabilities[q_idx][0]
        )
        cost = (
            _chi_square_cost(
                probabilities[p_idx][p_leaves], probabilities[q_idx][q_leaves]
            )
            - baseline_cost
        ) @ frequencies
        cost += baseline_cost * group["vocabulary"] * (group["segment"] == 0)
        return {
            "lang": group["lang"],
            "source": group["source"],
            "item": groups[q_idx]["source"],
            "value": cost,
        }

    cost_rows = []
    for i, j in combinations(range(len(groups)), 2):
        if {groups[i]["block"], groups[j]["block"]} == {
            groups[i]["low"],
            groups[i]["high"],
        }:
            leaves_i, leaves_j, frequencies = forest.meetings(i, j)
            cost_rows += build_cost_row(
                i, j, leaves_i, leaves_j, frequencies
            ), build_cost_row(j, i, leaves_j, leaves_i, frequencies)
    return pa.Table.from_pylist(cost_rows, _COSTS_SCHEMA)


def _chi_square_cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_costs(costs: DataFrame, part: str) -> DataFrame:
    """Rank costs within each group. If the rank is limited, Spark applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(desc("value"), "item")
    )
    return costs.select(
        *_GROUP_KEY, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
