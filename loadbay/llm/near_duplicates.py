"""Near-duplicate clustering by weighted Jaccard similarity, using BagMinHash, LSH banding and exact verification.

Two texts are joined by an edge if they share an LSH band and the similarity of their shingle multisets meets
the threshold. Clusters are the connected components. Buckets are never capped or exploded into all pairs:

1. Deduplicate identical texts into a single node.
2. Verify each bucket's members against a pivot, its shortest member. This resolves a group of
   duplicates of any size in linear time.
3. In buckets that still span several clusters, prune members that share too few shingles with other
   clusters to match a text of the sizes in that bucket. This resolves texts that only have a passage
   in common, and groups whose members all fall just below the threshold.
4. Verify the remaining members against the bucket's most representative member.
5. Compare the rest exhaustively in tiles of bounded size, emitting only spanning edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from loadbay.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from loadbay.llm.batches import list_array, sizes_to_offsets, slice_batches
from loadbay.llm.columns import unique_column_name, text_or_empty
from loadbay.llm.components import connected_components
from loadbay.llm.scratch import store, store_with_count
from loadbay.plans.evaluation import estimate_task_count, use_all_cores

_EDGES_SCHEMA = "a long, b long"
_SKETCH_COLUMNS = ["doc_id", "digest", "shingles", "bands"]
_SLICE_BYTES = 1 << 20

# Floating-point tolerance, so a similarity exactly at the threshold still matches.
_EPSILON = 1e-12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. The default bands give a false-negative rate of 3e-6 at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 200_000

    def links(self, overlap, size, other_size):
        return overlap >= (self.threshold - _EPSILON) * (size + other_size - overlap)


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in the cluster) and ``class_size`` for every row.

    Words are compared without normalisation. A text shorter than a shingle counts as one shingle. A text
    without words matches only its exact duplicates, and null is treated as empty. Duplicate rows each count
    as a cluster member. Null ids count towards the size, but ``class_id`` is null only if every id in the
    cluster is null. Very long texts are sketched and verified without truncation; signature size is fixed.
    """
    assignments_df = _assign_clusters(docs, config)
    clusters_df = store(
        assignments_df.groupBy("label").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("class_size")
        )
    )
    return assignments_df.join(clusters_df, "label").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster, the one whose id is ``class_id``.

    The output has the same columns as the input.
    """
    join_key = unique_column_name(docs, "key")
    row_key = struct("doc_id", "digest")
    min_row_key = F.min(struct(col("doc_id").isNull(), row_key.alias("identity")))[
        "identity"
    ]
    canonical_keys_df = store(
        _assign_clusters(docs, config)
        .groupBy("label")
        .agg(min_row_key.alias(join_key))
        .select(join_key)
    )
    keyed_df = docs.withColumn(
        join_key, struct("doc_id", _text_digest().alias("digest"))
    )
    return (
        keyed_df.join(_disable_broadcast(canonical_keys_df), join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting, so small test runs use the same plan as large runs."""
    return df.hint("merge")


def _assign_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return ``doc_id``, ``digest`` and the cluster ``label`` for every row."""
    texts_df = docs.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
    )
    sketches_df = store(_compute_sketches(use_all_cores(texts_df), config))
    deduplicated_df = sketches_df.drop("doc_id").dropDuplicates(["digest"])
    nodes_df = store(deduplicated_df.withColumn("node", monotonically_increasing_id()))

    bands_df = nodes_df.select("node", "shingles", explode("bands").alias("band"))
    pivots_df = bands_df.groupBy("band").agg(
        min_by("node", "shingles").alias("pivot"), count("*").alias("size")
    )
    buckets_df = store(
        bands_df.join(
            _disable_broadcast(store(pivots_df.where("size > 1"))), "band"
        ).drop("size")
    )

    candidate_nodes_df = nodes_df.select("node", "digest").join(
        buckets_df, "node", "left_semi"
    )
    node_texts_df = texts_df.join(
        _disable_broadcast(store(candidate_nodes_df)), "digest"
    ).select("node", "text")
    candidate_texts_df = _disable_broadcast(
        store(node_texts_df.dropDuplicates(["node"]))
    )

    non_pivots_df = buckets_df.where("node <> pivot")
    roots_df = connected_components(
        _find_pivot_edges(non_pivots_df, candidate_texts_df, config)
    )
    unresolved_df, unresolved_count = store_with_count(
        _filter_multi_cluster_buckets(
            store(_with_cluster_labels(non_pivots_df.drop("pivot"), roots_df))
        )
    )
    if unresolved_count:
        remaining_df = _prune_candidates(unresolved_df, candidate_texts_df, config)
        representative = max_by(
            struct(col("node").alias("pivot"), col("label").alias("pivot_label")),
            "share",
        )
        representatives_df = store(
            remaining_df.groupBy("band")
            .agg(representative.alias("typical"))
            .select("band", "typical.*")
        )
        non_pivots_df = store(
            remaining_df.join(representatives_df, "band").where("node <> pivot")
        )
        roots_df = connected_components(
            _find_pivot_edges(
                non_pivots_df.where("label <> pivot_label"), candidate_texts_df, config
            ).union(roots_df)
        )
        relabelled_df = store(
            _with_cluster_labels(
                non_pivots_df.select("band", "node", "shingles"), roots_df
            )
        )
        unresolved_df, unresolved_count = store_with_count(
            _filter_multi_cluster_buckets(relabelled_df)
        )
    if unresolved_count:
        roots_df = connected_components(
            _tile_links(unresolved_df, candidate_texts_df, config).union(roots_df)
        )

    labels_df = store(_with_cluster_labels(nodes_df.select("node", "digest"), roots_df))
    return store(
        sketches_df.join(labels_df, "digest").select("doc_id", "digest", "label")
    )


def _compute_sketches(texts_df: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            bags = Bags.of_shingles(batch["text"], config.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(bags, config.bands * config.band_rows), config.bands
            )
            non_empty = bags.totals > 0
            bands = list_array(
                sizes_to_offsets(non_empty * config.bands), band_keys[non_empty].ravel()
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["digest"], pa.array(bags.totals), bands],
                _SKETCH_COLUMNS,
            )

    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        sketch_batches,
        f"doc_id {id_type}, digest binary, shingles long, bands array<long>",
    )


def _with_cluster_labels(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    return (
        rows.join(roots_df, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    multi_cluster_df = (
        members.groupBy("band")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .where("mixed")
    )
    return members.join(store(multi_cluster_df.select("band")), "band")


def _find_pivot_edges(
    members: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A pivot has no more shingles than its members, so slicing on member text bounds the batch size.
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            member_bags, pivot_bags = (
                Bags.of_shingles(batch[column], config.shingle_words)
                for column in ("text", "pivot_text")
            )
            overlap = np.array(
                [member_bags.overlap(row, pivot_bags, row) for row in range(len(batch))]
            )
            matches = batch.filter(
                config.links(overlap, member_bags.totals, pivot_bags.totals)
            )
            yield pa.record_batch({"a": matches["node"], "b": matches["pivot"]})

    pairs_df = members.select("node", "pivot").distinct().join(texts_df, "node")
    return pairs_df.join(texts_df.toDF("pivot", "pivot_text"), "pivot").mapInArrow(
        verify_pairs, _EDGES_SCHEMA
    )


def _prune_candidates(
    members: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Keep the members that could still match another cluster.

    Adds ``share``, the fraction of a member's shingles that also occur in other clusters. This is an upper
    bound on its overlap, and any match is at least as long as the shortest remaining member of the bucket.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            bags = Bags.of_shingles(batch["text"], config.shingle_words)
            exploded = batch.select(["node", "label"]).take(bags.owners)
            fractions = pa.array(bags.weights / bags.totals[bags.owners])
            yield exploded.append_column(
                "shingle", pa.array(bags.elements.view(np.int64))
            ).append_column("share", fractions)

    labelled_df = members.select("node", "label").distinct().join(texts_df, "node")
    shingles_df = store(
        labelled_df.mapInArrow(
            explode_shingles, "node long, label long, shingle long, share double"
        )
    )
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("shared"))
        .where("shared")
    )
    cross_cluster_df = shingles_df.join(
        _disable_broadcast(store(shared_shingles_df.select("shingle"))), "shingle"
    )
    fractions_df = cross_cluster_df.groupBy("node").agg(F.sum("share").alias("share"))
    max_overlap_ratio = col("share") + 1e-6
    size = col("shingles")
    candidates_df = store(
        members.join(
            store(fractions_df.where(max_overlap_ratio >= config.threshold)), "node"
        )
    )
    min_sizes_df = store(
        candidates_df.groupBy("band").agg(F.min("shingles").alias("shortest"))
    )
    return store(
        candidates_df.join(min_sizes_df, "band").where(
            config.links(max_overlap_ratio * size, size, col("shortest"))
        )
    )


def _tile_links(
    members: DataFrame, texts_df: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find edges by hash-partitioning each bucket into bounded blocks and comparing each pair of blocks as a tile.

    The bucket's largest cluster is already connected, so its blocks are paired only with those of other clusters.
    A tile compares all of its members, so a bucket of typical size needs only one tile.
    """
    cluster_sizes_df = members.groupBy("band", "label").agg(
        F.sum("shingles").alias("shingles")
    )
    block_counts_df = cluster_sizes_df.groupBy("band").agg(
        max_by("label", "shingles").alias("largest"),
        ceil((F.sum("shingles") - F.max("shingles")) / config.block_shingles).alias(
            "open_blocks"
        ),
        ceil(F.max("shingles") / config.block_shingles).alias("settled_blocks"),
    )
    num_other_blocks, num_largest_blocks, block, paired_block = map(
        col, ("open_blocks", "settled_blocks", "block", "partner")
    )
    in_largest = col("label") == col("largest")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest, num_other_blocks + pmod(node_hash, num_largest_blocks)
    ).otherwise(pmod(node_hash, num_other_blocks))
    paired_block_ids = sequence(
        lit(0), num_other_blocks + when(in_largest, 0).otherwise(num_largest_blocks) - 1
    )
    tiles_df = (
        members.join(store(block_counts_df), "band")
        .withColumn("block", block_id)
        .withColumn("partner", explode(array_remove(paired_block_ids, block)))
        .groupBy("band", least(block, paired_block), greatest(block, paired_block))
        .agg(sort_array(collect_list(struct("label", "node"))).alias("members"))
        .where(col("members")[0]["label"] != element_at("members", -1)["label"])
        .select("members")
        .distinct()
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        _, cluster_ids, counts = np.unique(
            tile["label"], return_inverse=True, return_counts=True
        )
        # Sort the largest cluster last so the outer comparison loop can skip all of its members.
        sorted_tile = tile.take(np.lexsort((cluster_ids, counts[cluster_ids])))
        return _find_spanning_edges(
            sorted_tile.combine_chunks().to_batches()[0], config
        )

    indexed_tiles_df = store(
        tiles_df.select(monotonically_increasing_id().alias("tile"), "members")
    )
    tile_texts_df = indexed_tiles_df.select("tile", inline("members")).join(
        texts_df, "node"
    )
    return (
        tile_texts_df.repartition(estimate_task_count(texts_df.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, _EDGES_SCHEMA)
    )


def _find_spanning_edges(tile: pa.RecordBatch, config: NearDuplicateConfig) -> pa.Table:
    """Return a spanning forest of verified edges that connects the tile's clusters just as all its edges would."""
    bags = Bags.of_shingles(tile["text"], config.shingle_words)
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    totals = bags.totals
    unique_shingles, codes = np.unique(bags.elements, return_inverse=True)
    edges = []
    for row in range(len(tile) - 1):
        if (labels[row + 1 :] == labels[row]).all():
            continue
        start, end = bags.offsets[row : row + 2]
        row_weights = np.zeros(len(unique_shingles), np.int64)
        row_weights[codes[start:end]] = bags.weights[start:end]
        overlap = np.add.reduceat(
            np.minimum(row_weights[codes[end:]], bags.weights[end:]),
            bags.offsets[row + 1 : -1] - end,
        )
        for other_row in (
            row
            + 1
            + np.flatnonzero(config.links(overlap, totals[row], totals[row + 1 :]))
        ):
            if labels[other_row] != labels[row]:
                labels[labels == labels[other_row]] = labels[row]
                edges.append((nodes[row], nodes[other_row]))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
