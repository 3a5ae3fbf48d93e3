"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from loadbay.llm.scratch import store, store_with_count


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node.

    ``edges_df`` has two long columns. Edges are split into partitions of at most ``edges_per_task``,
    and each partition is contracted to star graphs. While more than one partition is needed, the
    alternating large-star and small-star operations of Kiveris et al. (2014) merge the stars in a
    logarithmic number of iterations. Each iteration is materialized and pre-aggregates by node, so
    a giant component does not cause a bottleneck.
    """
    edges, edge_count = store_with_count(edges_df.toDF("node", "root"))
    while True:
        num_partitions = math.ceil(edge_count / edges_per_task)
        if num_partitions <= 1:
            return store(_contract_partitions(edges.coalesce(1)))
        stars = store(_contract_partitions(edges.repartition(num_partitions)))
        if _has_converged(stars):
            return store(stars.distinct())
        edges, edge_count = store_with_count(_small_star(store(_large_star(stars))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return edges.join(store(min_neighbours), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = store(edges.groupBy("node").agg(F.min("root").alias("least")))
    return (
        edges.join(min_neighbours, "node")
        .select("root", "least")
        .union(min_neighbours)
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and no root has a parent. Roots are marked with self-loops."""
    edges_by_node = edges.union(edges.select("root", "root")).groupBy("node")
    return (
        edges_by_node.agg((F.min("root") < F.max("root")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        nodes, endpoints = np.unique(
            np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )

    return edges.mapInArrow(contract_partition, "node long, root long")
