"""Graph algorithms for part replacement chains and connected components of models that share parts.

In both, the number of iterations is logarithmic in the length of the longest chain. Every
iteration is materialized, so losing an executor only recomputes the current one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from loadbay.plans.joins import fits_broadcast, lookup_join
from loadbay.plans.staging import Staged, checkpoint, materialize, stage

# An iteration with one join doubles the distance covered. Broadcast joins are cheaper than
# materializing an iteration, so run this many joins per iteration when broadcasting.
_BROADCAST_JUMPS = 3


def resolve_links(links: DataFrame) -> Staged:
    """Resolve each ``node`` to its final ``target`` by pointer jumping, given one link per node.

    Returns node, target, hops and ``ended``, which is false if the path runs into a cycle.
    The shortest unresolved acyclic path always ends in the next iteration, so once an
    iteration resolves nothing, all remaining paths lead into cycles.
    """
    initial = links.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    paths = stage(initial, ended=count_if("ended"))
    while paths.metrics["ended"] < paths.count:
        next_hops = paths.select(
            target="node", further="target", more_hops="hops", ends_there="ended"
        )
        rows = paths.rows
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(next_hops) else 1):
            rows = lookup_join(rows, next_hops, ["target"], "left", ["node"]).select(
                "node",
                coalesce("further", "target").alias("target"),
                (col("hops") + coalesce("more_hops", lit(0))).alias("hops"),
                coalesce("ends_there", lit(True)).alias("ended"),
            )
        previous_paths = paths
        paths = stage(rows, materialize, ended=count_if("ended"))
        if paths.metrics["ended"] == previous_paths.metrics["ended"]:
            break
    return paths


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``target``, omitting that node itself.

    ``edges`` has the columns ``high`` and ``low``. Each iteration links every node to its smallest
    neighbour and contracts the resulting trees, which halves the node count within two iterations.
    """
    remaining_edges = stage(edges.where("high <> low").distinct())
    contractions = [remaining_edges.rows.toDF("node", "target").limit(0)]
    while remaining_edges.count:
        parents = remaining_edges.rows.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("target")
        )
        roots = resolve_links(parents)
        contractions.append(roots.rows.select("node", "target"))
        relabelled = remaining_edges.rows
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            endpoint_roots = roots.select("target", **{endpoint: "node"})
            relabelled = lookup_join(
                relabelled, endpoint_roots, [endpoint], "left", [other_endpoint]
            ).select(coalesce("target", endpoint).alias(endpoint), other_endpoint)
        endpoints = (
            greatest("high", "low").alias("high"),
            least("high", "low").alias("low"),
        )
        remaining_edges = stage(
            relabelled.where("high <> low").select(*endpoints).distinct(), materialize
        )
    return resolve_links(reduce(DataFrame.union, contractions)).rows.select(
        "node", "target"
    )


def resolve_replacement_chains(table: DataFrame) -> DataFrame:
    """Return each replaced part with its latest successor and the final part in its replacement chain."""
    latest_successor = F.max(struct("updatedat", "replacedby"))["replacedby"]
    successors = checkpoint(
        table.where(_is_non_empty("partnumber") & _is_non_empty("replacedby"))
        .groupBy("partnumber")
        .agg(latest_successor.alias("successor"))
    )
    paths = resolve_links(successors.toDF("node", "target")).rows
    is_resolved = col("ended")
    return successors.join(
        paths.withColumnRenamed("node", "partnumber"), "partnumber"
    ).select(
        "partnumber",
        "successor",
        when(is_resolved, col("target")).alias("final_part"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("endless"),
    )


def find_model_components(table: DataFrame) -> DataFrame:
    """Return each model's connected component, based on shared parts, and the component's size.

    The models that share a part are linked only to the smallest of them (the anchor), so a
    widely used part adds one edge per model rather than one per pair of models.
    """
    part_number = when(_is_non_empty("partnumber"), col("partnumber")).alias(
        "partnumber"
    )
    model_parts = materialize(
        table.where(_is_non_empty("model")).select("model", part_number).distinct()
    )
    parts = checkpoint(
        model_parts.dropna()
        .groupBy("partnumber")
        .agg(F.min("model").alias("anchor"), count("*").alias("holders"))
    )
    shared_parts = parts.where("holders > 1").select("partnumber", "anchor")
    edges = lookup_join(model_parts, shared_parts, ["partnumber"], spread_by=["model"])
    roots = find_connected_components(
        edges.select(col("model").alias("high"), col("anchor").alias("low"))
    )
    # Attribute each part to its anchor model so that it is counted only once.
    models = (
        model_parts.select("model", lit(0).alias("parts"))
        .union(parts.select("anchor", lit(1)))
        .groupBy("model")
        .agg(F.sum("parts").alias("parts"))
    )
    members = checkpoint(
        models.join(roots.withColumnRenamed("node", "model"), "model", "left").select(
            "model", coalesce("target", "model").alias("component"), "parts"
        )
    )
    component_sizes = members.groupBy("component").agg(
        count("*").alias("model_count"), F.sum("parts").alias("part_count")
    )
    members_with_sizes = lookup_join(
        members, component_sizes, ["component"], spread_by=["model"]
    )
    return members_with_sizes.select("model", "component", "model_count", "part_count")


def _is_non_empty(column_name: str) -> Column:
    return col(column_name) != ""
