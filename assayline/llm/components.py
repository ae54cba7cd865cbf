"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.frames import skew_join_aggregate, map_rows
from assayline.sources.scratch import store


def connected_components(links: DataFrame, links_per_task: int = 200_000) -> DataFrame:
    """Label each node with the smallest node in its component, given materialized (``node``, ``label``) edges.

    The smallest node of each component has no output row. Each task first contracts about ``links_per_task`` edges
    locally with union-find, which reduces the number of iterations over the full graph.
    """
    n_partitions = max(1, -(-links.count() // links_per_task))
    edges = store(
        map_rows(
            links.select("node", "label").repartition(n_partitions),
            _contract_edges,
            "node long, label long",
        )
    )
    while n_partitions > 1 and not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _contract_edges(links: Iterator[tuple]) -> Iterator[tuple]:
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for edge in links:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood. Edges point large to small."""
    min_labels = edges.groupBy(F.col("node").alias("label")).agg(
        F.min("label").alias("lowest")
    )
    joined = skew_join_aggregate(edges, min_labels, "label", "left")
    return joined.select(
        "node", F.coalesce("lowest", "label").alias("label")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join_aggregate(
        edges, edges.groupBy("node").agg(F.min("label").alias("lowest")), "node"
    )
    source_node = F.when(F.col("label") == F.col("lowest"), F.col("node")).otherwise(
        F.col("label")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("label")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one label and no labelled node is itself used as a label."""
    endpoints = edges.select("node", F.lit(True).alias("labelled")).union(
        edges.select("label", F.lit(False))
    )
    node_stats = endpoints.groupBy("node").agg(
        F.bool_or("labelled").alias("labelled"), F.count("*").alias("edges")
    )
    return node_stats.filter(F.col("labelled") & (F.col("edges") > 1)).isEmpty()
