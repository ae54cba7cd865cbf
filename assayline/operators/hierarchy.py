"""Validate that every node in a parent-child hierarchy reaches a root."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import column_named
from assayline.operators.lookup import LookupTable
from assayline.session import get_shuffle_partitions


def resolve_ancestry(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Traverse each key's ancestor chain to its end. Duplicate keys use their minimum parent.

    ``status`` is ``rooted``, ``dangling`` (a parent is missing) or ``cyclic``. ``end_id`` is the root or the missing
    parent, and ``depth`` is the number of edges to it. Pointer jumping doubles the distance covered in each iteration,
    so a chain of n edges takes about log2(n) iterations.
    """
    grouped_nodes = df.filter(column_named(key).isNotNull()).groupBy(
        column_named(key).alias("node")
    )
    is_root = F.col("parent").isNull()
    paths_df = grouped_nodes.agg(F.min(column_named(parent)).alias("parent")).select(
        "node",
        F.when(is_root, "rooted").alias("status"),
        F.coalesce("parent", "node").alias("end_id"),
        (~is_root).cast("bigint").alias("depth"),
    )

    is_unresolved = F.col("status").isNull()
    prev_unresolved_count = None
    while True:
        path_lookup = LookupTable(paths_df, ["node"], open=F.count_if(is_unresolved))
        # Each iteration resolves at least the shortest remaining acyclic path. No progress means the rest are cyclic.
        if path_lookup.measures["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = path_lookup.measures["open"]
        paths_df = path_lookup.frame.filter(~is_unresolved).union(
            _extend_paths(path_lookup.frame.filter(is_unresolved), path_lookup)
        )
        # A union sums its inputs' partition counts, so coalesce to keep the count from doubling every iteration.
        paths_df = paths_df.coalesce(get_shuffle_partitions(df.sparkSession))

    return path_lookup.frame.select(
        F.col("node").alias(key),
        F.coalesce("status", F.lit("cyclic")).alias("status"),
        F.when(~is_unresolved, F.col("end_id")).alias("end_id"),
        F.when(~is_unresolved, F.col("depth")).cast("int").alias("depth"),
    )


def _extend_paths(unresolved_df: DataFrame, path_lookup: LookupTable) -> DataFrame:
    """Extend each unresolved path with the known path of its end node."""
    frontier_df = unresolved_df.select("node", "end_id", "depth").toDF(
        "start", "node", "walked"
    )
    return path_lookup.join(frontier_df, "left").select(
        F.col("start").alias("node"),
        F.when(F.col("depth").isNull(), "dangling")
        .otherwise(F.col("status"))
        .alias("status"),
        F.coalesce("end_id", "node").alias("end_id"),
        (F.col("walked") + F.coalesce("depth", F.lit(0))).alias("depth"),
    )
