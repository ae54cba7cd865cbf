"""Near-duplicate clustering, using Order MinHash to find candidates and banded alignment to verify them.

Exact duplicates are first collapsed into one *node*. Nodes that share a sketch fall into the same *bucket*, and the
clusters are the connected components of all verified edges within buckets. Bucket size is not capped, but the full
set of candidate pairs is never materialized:

1. A bucket's centre is the member with the most bucket collisions overall. Each node is aligned with the centre it
   collides with most often, which resolves most clusters in one linear pass.
2. Members of hot buckets that share too few shingles with other clusters are pruned. This empties buckets of
   unrelated documents that only share boilerplate.
3. Members outside a hot bucket's largest cluster are each compared with one block of that cluster. This repeats for
   as long as each iteration resolves enough of them.
4. The remaining unconnected members are compared with their entire bucket, in tiles of two bounded-size blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.arrays import batch_by_size
from assayline.llm.components import connected_components
from assayline.llm.frames import (
    BLOCK_BYTES,
    with_text_annotations,
    doc_id,
    skew_join_aggregate,
    map_rows,
    compress_texts,
    row_key,
    make_text_decompressor,
    unique_column_name,
)
from assayline.llm.order_minhash import OrderMinHash, encode_word_sequences
from assayline.sources.scratch import store, store_with_metric

_EDGE_SCHEMA = "node long, label long"
# Fixed overhead added to each node's word count, so that a block is bounded in both nodes and words.
_NODE_LOAD = 1024
_HOT_BUCKET_BLOCKS = 4


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), block_words: int = 1 << 18
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    ``kept`` marks the cluster's representative, whose id is the ``class_id``. ``block_words`` bounds the memory used
    by each comparison step and does not affect the clusters.

    Null texts and texts with no words form one cluster, and long texts are not truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, method, block_words).drop("key")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash(), block_words: int = 1 << 18
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each cluster found by :func:`cluster_near_duplicates`."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    representative_keys = (
        _assign_clusters(docs, method, block_words)
        .filter("kept")
        .select(F.col("key").alias(key_col))
    )
    representatives = docs.withColumn(key_col, row_key()).join(
        store(representative_keys), key_col, "left_semi"
    )
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return (
        representatives.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, block_words: int
) -> DataFrame:
    keyed_docs = docs.select(doc_id(), row_key().alias("key"), "text")
    signatures = store(
        with_text_annotations(
            keyed_docs, method.describe, "digest binary, buckets array<long>"
        ).drop("text")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    texts = store(
        signatures.groupBy("digest").agg(
            F.min(sort_key).alias("first"), F.first("buckets").alias("buckets")
        )
    )
    texts = texts.withColumn("node", F.col("first.key"))

    labels = _EdgeFinder(
        _find_candidates(texts, keyed_docs), method, block_words
    ).components()
    labelled = _with_labels(texts.drop("buckets"), labels)
    representatives = labelled.groupBy("label").agg(F.min("first").alias("head"))
    clusters = skew_join_aggregate(
        labelled.select("digest", "label"), representatives, "label"
    ).drop("label")
    return signatures.join(clusters, "digest").select(
        "doc_id",
        "key",
        F.col("head.doc_id").alias("class_id"),
        (F.col("key") == F.col("head.key")).alias("kept"),
    )


def _find_candidates(texts: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their shared buckets, those buckets' total size and word hashes."""
    members = texts.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    collisions = skew_join_aggregate(members, shared_buckets, "bucket").groupBy("node")
    nodes = store(
        collisions.agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    compressed = (
        compress_texts(keyed_docs)
        .select(F.col("key").alias("node"), "packed")
        .join(nodes, "node")
    )
    schema = (
        "node long, buckets array<long>, centrality long, length long, words binary"
    )
    return store(
        map_rows(compressed.dropDuplicates(["node"]), _with_word_hashes, schema)
    )


def _with_word_hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
    decompress = make_text_decompressor()
    decompressed = (
        (decompress(compressed), node, buckets, centrality)
        for node, compressed, buckets, centrality in rows
    )
    for block in batch_by_size(decompressed, BLOCK_BYTES, lambda row: len(row[0])):
        for row, words in zip(
            block, encode_word_sequences([row[0] for row in block]), strict=True
        ):
            yield *row[1:], len(words) // 4, words


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds edges among ``nodes``. A *member* is a (node, bucket) pair, labelled with the id of a connected node."""

    nodes: DataFrame
    method: OrderMinHash
    block_words: int

    def components(self) -> DataFrame:
        load = (F.col("length") + _NODE_LOAD).alias("load")
        members = self.nodes.select(
            "node", load, "centrality", F.explode("buckets").alias("bucket")
        )
        edges = store(self._links_to_centres(members))
        members, n_unresolved = self._unsettled(_with_labels(members, edges))
        if n_unresolved:
            members, n_unresolved = self._unsettled(self._without_loners(members))
        for iteration in count():
            if not n_unresolved:
                break
            new_edges = store(
                self._links_in_tiles(
                    members.filter("crowded"), iteration, exhaustive=False
                )
            )
            edges = connected_components(edges.union(new_edges))
            prev_unresolved = n_unresolved
            members, n_unresolved = self._unsettled(
                _with_labels(members.drop("label"), edges)
            )
            if n_unresolved > prev_unresolved * 0.75:
                break
        return connected_components(
            edges.union(
                store(self._links_in_tiles(members, iteration, exhaustive=True))
            )
        )

    def _links_to_centres(self, members: DataFrame) -> DataFrame:
        centres = members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("centre")
        )
        collisions = skew_join_aggregate(members, centres, "bucket").filter(
            F.col("node") != F.col("centre.node")
        )
        top_centre = F.max(F.struct("count", "centre"))["centre"]["node"].alias("label")
        assignments = (
            collisions.groupBy("node", "centre").count().groupBy("node").agg(top_centre)
        )
        words = self.nodes.select("node", "words")
        pairs = assignments.join(words, "node").join(
            words.toDF("label", "centre_words"), "label"
        )
        return map_rows(
            pairs.select("node", "label", "words", "centre_words"),
            partial(_verify_pairs, self.method),
            _EDGE_SCHEMA,
        )

    def _unsettled(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the members of buckets with multiple labels, and the number of unresolved members in hot buckets.

        Members of a bucket's largest cluster by load are flagged ``inside`` and span ``inner`` blocks. The rest are
        unresolved and span ``outer`` blocks. Buckets with identical members are deduplicated.
        """
        members = members.select("bucket", "node", "label", "load")
        clusters = members.groupBy("bucket", "label").agg(
            F.sum("load").alias("load"), F.bit_xor("node").alias("roster")
        )
        buckets = clusters.groupBy("bucket").agg(
            F.max(F.struct("load", "label")).alias("largest"),
            F.sum("load").alias("total"),
            F.bit_xor("roster").alias("roster"),
        )
        multi_label_buckets = buckets.filter(
            F.col("total") > F.col("largest.load")
        ).groupBy("roster")
        distinct_buckets = multi_label_buckets.agg(
            F.min(F.struct("bucket", "largest", "total")).alias("plan")
        ).select("plan.*")
        n_outer = F.ceil((F.col("total") - F.col("largest.load")) / self.block_words)
        annotated_members = members.join(distinct_buckets, "bucket").select(
            *members.columns,
            (F.col("label") == F.col("largest.label")).alias("inside"),
            F.ceil(F.col("largest.load") / self.block_words).alias("inner"),
            n_outer.alias("outer"),
            (n_outer > _HOT_BUCKET_BLOCKS).alias("crowded"),
        )
        return store_with_metric(
            annotated_members, F.count_if(F.col("crowded") & ~F.col("inside"))
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune nodes from hot buckets if they share too few shingles with those buckets' other clusters combined."""
        hot_nodes = (
            members.filter("crowded")
            .select("node", "label")
            .distinct()
            .join(self.nodes, "node")
        )
        schema = "node long, label long, needed int, shingles array<long>"
        shingled = map_rows(
            hot_nodes.select("node", "label", "words"),
            partial(_shingle_nodes, self.method),
            schema,
        )
        node_shingles = store(shingled).select(
            "node", "label", "needed", F.explode("shingles").alias("shingle")
        )
        shared_shingles = (
            node_shingles.groupBy("shingle")
            .agg((F.min("label") < F.max("label")).alias("shared"))
            .filter("shared")
        )
        overlaps = (
            skew_join_aggregate(node_shingles, shared_shingles, "shingle")
            .groupBy("node", "needed")
            .count()
        )
        candidates = members.filter("crowded").join(
            overlaps.filter(F.col("count") >= F.col("needed")), "node", "left_semi"
        )
        return store(members.filter("NOT crowded").unionByName(candidates))

    def _links_in_tiles(
        self, members: DataFrame, iteration: int, exhaustive: bool
    ) -> DataFrame:
        """Compare each outer block with every later block if ``exhaustive``, otherwise with one inner block."""
        is_inside = F.col("inside")
        n_inner = F.col("inner")
        n_outer = F.col("outer")
        member_hash = F.xxhash64("node", "bucket", F.lit(iteration))
        block = F.when(is_inside, n_outer + F.pmod(member_hash, n_inner)).otherwise(
            F.pmod(member_hash, n_outer)
        )
        if exhaustive:
            paired_blocks = F.array_remove(
                _range_array(
                    F.lit(0), F.when(is_inside, n_outer).otherwise(n_outer + n_inner)
                ),
                block,
            )
        else:
            paired_blocks = F.when(
                is_inside, _range_array(block - n_outer, n_outer, n_inner)
            ).otherwise(F.array(n_outer + block % n_inner))
        tiles = F.transform(
            paired_blocks,
            lambda b: F.xxhash64("bucket", F.least(block, b), F.greatest(block, b)),
        )
        node_tiles = members.groupBy("node", "label").agg(
            F.flatten(F.collect_list(tiles)).alias("tiles")
        )
        tile_members = node_tiles.join(self.nodes, "node").select(
            F.explode("tiles").alias("tile"), "label", "words"
        )
        sorted_members = tile_members.repartition("tile").sortWithinPartitions(
            "tile", "label", "words"
        )
        return map_rows(
            sorted_members, partial(_find_tile_edges, self.method), _EDGE_SCHEMA
        )


def _range_array(start: Column, end: Column, step: Column | int = 1) -> Column:
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step))).otherwise(
        F.array()
    )


def _verify_pairs(method: OrderMinHash, pairs: Iterator[tuple]) -> Iterator[tuple]:
    for node, label, words, centre_words in pairs:
        if any(
            method.spanning_links(
                [method.shingles(words), method.shingles(centre_words)], [node, label]
            )
        ):
            yield node, label


def _shingle_nodes(method: OrderMinHash, nodes: Iterator[tuple]) -> Iterator[tuple]:
    for node, label, words in nodes:
        shingles = method.shingles(words)
        yield node, label, len(shingles) - method.allowed_edits(
            len(shingles)
        ), shingles.view(np.int64)


def _find_tile_edges(method: OrderMinHash, seats: Iterator[tuple]) -> Iterator[tuple]:
    for _, tile_rows in groupby(seats, itemgetter(0)):
        _, labels, words = zip(*tile_rows, strict=True)
        if len(set(labels)) > 1:
            yield from method.spanning_links(list(map(method.shingles, words)), labels)
