import pytest
from pyspark.sql import functions as F

from assayline.llm import queries
from assayline.llm.frames import (
    skew_join_aggregate,
    sample_labelled_texts,
    sample_texts,
)
from assayline.session import settings
from tests.support import assert_rows


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    with_duplicates_df = docs.union(docs.withColumn("text", F.lit("7"))).repartition(7)
    assert_rows(
        sample_texts(with_duplicates_df, 100),
        docs.orderBy(F.xxhash64("text")).select("text").take(100),
    )
    assert (
        sample_labelled_texts(
            docs, docs.withColumn("quality", F.lit(1)), "quality", 100
        ).count()
        == 100
    )


def test_skew_join_aggregate_splits_hot_key(spark, as_if_large):
    skewed_df = spark.range(90_000, numPartitions=30).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*").alias("rows"), F.max("id"))
            .collect()
        )
    assert sum(partition.rows for partition in partition_stats) == 90_000
    assert max(partition.rows for partition in partition_stats) < 20_000


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.bpe_round_trip, queries.archive_round_trip],
)
def test_recomputes_results_after_shuffle_output_loss(
    spark, small_tables, as_if_large, query
):
    result_df = query(spark, small_tables)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected
    assert_rows(result_df, expected)
