"""Reports on the difference log: changes between runs, how long differences last, and their likely causes."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.expressions import column_named
from assayline.functions.text import NULL_LIKE, WHITESPACE, normalize_text
from assayline.operators.alerts import RUN_KEY_COLUMNS
from assayline.operators.lookup import LookupTable
from assayline.operators.ordering import deduplicate_hot_keys
from assayline.session import get_shuffle_partitions

LOG_CELL_KEY = ["source", "object_id", "column_difference"]

# Sampling this fraction of the log is enough to detect rows with roughly 10,000 or more duplicates.
_SAMPLE_FRACTION = 0.001


def count_changes_between_runs(log_df: DataFrame) -> DataFrame:
    """Count each run's persisting, recurring, new and resolved cells relative to the previous run."""
    seen_before = F.col("seen_before")
    is_persisting = F.col("seen_before") == F.col("previous_checked")
    run_counts_df = (
        _get_cell_occurrences(log_df)
        .groupBy(*RUN_KEY_COLUMNS, "previous_checked")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(is_persisting).alias("persisting"),
            F.count_if(~is_persisting).alias("recurring"),
            F.count_if(seen_before.isNull()).alias("first_time"),
        )
    )
    previous_cell_count = F.lag("cell_count", default=0).over(
        Window.partitionBy("source").orderBy("timestamp_checked")
    )
    return run_counts_df.withColumn(
        "resolved", previous_cell_count - F.col("persisting")
    )


def find_difference_episodes(log_df: DataFrame) -> DataFrame:
    """Group each cell's differences into episodes of consecutive runs of its source (gaps and islands)."""
    is_episode_start = F.coalesce(
        F.col("seen_before") != F.col("previous_checked"), F.lit(True)
    )
    return (
        _get_cell_occurrences(log_df)
        .withColumn(
            "episode", F.count_if(is_episode_start).over(_cell_history_window())
        )
        .groupBy(*LOG_CELL_KEY, "episode")
        .agg(
            F.min("timestamp_checked").alias("first_seen"),
            F.max("timestamp_checked").alias("last_seen"),
            F.count("*").alias("run_count"),
            F.max_by("next_checked", "timestamp_checked").alias("resolved_at"),
        )
        .withColumn("is_open", F.col("resolved_at").isNull())
        .drop("episode")
    )


def get_top_objects(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` objects per source by run count. Each task ranks its own partition first."""
    # The sets contain column names, so their size is bounded by the table's column count.
    per_run_df = log_df.groupBy(*RUN_KEY_COLUMNS, "object_id").agg(
        F.collect_set("column_difference").alias("columns")
    )
    object_stats_df = (
        per_run_df.select("*", F.posexplode("columns").alias("place", "column"))
        .groupBy("source", "object_id")
        .agg(
            F.count_if(F.col("place") == 0).alias("run_count"),
            F.count("*").alias("cell_count"),
            F.max("timestamp_checked").alias("last_seen"),
            F.array_join(F.sort_array(F.collect_set("column")), ",").alias(
                "column_names"
            ),
        )
    )
    rank_window = Window.partitionBy("source").orderBy(
        F.desc("run_count"), F.desc("cell_count"), "object_id"
    )
    ranked_df = object_stats_df.select(
        "source",
        F.row_number().over(rank_window).alias("rank"),
        *object_stats_df.columns[1:],
    )
    return ranked_df.filter(F.col("rank") <= limit)


def summarize_difference_causes(log_df: DataFrame) -> DataFrame:
    """Count distinct logged differences by column and likely cause, to separate data loss and noise from changes."""
    group_cols = ["source", "column_difference"]
    normalized_cols = {
        name: normalize_text(F.col(name)) for name in ("value_source", "value_target")
    }
    causes_df = (
        _deduplicate_with_run_counts(log_df)
        .withColumns(normalized_cols)
        .groupBy(
            *group_cols,
            _classify_cause(F.col("value_source"), F.col("value_target")).alias(
                "cause"
            ),
        )
        .agg(
            F.sum("_runs").alias("difference_count"),
            F.count_distinct("object_id").alias("object_count"),
        )
    )
    column_total = F.sum("difference_count").over(Window.partitionBy(*group_cols))
    return causes_df.withColumn("share", F.col("difference_count") / column_total)


def build_cell_register(log_df: DataFrame) -> DataFrame:
    """Return one record per logged cell, with its latest values. ``log_df`` may be a streaming DataFrame.

    Run timestamps are collected as a set per cell, so late-arriving and duplicate rows are counted correctly.
    """
    latest_record = F.max(F.struct("timestamp_checked", "value_source", "value_target"))
    return (
        log_df.groupBy(*LOG_CELL_KEY)
        .agg(
            F.collect_set("timestamp_checked").alias("runs"),
            latest_record.alias("newest"),
        )
        .select(
            *LOG_CELL_KEY,
            F.array_min("runs").alias("first_seen"),
            F.array_max("runs").alias("last_seen"),
            F.size("runs").cast("bigint").alias("run_count"),
            "newest.value_source",
            "newest.value_target",
        )
    )


def _cell_history_window():
    """Return a time-ordered window over a cell's occurrences: at most one per run, even if the log has duplicates."""
    return Window.partitionBy(*LOG_CELL_KEY).orderBy("timestamp_checked")


def _get_cell_occurrences(log_df: DataFrame) -> DataFrame:
    """Return one row per cell and run, with the source's adjacent runs and the cell's prior run (``seen_before``)."""
    run_window = Window.partitionBy("source").orderBy("timestamp_checked")
    adjacent_run_cols = {
        "previous_checked": F.lag("timestamp_checked").over(run_window),
        "next_checked": F.lead("timestamp_checked").over(run_window),
    }
    run_lookup = LookupTable(
        log_df.select(*RUN_KEY_COLUMNS).distinct().withColumns(adjacent_run_cols),
        RUN_KEY_COLUMNS,
    )
    occurrences_df = run_lookup.join(
        log_df.select(*LOG_CELL_KEY, "timestamp_checked").distinct()
    )
    return occurrences_df.withColumn(
        "seen_before", F.lag("timestamp_checked").over(_cell_history_window())
    )


def _deduplicate_with_run_counts(log_df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except the timestamp, adding the number of runs that logged each row as ``_runs``.

    The values are part of the partition key, so a cell with many distinct differences is spread across tasks.
    """
    leading_cols = ["source", "column_difference"]
    dedup_keys = [
        *map(
            column_named,
            leading_cols + log_df.drop(*leading_cols, "timestamp_checked").columns,
        )
    ]
    dedup_window = Window.partitionBy(*dedup_keys).orderBy("timestamp_checked")
    reduced_df = deduplicate_hot_keys(
        log_df,
        log_df.sample(_SAMPLE_FRACTION, seed=0),
        ["object_id", "timestamp_checked"],
    )
    # Sorted rows compress far better in the shuffle. Spark would then coalesce partitions into larger tasks, so set
    # the partition count explicitly, and double it because a task holds its sorted rows while aggregating them.
    return (
        reduced_df.sortWithinPartitions(*dedup_keys)
        .repartition(2 * get_shuffle_partitions(log_df.sparkSession), *dedup_keys)
        .withColumns(
            {
                "_runs": F.dense_rank().over(dedup_window),
                "_is_last": F.lead(F.lit(1)).over(dedup_window).isNull(),
            }
        )
        .filter("_is_last")
    )


def _classify_cause(source: Column, target: Column) -> Column:
    def remove_whitespace(text: Column) -> Column:
        return F.regexp_replace(text, f"[{re.escape(WHITESPACE)}]", "")

    return (
        F.when(source.isin(*NULL_LIKE), "source_missing")
        .when(target.isin(*NULL_LIKE), "target_missing")
        .when(_normalize_decimal(source) == _normalize_decimal(target), "same_number")
        .when(remove_whitespace(source) == remove_whitespace(target), "spacing")
        .when(source.startswith(target), "truncated")
        .otherwise("other")
    )


def _normalize_decimal(text: Column) -> Column:
    """Canonicalize a plain decimal string of any length by stripping redundant zeros. Return null for other text."""
    with_point = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".")))
    digits = F.btrim(with_point, F.lit("-0"))
    signed = F.when(
        text.startswith("-") & (digits != "."), F.concat(F.lit("-"), digits)
    ).otherwise(digits)
    return F.when(text.rlike(r"^-?[0-9]++(\.[0-9]++)?\z"), signed)
