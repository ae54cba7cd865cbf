"""Reports over the raw run logs of multiple tables. Duplicate records are always counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.expressions import percent
from assayline.functions.json_text import to_compact_json
from assayline.operators.ordering import (
    partition_by_range,
    plan_range_partitions,
    with_running_totals,
    deduplicate_hot_keys,
)
from assayline.operators.run_records import (
    RESULT_INDEX_COLUMNS,
    RULE_KEY,
    RUN_KEY,
    results,
    compute_run_totals,
    runs,
    select_runs,
    validations,
)
from assayline.session import materialize

_RUN_SORT_COLUMNS = ["run_time", "run_id"]


def get_evaluated_counts(raw: DataFrame) -> DataFrame:
    """Compare each validation's reported number of evaluated rules with its actual number of results."""
    reported_count = F.col("validation.statistics.evaluated_expectations")
    actual_count = F.coalesce(F.array_size("validation.results"), F.lit(0)).cast(
        "bigint"
    )
    return (
        validations(runs(raw))
        .select(
            *RUN_KEY,
            "validation_index",
            reported_count.alias("evaluated_expectations"),
            actual_count.alias("result_count"),
        )
        .distinct()
        .withColumn(
            "consistent",
            F.col("evaluated_expectations").eqNullSafe(F.col("result_count")),
        )
    )


def list_check_types(raw: DataFrame, which: str = "first") -> DataFrame:
    """Return the check types of one run per table, numbered in document order."""
    results_df = results(select_runs(raw, which)).filter(
        F.col("expectation_type").isNotNull()
    )
    # Each window partition contains the results of a single record.
    position = F.row_number().over(
        Window.partitionBy("table_name").orderBy(*RESULT_INDEX_COLUMNS)
    )
    return results_df.select(
        "table_name", position.alias("position"), "expectation_type"
    )


def group_results_by_type(raw: DataFrame, which: str = "first") -> DataFrame:
    """Collect the results of one run per table into a JSON array per check type. Record size bounds each group."""
    entry = F.format_string(
        '{"config":%s,"observed":%s,"runtime":%s,"success":%s}',
        "expectation_config",
        "observed_value",
        to_compact_json(F.col("written_time")),
        "success_status",
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(*RESULT_INDEX_COLUMNS, entry.alias("entry")))
    )["entry"]
    return (
        results(select_runs(raw, which))
        .groupBy("table_name", "expectation_type")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(~F.col("success_status")).alias("failed_count"),
            F.concat(F.lit("["), F.array_join(sorted_entries, ","), F.lit("]")).alias(
                "entries"
            ),
        )
    )


def compute_run_statistics(raw: DataFrame) -> DataFrame:
    """Recompute each run's statistics from its results and check them against its stored status."""
    evaluated = F.col("evaluated")
    successful = F.col("successful")
    return compute_run_totals(raw).select(
        *RUN_KEY,
        "run_time",
        "run_status",
        evaluated,
        successful,
        (evaluated - successful).alias("unsuccessful"),
        percent(successful, evaluated).alias("success_percent"),
        (evaluated == successful).alias("success"),
        ((evaluated == successful) == F.col("run_status")).alias("matches_status"),
    )


def get_rule_results(raw: DataFrame) -> DataFrame:
    """Return the results that have an expectation type and therefore belong to a rule."""
    return results(runs(raw)).filter(F.col("expectation_type").isNotNull())


def get_latest_rule_status(raw: DataFrame) -> DataFrame:
    """Return each rule's status and observed value from the latest run that includes it. ``raw`` may be a stream.

    Both aggregates use ``max``, so out-of-order and duplicate records cannot change the result.
    """
    latest_status = F.max(
        F.struct(*_RUN_SORT_COLUMNS, (~F.col("success_status")).alias("failed"))
    )
    latest_result = F.max(
        F.struct(*_RUN_SORT_COLUMNS, *RESULT_INDEX_COLUMNS, "observed_value")
    )
    return (
        get_rule_results(raw)
        .groupBy(*RULE_KEY)
        .agg(latest_status.alias("failure"), latest_result.alias("last"))
        .select(
            *RULE_KEY,
            "last.run_time",
            (~F.col("failure.failed")).alias("success"),
            "last.observed_value",
        )
    )


def rule_stability(raw: DataFrame) -> DataFrame:
    """Compute each rule's failure count, number of status changes, and longest and current failure streaks."""
    failed = F.col("failed")
    # Materialize because a range shuffle reads its input twice, which would fetch and sort all results again.
    status_streaks_df = materialize(_find_status_streaks(raw))
    # Gaps and islands: rows with the same running pass count are one passing streak and the failure streak after it.
    islands_df = (
        with_running_totals(
            status_streaks_df, RULE_KEY, ["span", "step"], passes=(~failed).cast("int")
        )
        .groupBy(*RULE_KEY, "passes")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum(F.when(failed, F.col("runs")).otherwise(0)).alias("streak"),
            F.max(F.when(failed, F.col("run_time"))).alias("last_failed_at"),
        )
    )
    current_streak = F.max_by("streak", "passes")
    # A failure streak has a status change at each end, except at the start or end of the history.
    open_ends = (F.min("passes") == 0).cast("int") + (current_streak > 0).cast("int")
    return islands_df.groupBy(*RULE_KEY).agg(
        F.sum("runs").alias("run_count"),
        F.sum("streak").alias("failed_runs"),
        (2 * F.count_if(F.col("streak") > 0) - open_ends).alias("flips"),
        F.max("streak").alias("longest_streak"),
        current_streak.alias("current_streak"),
        F.max("last_failed_at").alias("last_failed_at"),
    )


def suite_changes(raw: DataFrame) -> DataFrame:
    """Return the rules that were added, removed or reconfigured between consecutive runs of a table."""
    # A run's marker row has a null type. It sorts before the run's configs, so they share its sequence number.
    is_run = F.col("expectation_type").isNull()
    sort_cols = ["step", "expectation_type", "column_name"]
    numbered_df = with_running_totals(
        _get_runs_and_config_boundaries(raw),
        ["table_name"],
        sort_cols,
        cut_by="span",
        place=is_run.cast("int"),
    )
    runs_df = numbered_df.filter(is_run).select(*RUN_KEY, "run_time", "place")

    # A run's config is the "after" of its own comparison and the "before" of the next run's.
    before = F.col("config_before")
    after = F.col("config_after")
    offset = F.col("ahead")
    config_pairs_df = (
        numbered_df.filter(~is_run)
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .filter(F.when(offset == 0, F.col("begins")).otherwise(F.col("ends")))
        .groupBy(*RULE_KEY, (F.col("place") + offset).alias("place"))
        .agg(
            F.max(F.when(offset == 1, F.col("config"))).alias("config_before"),
            F.max(F.when(offset == 0, F.col("config"))).alias("config_after"),
        )
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        config_pairs_df.filter((F.col("place") > 1) & ~before.eqNullSafe(after))
        .join(runs_df, ["table_name", "place"])
        .select(
            *RUN_KEY,
            "expectation_type",
            "column_name",
            "run_time",
            change_type.alias("change"),
            before,
            after,
        )
    )


def build_daily_scorecard(raw: DataFrame, difference_log_df: DataFrame) -> DataFrame:
    """Aggregate runs, results and logged differences by day, and add the rolling seven-day pass rate."""
    daily_runs_df = (
        compute_run_totals(raw)
        .groupBy(F.col("run_time").cast("date").alias("day"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(~F.col("run_status")).alias("failed_runs"),
            F.count_distinct("table_name").alias("tables_validated"),
            F.sum("evaluated").alias("result_count"),
            F.sum(F.col("evaluated") - F.col("successful")).alias("failed_results"),
        )
    )
    daily_differences_df = difference_log_df.groupBy(
        F.col("timestamp_checked").cast("date").alias("day")
    ).agg(
        F.count("*").alias("difference_count"),
        F.count_distinct("source").alias("differing_sources"),
    )
    # The window is unpartitioned, but its input has only one row per day.
    window_7d = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    passed_7d = F.sum(F.col("result_count") - F.col("failed_results")).over(window_7d)
    daily_df = daily_runs_df.join(daily_differences_df, "day", "full").fillna(0)
    return daily_df.withColumn(
        "pass_rate_7d", F.try_divide(passed_7d, F.sum("result_count").over(window_7d))
    )


def _find_status_streaks(raw: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive ``runs`` in which a rule had the same status. Streaks never cross spans.

    ``run_time`` and ``step`` come from the streak's last run. ``step`` numbers a rule's runs within a span.
    """
    failed, step = F.col("failed"), F.col("step")
    rule_window = Window.partitionBy("span", *RULE_KEY).orderBy(*_RUN_SORT_COLUMNS)
    statuses_df = _partition_by_run_span(
        get_rule_results(raw).select(*RULE_KEY, *_RUN_SORT_COLUMNS, "success_status"),
        raw,
    )
    streak_length = step - F.lag(step, default=0).over(rule_window)
    return (
        _keep_min_per_run(statuses_df, _RUN_SORT_COLUMNS, F.col("success_status"))
        .withColumn("failed", ~F.col("success_status"))
        .withColumns(
            {
                "step": F.row_number().over(rule_window),
                "fails_next": F.lead(failed).over(rule_window),
            }
        )
        .filter(~failed.eqNullSafe(F.col("fails_next")))
        .select(
            *RULE_KEY, "span", step, "run_time", failed, streak_length.alias("runs")
        )
    )


def _get_runs_and_config_boundaries(raw: DataFrame) -> DataFrame:
    """Return a marker row (no rule) per run, plus a row for each rule whose config ``begins`` or ``ends`` in that run.

    ``step`` numbers a table's runs within a span. Every config is treated as beginning and ending at span boundaries,
    because the windows cannot see adjacent spans.
    """
    config = F.col("config")
    step = F.col("step")
    is_run = F.col("expectation_type").isNull()
    table_window = Window.partitionBy("span", "table_name").orderBy(*_RUN_SORT_COLUMNS)
    rule_window = Window.partitionBy("span", *RULE_KEY).orderBy(step)

    def differs_at(offset: int) -> Column:
        is_adjacent = F.lead(step, offset).over(rule_window) == step + offset
        return ~config.eqNullSafe(
            F.when(is_adjacent, F.lead(config, offset).over(rule_window))
        )

    runs_df = runs(raw).select(*RUN_KEY, "run_time")
    configs_df = get_rule_results(raw).select(
        *RULE_KEY, *_RUN_SORT_COLUMNS, F.col("expectation_config").alias("config")
    )
    ranked_df = (
        _partition_by_run_span(
            configs_df.unionByName(runs_df, allowMissingColumns=True), raw
        ).withColumn("step", F.dense_rank().over(table_window))
        # The step now identifies a config's run, so null the long run id to keep it out of the next sort.
        .withColumn("run_id", F.when(is_run, F.col("run_id")))
    )
    return (
        _keep_min_per_run(ranked_df, ["step"], config)
        .withColumns({"begins": differs_at(-1), "ends": differs_at(1)})
        .filter(is_run | F.col("begins") | F.col("ends"))
    )


def _partition_by_run_span(df: DataFrame, raw: DataFrame) -> DataFrame:
    """Range-partition rows from ``raw``'s runs by table and run, giving each task a ``span`` of consecutive runs.

    A long history is split across spans, but a single run never is. Only run ids are read to find the boundaries.
    """
    num_spans, sample_df = plan_range_partitions(raw.select(*RUN_KEY))
    sample_df = materialize(sample_df)
    deduplicated_df = deduplicate_hot_keys(df, sample_df, RUN_KEY)
    return partition_by_range(
        deduplicated_df,
        num_spans,
        runs(sample_df),
        ["table_name", *_RUN_SORT_COLUMNS],
        "span",
    )


def _keep_min_per_run(
    df: DataFrame, run_cols: Sequence[str], value: Column
) -> DataFrame:
    """Keep the row with the minimum ``value`` for each span, rule and run. Downstream windows reuse the sort."""
    run_window = Window.partitionBy("span", *RULE_KEY, *run_cols).orderBy(value)
    return (
        df.withColumn("rank", F.row_number().over(run_window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
