"""Evaluation of a suite of checks against a DataFrame, either as a whole or per group.

Checks that need the same kind of work are batched into one pass, a few hundred at a time: a scan for simple
conditions and statistics, a scan for text searching and parsing, and a shuffle each for value counts, ranks and row
order. Each pass reads only the columns it uses. If there are more than two passes, they run as concurrent jobs.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.checks import Check
from assayline.checks.fields import CheckedTable
from assayline.checks.measures import (
    Aggregate,
    Frequencies,
    Measure,
    Modes,
    Monotonic,
    Outcome,
    Ranks,
    RowCondition,
    SchemaResult,
    TextCondition,
)
from assayline.functions.expressions import column_named, percent, sum_or_zero
from assayline.functions.json_text import (
    to_compact_json,
    json_number,
    get_variant_field,
)
from assayline.operators.frequencies import ValueCounts, unpivot_numeric_fields
from assayline.operators.lookup import with_group_aggregates
from assayline.operators.ordering import (
    find_order_violations_multi,
    compute_order_statistics,
)
from assayline.session import materialize, run_concurrently
from assayline.sources.tables import spread

CheckId = int | str

# Spark's planning time for an aggregation grows superlinearly with the number of expressions.
_CHECKS_PER_PASS = 250


def evaluate(
    frame: DataFrame,
    checks: Mapping[CheckId, Check],
    by: Sequence[str] = (),
    order_by: str | None = None,
) -> DataFrame:
    """Return one result row per check and ``by`` group. Raise ``RuleError`` if a check cannot be applied.

    Output columns are ``check_id`` (the key in ``checks``), ``element_count``, ``missing_count`` and ``success``;
    ``unexpected_count`` and ``unexpected_percent`` for row-level checks; ``observed_value`` as JSON for other checks,
    plus ``observed_number`` if it is a single finite number; and ``details``, a map of additional counts.
    """
    table = CheckedTable(frame, order_by)
    return evaluate_measures(
        table, {check_id: check.bind(table) for check_id, check in checks.items()}, by
    )


def evaluate_measures(
    table: CheckedTable, measures: Mapping[CheckId, Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`evaluate`, for checks that are already bound to the table."""
    if not measures:
        return evaluate_measures(
            table, {0: SchemaResult(Outcome(F.lit(True)))}, by
        ).limit(0)

    # Alias the grouping columns so that input column names cannot collide with intermediate columns.
    groups = {f"_group_{index}": name for index, name in enumerate(by)}
    input_df = table.frame.withColumns(
        {alias: column_named(name) for alias, name in groups.items()}
    )
    passes = defaultdict(dict)
    if input_df.isStreaming:
        passes[(_scan,)] = measures
    else:
        check_counts = Counter()
        for check_id, measure in zip(
            measures, map(_optimize_measure, measures.values()), strict=True
        ):
            evaluation_key = _get_evaluation_key(measure)
            passes[(*evaluation_key, check_counts[evaluation_key] // _CHECKS_PER_PASS)][
                check_id
            ] = measure
            check_counts[evaluation_key] += 1
    plans = [
        partial(evaluator, input_df, batch, list(groups))
        for (evaluator, *_), batch in passes.items()
    ]
    if len(plans) <= 2:
        result_dfs = [plan() for plan in plans]
    else:
        # In a single query, Spark would replan every pass each time a stage of any pass completes.
        result_dfs = run_concurrently(
            input_df.sparkSession,
            [lambda plan=plan: materialize(plan()) for plan in plans],
        )

    observed = get_variant_field(F.col("observed"), "$[0]")
    return reduce(DataFrame.union, result_dfs).select(
        *(F.col(alias).alias(name) for alias, name in groups.items()),
        "check_id",
        "element_count",
        "missing_count",
        "unexpected_count",
        percent(
            F.col("unexpected_count"), F.col("element_count") - F.col("missing_count")
        ).alias("unexpected_percent"),
        F.nullif(to_compact_json(observed), F.lit("null")).alias("observed_value"),
        json_number(observed).alias("observed_number"),
        "details",
        "success",
    )


def observed_double(path: str = "$") -> Column:
    """Extract the number at ``path`` in a result's ``observed_value``. Unlike ``observed_number``, it may be infinite."""
    return get_variant_field(F.parse_json("observed_value"), path, "double")


def _optimize_measure(measure: Measure) -> Measure:
    """Evaluate text conditions on dates per distinct value. Low cardinality makes this far cheaper than per row."""
    return (
        measure.once_per_value()
        if isinstance(measure, TextCondition) and measure.fields[0].holds_days
        else measure
    )


def _get_evaluation_key(measure: Measure) -> tuple:
    """Return a measure's evaluator function, plus anything else that must match for measures to share a pass."""
    match measure:
        case Monotonic():
            return (_evaluate_monotonic_measures,)
        case Frequencies():
            return (_evaluate_frequency_measures,)
        case Ranks():
            return (_evaluate_rank_measures,)
        case TextCondition() | Aggregate(holds_text=True):
            # Parsing JSON or aggregating strings disables whole-stage codegen, which would slow the other checks.
            return _scan, "text"
    return (_scan,)


def _scan(
    frame: DataFrame, measures: Mapping[CheckId, Measure], groups: list[str]
) -> DataFrame:
    conditions = [
        measure for measure in measures.values() if isinstance(measure, RowCondition)
    ]
    required_aggs = {
        name: aggregate
        for condition in conditions
        for name, aggregate in condition.needs.items()
    }
    if required_aggs:
        frame = with_group_aggregates(frame, groups, required_aggs)
    if any(isinstance(condition, TextCondition) for condition in conditions):
        frame = spread(frame)
    if not groups and all(
        isinstance(measure, SchemaResult) for measure in measures.values()
    ):
        frame = frame.limit(0)
    return _aggregate_outcomes(
        frame,
        groups,
        F.count("*"),
        {check_id: measure.outcome for check_id, measure in measures.items()},
    )


def _evaluate_frequency_measures(
    frame: DataFrame, measures: Mapping[CheckId, Frequencies], groups: list[str]
) -> DataFrame:
    counts = ValueCounts(
        frame, (measure.fields for measure in measures.values()), groups
    )
    needs_modes = any(isinstance(measure, Modes) for measure in measures.values())
    outcomes = {
        check_id: measure.judge(counts.of(measure.fields))
        for check_id, measure in measures.items()
    }
    row_count = sum_or_zero(F.when(F.col("slot") == 0, F.col("frequency")))
    return _aggregate_outcomes(
        counts.with_summary() if needs_modes else counts.frame,
        groups,
        row_count,
        outcomes,
    )


def _evaluate_rank_measures(
    frame: DataFrame, measures: Mapping[CheckId, Ranks], groups: list[str]
) -> DataFrame:
    fields = list(dict.fromkeys(measure.field for measure in measures.values()))
    positions = [
        position for measure in measures.values() for position in measure.positions
    ]
    order_stats_df = compute_order_statistics(
        unpivot_numeric_fields(frame, fields, groups),
        [*groups, "slot"],
        F.col("number"),
        positions,
    )

    outcomes = {}
    for check_id, measure in measures.items():
        matches_field = F.col("slot") == fields.index(measure.field)
        values = [
            F.max(F.when(matches_field, F.col("values")[positions.index(position)]))
            for position in measure.positions
        ]
        success, observed = measure.judge(values)
        missing_count = sum_or_zero(
            F.when(matches_field, F.col("row_count") - F.col("value_count"))
        )
        outcomes[check_id] = Outcome(success, missing_count, observed=observed)
    return _aggregate_outcomes(
        order_stats_df,
        groups,
        sum_or_zero(F.when(F.col("slot") == 0, F.col("row_count"))),
        outcomes,
    )


def _evaluate_monotonic_measures(
    frame: DataFrame, measures: Mapping[CheckId, Monotonic], groups: list[str]
) -> DataFrame:
    sort_specs = list(
        dict.fromkeys(
            (measure.field, measure.descending) for measure in measures.values()
        )
    )
    order = next(iter(measures.values())).order
    violations_df = find_order_violations_multi(
        frame,
        groups,
        order,
        [(field.value, descending) for field, descending in sort_specs],
    )

    def sum_for_slot(slot: int, count: Column) -> Column:
        return sum_or_zero(F.when(F.col("_slot") == slot, count))

    outcomes = {}
    for check_id, measure in measures.items():
        slot = sort_specs.index((measure.field, measure.descending))
        missing_count = sum_for_slot(slot, F.col("row_count") - F.col("value_count"))
        violation_count = F.col("reversals") + (
            F.col("ties") if measure.strictly else 0
        )
        outcomes[check_id] = Outcome.of_rows(
            missing_count, sum_for_slot(slot, violation_count)
        )
    return _aggregate_outcomes(
        violations_df, groups, sum_for_slot(0, F.col("row_count")), outcomes
    )


def _aggregate_outcomes(
    frame: DataFrame,
    groups: list[str],
    row_count: Column,
    outcomes: Mapping[CheckId, Outcome],
) -> DataFrame:
    """Compute all outcomes in a single aggregation of ``frame``, then explode them into separate rows."""
    null_count = F.lit(None).cast("bigint")
    null_observed = F.lit(None).cast("variant")
    empty_details = F.create_map().cast("map<string,bigint>")

    def build_outcome_struct(check_id: CheckId, outcome: Outcome) -> Column:
        details = [
            part
            for name, count in outcome.details.items()
            for part in (F.lit(name), count.cast("bigint"))
        ]
        return F.struct(
            F.lit(check_id),
            null_count if outcome.missing_count is None else outcome.missing_count,
            (
                null_count
                if outcome.unexpected_count is None
                else outcome.unexpected_count
            ),
            (
                null_observed
                if outcome.observed is None
                else F.to_variant_object(F.array(outcome.observed))
            ),
            F.create_map(*details) if details else empty_details,
            outcome.success,
        )

    entries = F.array(
        *(
            build_outcome_struct(check_id, outcome)
            for check_id, outcome in outcomes.items()
        )
    )
    totals_df = frame.groupBy(*groups).agg(
        row_count.alias("element_count"), entries.alias("entries")
    )
    columns = [
        "check_id",
        "missing_count",
        "unexpected_count",
        "observed",
        "details",
        "success",
    ]
    return totals_df.select(
        *groups, "element_count", F.inline("entries").alias(*columns)
    )
