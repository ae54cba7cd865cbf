"""Build and flatten the nested records that validation runs write to the raw log.

A record's ``run_validation`` is a JSON array of validations, each with ``results``, ``statistics`` and ``meta``. Any
field may be missing. A record counts as a run only if its ``run_id`` has a parseable ``run_time``. The readers in this
module expect a ``table_name`` column, so that the logs of multiple tables can be read together.
"""

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from assayline.functions import exact_json
from assayline.functions.dates import to_naive_utc, iso_time
from assayline.functions.expressions import (
    built_once,
    pushdown_barrier,
    let,
    percent,
    with_staged_columns,
)
from assayline.functions.json_text import (
    may_change_as_variant,
    to_compact_json,
    is_json,
    get_variant_field,
    members,
    parse_strict_variant,
    parse_strict,
    serialize_within_limits,
)
from assayline.functions.python_text import apply_text_udf
from assayline.operators.lookup import LookupTable
from assayline.operators.rules import NO_COLUMN

RUN_KEY = ["table_name", "run_id"]
RULE_KEY = ["table_name", "expectation_type", "column_name"]
RESULT_INDEX_COLUMNS = ["validation_index", "result_index"]
CLEAN_COLUMNS = [
    "expectation_type",
    "runtime",
    "expectation_config",
    "observed_value",
    "success_status",
]

# The Python fallback parser stores each result's config and observed value under this key, as compact JSON.
_EXACT_TEXTS_FIELD = "assayline_exact_texts"

# Schemas for parsing a result: all relevant fields, or only the success flag.
_RESULT_SCHEMA = (
    "struct<success: variant, expectation_config: struct<expectation_type: string, kwargs: variant>, "
    f"{_EXACT_TEXTS_FIELD}: struct<config: string, observed: string>, "
    "result: struct<observed_value: variant, element_count: bigint, unexpected_count: bigint>, "
    "meta: struct<rule_id: int, column_name: string>>"
)
_SUCCESS_SCHEMA = "struct<success: variant>"


def build_run_record(
    results_df: DataFrame, run_time: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Build a raw-log row from one suite's evaluated checks and their ``expectation``, ``column_name`` and ``kwargs``.

    Arguments and observed values are already JSON and are embedded verbatim. If ``by`` is given, returns one row per
    group of those columns.
    """
    run_time_utc = to_naive_utc(run_time).replace(tzinfo=UTC)
    run_id = F.lit(
        json.dumps(
            {
                "run_name": f"{run_time_utc:%Y%m%d-%H%M%S}",
                "run_time": run_time_utc.isoformat(),
            }
        )
    )
    counts_json = F.to_json(
        F.struct(
            "element_count",
            "missing_count",
            "unexpected_count",
            "unexpected_percent",
            "details",
        )
    )
    result_json = F.concat(
        F.lit('{"observed_value":'),
        "observed_value",
        F.overlay(counts_json, F.lit(","), 1),
    )
    entry = F.format_string(
        '{"expectation_config":{"expectation_type":%s,"kwargs":%s},"meta":%s,"result":%s,"success":%s}',
        F.to_json(F.col("expectation").cast("variant")),
        "kwargs",
        F.to_json(F.struct(F.col("check_id").alias("rule_id"), "column_name")),
        F.coalesce(result_json, counts_json),
        "success",
    )
    evaluated = F.count("*")
    successful = F.count_if("success")
    statistics = F.struct(
        evaluated.alias("evaluated_expectations"),
        successful.alias("successful_expectations"),
        (evaluated - successful).alias("unsuccessful_expectations"),
        percent(successful, evaluated).alias("success_percent"),
    )
    record = F.format_string(
        '[{"meta":{"run_id":%s},"results":[%s],"statistics":%s,"success":%s}]',
        run_id,
        F.array_join(
            F.sort_array(F.collect_list(F.struct("check_id", entry.alias("entry"))))[
                "entry"
            ],
            ",",
        ),
        F.to_json(statistics),
        successful == evaluated,
    )
    status = (successful == evaluated).alias("run_status")
    return results_df.groupBy(*by).agg(
        status, run_id.alias("run_id"), record.alias("run_validation")
    )


def parse_run_time(run_id: Column) -> Column:
    """Extract the UTC timestamp from a run id, or null if it cannot be parsed."""
    return let(
        parse_strict(run_id, DataType.fromDDL("run_time string"))["run_time"], iso_time
    )


def runs(raw: DataFrame) -> DataFrame:
    """Return the records that are valid runs, with their ``run_time`` in UTC. Does not deduplicate."""
    return raw.withColumn(
        "run_time", pushdown_barrier(parse_run_time(F.col("run_id")))
    ).filter(F.col("run_time").isNotNull())


def select_runs(raw: DataFrame, which: Literal["latest", "first"]) -> DataFrame:
    """Select the latest or first run of each table by run time, breaking ties by the run id string."""
    if which not in ("latest", "first"):
        raise ValueError(f"which must be 'latest' or 'first', not {which!r}")
    agg_func = F.max if which == "latest" else F.min
    # Select on ids alone, so that only the selected records are ever sorted or shuffled.
    selected_df = (
        runs(raw.select(*RUN_KEY))
        .groupBy("table_name")
        .agg(agg_func(F.struct("run_time", "run_id")).alias("run"))
    )
    records_df = raw.select(*RUN_KEY, "run_status", "run_validation")
    return (
        LookupTable(selected_df.select("table_name", "run.*"), RUN_KEY)
        .join(records_df)
        .dropDuplicates(["table_name"])
    )


def validations(runs_df: DataFrame, result_layout: str = _SUCCESS_SCHEMA) -> DataFrame:
    """Explode runs into one row per validation, with its ``validation_index`` and the ``validation`` struct."""
    exploded = F.posexplode("validations").alias("validation_index", "validation")
    return _with_validations(runs_df, result_layout).select(
        *RUN_KEY, "run_time", exploded
    )


def results(runs_df: DataFrame) -> DataFrame:
    """Explode runs into one row per result, with its indexes, rule key and clean-log columns."""
    return (
        validations(runs_df, _RESULT_SCHEMA)
        .withColumn("written_time", F.col("validation.meta.run_id.run_time"))
        .withColumn("runtime", let(F.col("written_time").cast("string"), iso_time))
        .select("*", F.posexplode("validation.results").alias("result_index", "result"))
        .select(*RUN_KEY, "run_time", *RESULT_INDEX_COLUMNS, *_result_columns())
    )


@built_once
def _result_columns() -> list[Column | str]:
    kwargs = F.col("result.expectation_config.kwargs")
    exact_texts = F.col("result")[_EXACT_TEXTS_FIELD]
    config = F.coalesce(
        F.map_filter(members(kwargs), lambda name, _: name != "batch_id"),
        F.create_map(),
    )
    return [
        "result.expectation_config.expectation_type",
        F.coalesce(
            get_variant_field(kwargs, "$.column", "string"), F.lit(NO_COLUMN)
        ).alias("column_name"),
        "runtime",
        "written_time",
        F.coalesce(exact_texts["config"], to_compact_json(config)).alias(
            "expectation_config"
        ),
        F.coalesce(
            exact_texts["observed"],
            to_compact_json(F.col("result.result.observed_value")),
        ).alias("observed_value"),
        _succeeded(F.col("result")).alias("success_status"),
        "result",
    ]


def flatten(raw: DataFrame, which: Literal["latest", "first"] = "latest") -> DataFrame:
    """Flatten one run per table into clean-log rows."""
    return results(select_runs(raw, which)).select("table_name", *CLEAN_COLUMNS)


def flatten_all_runs(raw: DataFrame) -> DataFrame:
    """Flatten every run into deduplicated clean-log rows, each with its run key and result indexes."""
    return (
        results(runs(raw))
        .select(*RUN_KEY, *RESULT_INDEX_COLUMNS, *CLEAN_COLUMNS)
        .distinct()
    )


def compute_run_totals(raw: DataFrame) -> DataFrame:
    """Return one row per run with its counts of ``evaluated`` and ``successful`` results."""

    def get_success_flags(validation: Column) -> Column:
        return F.coalesce(F.transform(validation["results"], _succeeded), F.array())

    success_flags = F.coalesce(
        F.flatten(F.transform("validations", get_success_flags)), F.array()
    )
    return (
        _with_validations(runs(raw), _SUCCESS_SCHEMA)
        .withColumn("verdicts", success_flags)
        .select(
            *RUN_KEY,
            "run_time",
            "run_status",
            F.size("verdicts").cast("bigint").alias("evaluated"),
            F.size(F.array_remove("verdicts", False))
            .cast("bigint")
            .alias("successful"),
        )
        .distinct()
    )


def _with_validations(runs_df: DataFrame, result_layout: str) -> DataFrame:
    """Add the parsed ``validations`` of each record.

    A valid record that Spark rejects, or whose values it would alter, is rewritten in Python. It is then parsed on
    the slower variant path, which nulls only the fields that have the wrong type.
    """
    return with_staged_columns(runs_df, _build_parsing_steps(result_layout))


@built_once
def _build_parsing_steps(result_layout: str) -> list[dict[str, Column]]:
    schema_ddl = (
        "array<struct<meta: struct<run_id: struct<run_time: variant>>, "
        f"statistics: struct<evaluated_expectations: bigint>, results: array<{result_layout}>>>"
    )
    text = F.col("run_validation")
    first_pass = F.col("validations")
    can_parse_natively = (
        F.lit(True)
        if result_layout == _SUCCESS_SCHEMA
        else ~may_change_as_variant(text)
    )
    parsed = F.when(
        can_parse_natively, parse_strict(text, DataType.fromDDL(schema_ddl))
    )
    rewritten = apply_text_udf(
        _with_exact_texts, F.when(first_pass.isNull() & is_json(text), text)
    )
    parsed_or_fallback = F.coalesce(
        first_pass, get_variant_field(parse_strict_variant(rewritten), "$", schema_ddl)
    )
    return [
        {"validations": parsed},
        {"validations": pushdown_barrier(parsed_or_fallback)},
    ]


def _with_exact_texts(record: str) -> str:
    def filter_dicts(items: object) -> list[dict]:
        return (
            [item for item in items if isinstance(item, dict)]
            if isinstance(items, list)
            else []
        )

    document = exact_json.parse(record)
    for validation in filter_dicts(document):
        for result in filter_dicts(validation.get("results")):
            kwargs = exact_json.child(result, "expectation_config", "kwargs")
            config = (
                {name: kwargs[name] for name in kwargs if name != "batch_id"}
                if isinstance(kwargs, dict)
                else {}
            )
            observed = exact_json.child(result, "result", "observed_value")
            result[_EXACT_TEXTS_FIELD] = {
                "config": exact_json.compact(config),
                "observed": exact_json.compact(observed),
            }
    return serialize_within_limits(document)


def _succeeded(result: Column) -> Column:
    """Check that ``success`` is exactly JSON ``true``. A cast to boolean would also accept ``1`` and ``"yes"``."""
    success = result["success"]
    return F.coalesce(
        (F.schema_of_variant(success) == "BOOLEAN") & success.try_cast("boolean"),
        F.lit(False),
    )
