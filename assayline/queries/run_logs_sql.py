"""DuckDB SQL for flattening the raw run logs and reporting on run history."""

from assayline.queries.shared_sql import RUN_CTES

_CLEAN_COLUMNS = (
    "expectation_type, runtime, expectation_config, observed_value, success_status"
)

FLATTEN_LATEST_RUN = f"WITH {RUN_CTES} SELECT table_name, {_CLEAN_COLUMNS} FROM results WHERE run_number = table_runs"

FLATTEN_RUN_HISTORY = f"WITH {RUN_CTES} SELECT table_name, run_id, validation_index, result_index, {_CLEAN_COLUMNS} FROM results"

EVALUATED_COUNTS = f"""
WITH {RUN_CTES}
SELECT table_name, run_id, validation_index,
    json_extract_string(validation, '$.statistics.evaluated_expectations')::BIGINT AS evaluated_expectations,
    coalesce(json_array_length(validation, '$.results'), 0)::BIGINT AS result_count,
    evaluated_expectations IS NOT DISTINCT FROM result_count AS consistent
FROM validations
"""

EXPECTATION_TYPES = f"""
WITH {RUN_CTES}
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY validation_index, result_index)::INT AS position,
    expectation_type
FROM results WHERE run_number = 1 AND expectation_type IS NOT NULL
"""

RESULTS_BY_TYPE = f"""
WITH {RUN_CTES}
SELECT table_name, expectation_type, count(*) AS result_count, count(*) FILTER (NOT success_status) AS failed_count,
    '[' || string_agg(
        '{{"config":' || expectation_config || ',"observed":' || observed_value
            || ',"runtime":' || coalesce(written_time::VARCHAR, 'null') || ',"success":' || success_status || '}}',
        ',' ORDER BY validation_index, result_index) || ']' AS entries
FROM results WHERE run_number = 1 GROUP BY ALL
"""

_RUN_TOTALS_CTE = """
totals AS (
    SELECT table_name, run_id, runs.run_time, run_status, count(success_status) AS evaluated,
        count(*) FILTER (success_status) AS successful
    FROM runs LEFT JOIN results USING (table_name, run_id) GROUP BY ALL)"""

RUN_STATISTICS = f"""
WITH {RUN_CTES}, {_RUN_TOTALS_CTE}
SELECT table_name, run_id, run_time, evaluated, successful, evaluated - successful AS unsuccessful,
    100 * successful / nullif(evaluated, 0) AS success_percent, unsuccessful = 0 AS success,
    success = run_status AS matches_status
FROM totals
"""

RULE_STABILITY = f"""
WITH {RUN_CTES},
verdicts AS (
    SELECT table_name, expectation_type, column_name, run_number, run_time, NOT bool_and(success_status) AS failed
    FROM results WHERE expectation_type IS NOT NULL GROUP BY ALL),
histories AS (
    SELECT table_name, expectation_type, column_name, max(run_time) FILTER (failed) AS last_failed_at,
        string_agg(if(failed, 'F', 'p'), '' ORDER BY run_number) AS history
    FROM verdicts GROUP BY ALL)
SELECT table_name, expectation_type, column_name, length(history) AS run_count,
    length(replace(history, 'p', '')) AS failed_runs,
    len(regexp_extract_all(history, 'F+|p+')) - 1 AS flips,
    length(list_max(string_split(history, 'p'))) AS longest_streak,
    length(string_split(history, 'p')[-1]) AS current_streak, last_failed_at
FROM histories
"""

SUITE_CHANGES = f"""
WITH {RUN_CTES},
configs AS (
    SELECT table_name, expectation_type, column_name, run_number, min(expectation_config) AS config
    FROM results WHERE expectation_type IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT table_name, expectation_type, column_name, run_number, earlier.config AS config_before,
        later.config AS config_after
    FROM (SELECT * REPLACE (run_number + 1 AS run_number) FROM configs) AS earlier
    FULL JOIN configs AS later USING (table_name, expectation_type, column_name, run_number))
SELECT table_name, run_id, expectation_type, column_name, run_time,
    CASE WHEN config_before IS NULL THEN 'added' WHEN config_after IS NULL THEN 'removed' ELSE 'changed' END AS change,
    config_before, config_after
FROM compared JOIN numbered_runs USING (table_name, run_number)
WHERE run_number > 1 AND config_before IS DISTINCT FROM config_after
"""

DAILY_QUALITY_SCORECARD = f"""
WITH {RUN_CTES}, {_RUN_TOTALS_CTE},
days AS (
    SELECT day, count(run_id) AS run_count, count(*) FILTER (NOT run_status) AS failed_runs,
        count(DISTINCT table_name) AS tables_validated, coalesce(sum(evaluated), 0)::BIGINT AS result_count,
        coalesce(sum(evaluated - successful), 0)::BIGINT AS failed_results,
        count(source) AS difference_count, count(DISTINCT source) AS differing_sources
    FROM (
        SELECT run_time::DATE AS day, * FROM totals
        UNION ALL BY NAME
        SELECT timestamp_checked::DATE AS day, source FROM difference_log)
    GROUP BY day)
SELECT *,
    sum(result_count - failed_results) OVER seven_days / nullif(sum(result_count) OVER seven_days, 0) AS pass_rate_7d
FROM days WINDOW seven_days AS (ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""
