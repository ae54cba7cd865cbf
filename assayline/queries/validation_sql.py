"""DuckDB SQL for validation queries with fixed rules. Stored suites can contain arbitrary rules, so are not covered."""

from assayline.checks import CATALOGUE
from assayline.queries.shared_sql import CHANNELS, REDEMPTIONS, compact, try_parse_json

VALIDATE_BY_TENANT = f"""
WITH tenants AS (
    SELECT tenant_id, count(*) AS element_count, median(amount) AS median_amount,
        count(*) FILTER (amount NOT BETWEEN 0 AND 1000) AS amount_in_range,
        count(*) FILTER (channel NOT IN {CHANNELS}) AS channel_in_set,
        count(*) FILTER (user_id IS NULL) AS user_present,
        count(*) FILTER (copies > 1) AS id_unique
    FROM (SELECT *, count(redemption_id) OVER (PARTITION BY tenant_id, redemption_id) AS copies FROM {REDEMPTIONS})
    GROUP BY tenant_id)
SELECT tenant_id, check_name, element_count, unexpected_count, NULL::DOUBLE AS observed_value,
    unexpected_count = 0 AS success
FROM tenants UNPIVOT (unexpected_count FOR check_name IN (amount_in_range, channel_in_set, user_present, id_unique))
UNION ALL
SELECT tenant_id, 'median_amount', element_count, NULL, median_amount, coalesce(median_amount BETWEEN 20 AND 40, false)
FROM tenants
"""

_KNOWN_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table.upper()}' AS table_name, list(upper(column_name)) AS known FROM (DESCRIBE {table})"
    for table in ("redemptions", "app_users", "vouchers", "taxonomies")
)

LINT_RULES = f"""
WITH numbered AS (
    SELECT *, {try_parse_json("parameters")} AS body, json_extract(body, '$.expectedValues') AS expected,
        row_number() OVER (
            PARTITION BY table_name ORDER BY expectation NULLS FIRST, column_name NULLS FIRST, parameters NULLS FIRST
        )::INT AS rule_id
    FROM expectation_rules),
bound AS (
    SELECT *, if(column_name = 'NONE', [], [to_json(column_name)]) AS first_argument, CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' OR json_type(body, '$.expectedValues') <> 'OBJECT' THEN NULL
            WHEN json_type(expected, '$.value') = 'ARRAY' THEN json_extract(expected, '$.value[*]')
            WHEN json_exists(expected, '$.value') THEN [json_extract(expected, '$.value')]
            WHEN json_type(expected, '$.between') = 'ARRAY' THEN json_extract(expected, '$.between[*]')
            WHEN json_exists(expected, '$.between') OR json_type(expected, '$.list') NOT IN ('ARRAY', 'NULL') THEN NULL
            WHEN json_array_length(expected, '$.list') > 0 THEN [json_extract(expected, '$.list')]
            ELSE []
        END AS other_arguments
    FROM numbered)
SELECT table_name, rule_id, expectation, column_name,
    CASE WHEN other_arguments IS NOT NULL THEN {compact("to_json(first_argument || other_arguments)")} END AS arguments,
    CASE
        WHEN other_arguments IS NULL THEN 'bad_parameters'
        WHEN (expectation IN {sorted(CATALOGUE)}) IS NOT TRUE THEN 'unknown_check'
        WHEN known IS NULL THEN 'unknown_table'
        WHEN (column_name = 'NONE' OR list_contains(known, upper(column_name))) IS NOT TRUE THEN 'unknown_column'
    END AS problem
FROM bound LEFT JOIN ({_KNOWN_COLUMNS}) USING (table_name)
"""
