"""Shared DuckDB SQL fragments. The queries favour readability over performance."""

# The two validated tables, normalized for checks: NaN becomes null; dates and timestamps become ISO date strings.
REDEMPTIONS = """(
    SELECT * REPLACE (
        CASE WHEN NOT isnan(amount) THEN amount END AS amount,
        strftime(redeemed_at, '%Y-%m-%d') AS redeemed_at,
        strftime(settled_on, '%Y-%m-%d') AS settled_on,
        strftime(loaded_at, '%Y-%m-%d') AS loaded_at)
    FROM redemptions)"""
APP_USERS = """(
    SELECT * REPLACE (
        CASE WHEN NOT isnan(trust_score) THEN trust_score END AS trust_score,
        strftime(created_at, '%Y-%m-%d') AS created_at,
        strftime(deleted_on, '%Y-%m-%d') AS deleted_on)
    FROM app_users)"""

CHANNELS = "('web', 'app', 'store', 'phone')"
WHITESPACE_PATTERN = r"[\p{Z}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]"
NULL_LIKE = "('nan', 'none', 'null', '')"
ALERT_BODY = (
    "'The collection ' || source || ' and its warehouse copy disagree in ' || difference_count "
    "|| ' cells. The difference log lists them.'"
)


def is_json(expr: str) -> str:
    """Build a predicate that tests for strictly valid JSON.

    DuckDB accepts trailing commas, NaN and Infinity, so these are rejected explicitly outside string literals.
    """
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def try_parse_json(expr: str) -> str:
    return f"(CASE WHEN {is_json(expr)} THEN {expr} END)::JSON"


def compact(json_expr: str) -> str:
    return rf"""regexp_replace(json_normalize({json_expr}), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g')"""


def normalize_text(expr: str) -> str:
    return f"regexp_replace(lower({expr}), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def equivalent(left: str, right: str) -> str:
    left = normalize_text(left)
    right = normalize_text(right)
    return f"({left} = {right} OR ({left} IN {NULL_LIKE} AND {right} IN {NULL_LIKE}))"


def utc(expr: str) -> str:
    return f"make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))"


def format_timestamp(expr: str) -> str:
    return f"replace(strftime({expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def field_as_string(value: str) -> str:
    return f"""coalesce(
        CASE
            WHEN json_type({value}) = 'BOOLEAN' THEN if(({value})::BOOLEAN, 'True', 'False')
            WHEN json_type({value}) = 'DOUBLE' THEN ({value})::DOUBLE::VARCHAR
            WHEN json_keys({value}) = ['$oid'] THEN json_extract_string({value}, '/$oid')
            WHEN json_keys({value}) = ['$date'] THEN {format_timestamp(utc(f"json_extract_string({value}, '/$date')"))}
        END,
        json_extract_string({value}, '$'), 'None')"""


# CTEs that flatten the raw log into runs, validations and results.
RUN_CTES = f"""
runs AS (
    SELECT DISTINCT *, {utc(f"json_extract_string({try_parse_json('run_id')}, '$.run_time')")} AS run_time
    FROM validation_raw WHERE run_time IS NOT NULL),
numbered_runs AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_time, run_id) AS run_number,
        count(*) OVER (PARTITION BY table_name) AS table_runs, json_extract({try_parse_json("run_validation")}, '$[*]') AS items
    FROM runs),
validations AS (
    SELECT table_name, run_id, run_time, run_number, table_runs,
        (generate_subscripts(items, 1) - 1)::INT AS validation_index, unnest(items) AS validation
    FROM numbered_runs),
entries AS (
    SELECT *, (generate_subscripts(json_extract(validation, '$.results[*]'), 1) - 1)::INT AS result_index,
        unnest(json_extract(validation, '$.results[*]')) AS entry
    FROM validations),
results AS (
    SELECT * EXCLUDE (entry, validation),
        json_extract_string(entry, '$.expectation_config.expectation_type') AS expectation_type,
        coalesce(json_extract_string(entry, '$.expectation_config.kwargs.column'), 'NONE') AS column_name,
        json_extract(validation, '$.meta.run_id.run_time') AS written_time,
        {utc("json_extract_string(validation, '$.meta.run_id.run_time')")} AS runtime,
        {compact('''json_merge_patch(json_extract(entry, '$.expectation_config.kwargs'), '{"batch_id":null}')''')}
            .replace('{{"batch_id":null}}', '{{}}') AS expectation_config,
        coalesce({compact("json_extract(entry, '$.result.observed_value')")}, 'null') AS observed_value,
        coalesce(json_extract(entry, '$.success')::VARCHAR = 'true', false) AS success_status
    FROM entries)"""

# CTEs that join source documents to their warehouse rows and find cell-level differences.
COMPARISON_CTES = f"""
mappings AS (
    SELECT DISTINCT collection_name AS source, source_column, target_column FROM column_mappings
    WHERE collection_name IS NOT NULL AND source_column IS NOT NULL AND target_column IS NOT NULL),
docs AS MATERIALIZED (
    SELECT source, body, {field_as_string("json_extract(body, '/_id')")} AS object_id
    FROM (SELECT collection_name AS source, {try_parse_json("document")} AS body FROM collection_docs)
    WHERE json_type(body) = 'OBJECT'),
copies AS MATERIALIZED (
    SELECT 'vouchers' AS source, coalesce(object_id, 'None') AS object_id, loaded_at, MAP {{
        'TENANT_ID': tenant_id::VARCHAR, 'CODE': code, 'STATUS': status, 'QUANTITY': quantity::VARCHAR,
        'FACE_VALUE': face_value::VARCHAR,
        'IS_ACTIVE': CASE is_active WHEN true THEN 'True' WHEN false THEN 'False' END,
        'EXPIRES_AT': {format_timestamp("expires_at")}, 'OWNER_EMAIL': owner_email, 'OWNER_KIND': owner_kind,
        'TAXONOMY_ID': taxonomy_id, 'TAGS': to_json(tags)::VARCHAR, 'NOTE': note,
        'LOADED_AT': {format_timestamp("loaded_at")}}} AS cells
    FROM vouchers
    UNION ALL
    SELECT 'taxonomies', coalesce(object_id, 'None'), loaded_at, MAP {{
        'PARENT_ID': parent_id, 'TITLE': title, 'SLUG': slug, 'SORT_RANK': sort_rank::VARCHAR,
        'WEIGHT': weight::VARCHAR, 'VALID_FROM': valid_from::VARCHAR, 'STYLE': to_json(style)::VARCHAR,
        'LOADED_AT': {format_timestamp("loaded_at")}}}
    FROM taxonomies),
paired_cells AS MATERIALIZED (
    SELECT source, object_id, target_column AS column_difference,
        {field_as_string("json_extract(body, '$.' || source_column)")} AS value_source,
        coalesce(cells[upper(target_column)], 'None') AS value_target
    FROM docs JOIN copies USING (source, object_id) JOIN mappings USING (source)),
differences AS (SELECT DISTINCT * FROM paired_cells WHERE NOT {equivalent("value_source", "value_target")})"""
