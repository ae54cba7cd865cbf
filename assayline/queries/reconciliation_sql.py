"""DuckDB SQL for reconciling exported collections against their target tables."""

from assayline.queries.shared_sql import (
    NULL_LIKE,
    COMPARISON_CTES,
    equivalent,
    field_as_string,
    normalize_text,
    try_parse_json,
    format_timestamp,
    utc,
)

INIT_TABLES = """
SELECT stage, 'differences' AS table_name,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE difference_log)) AS column_names,
    if(stage = 'kept', (SELECT count(*) FROM difference_log), 0) AS row_count
FROM unnest(['created', 'kept', 'replaced']) AS stages(stage)
UNION ALL
SELECT stage, 'mappings', (SELECT string_agg(column_name, ',') FROM (DESCRIBE column_mappings)),
    (SELECT count(*) FROM column_mappings)
FROM unnest(['created', 'kept', 'replaced']) AS stages(stage)
"""

RECONCILE_COLLECTION = f"""
WITH {COMPARISON_CTES}
SELECT object_id, value_source, value_target, column_difference, TIMESTAMP '2024-04-01 09:00:00' AS timestamp_checked,
    source
FROM differences WHERE source = 'vouchers'
"""

RECONCILE_INCREMENTAL = f"""{RECONCILE_COLLECTION} AND object_id IN (
    SELECT object_id
    FROM (
        SELECT source, object_id, {utc("json_extract_string(body, '/updatedAt/$date')")} AS changed FROM docs
        UNION ALL SELECT source, object_id, loaded_at FROM copies)
    WHERE source = 'vouchers' AND coalesce(changed > TIMESTAMP '2024-03-25 09:00:00', true))
"""

RECONCILE_SUMMARY = f"""
WITH {COMPARISON_CTES},
exports AS (
    SELECT collection_name AS source, count(*) AS line_count,
        count(*) FILTER (json_type({try_parse_json("document")}) = 'OBJECT') AS document_count
    FROM collection_docs GROUP BY ALL HAVING document_count > 0),
found AS (SELECT source, count(object_id) AS cell_count FROM exports LEFT JOIN differences USING (source) GROUP BY ALL)
SELECT source,
    CASE WHEN cell_count > 0 THEN 'differences' WHEN cell_count = 0 THEN 'clean' ELSE 'empty_source' END AS status,
    cell_count AS difference_count, line_count - document_count AS unreadable_lines
FROM unnest(['vouchers', 'taxonomies']) AS copied(source) LEFT JOIN (exports JOIN found USING (source)) USING (source)
"""

RECONCILE_DAILY_CALLS = f"""
WITH {COMPARISON_CTES},
calls(collection_name, target_table) AS (VALUES
    ('vouchers', 'vouchers'), ('voucher_links', 'vouchers'), ('voucher_drafts', 'vouchers'),
    ('vouchers_archive', 'vouchers'), ('taxonomies', 'taxonomies'), ('taxonomies_legacy', 'taxonomies')),
known AS (
    SELECT 'vouchers' AS target_table, list(upper(column_name)) AS table_columns FROM (DESCRIBE vouchers)
    UNION ALL SELECT 'taxonomies', list(upper(column_name)) FROM (DESCRIBE taxonomies)),
configured AS (
    SELECT collection_name, bool_and(list_contains(table_columns, upper(target_column)))
        AND count(DISTINCT (source_column, upper(target_column)))
            = least(count(DISTINCT source_column), count(DISTINCT upper(target_column))) AS is_sound
    FROM calls JOIN known USING (target_table) JOIN mappings ON source = collection_name GROUP BY ALL),
compared AS (
    SELECT DISTINCT collection_name, docs.object_id, target_column,
        {field_as_string("json_extract(body, '$.' || source_column)")} AS value_source,
        coalesce(cells[upper(target_column)], 'None') AS value_target
    FROM calls JOIN docs ON docs.source = collection_name JOIN mappings ON mappings.source = collection_name
    JOIN copies ON copies.source = target_table AND copies.object_id = docs.object_id),
found AS (
    SELECT collection_name, count(*) AS cell_count FROM compared
    WHERE NOT {equivalent("value_source", "value_target")} GROUP BY ALL),
outcomes AS (
    SELECT *, CASE
            WHEN is_sound IS NULL THEN 'no_mappings' WHEN NOT is_sound THEN 'bad_mappings'
            WHEN collection_name NOT IN (SELECT source FROM docs) THEN 'empty_source'
            WHEN cell_count IS NULL THEN 'clean' ELSE 'differences'
        END AS status
    FROM calls LEFT JOIN configured USING (collection_name) LEFT JOIN found USING (collection_name))
SELECT collection_name, target_table, status,
    CASE status WHEN 'clean' THEN 0 WHEN 'differences' THEN cell_count END AS difference_count
FROM outcomes
"""

RECONCILE_KEY_COVERAGE = f"""
WITH {COMPARISON_CTES}
SELECT source, object_id, coalesce(in_source, 0) AS source_count, coalesce(in_target, 0) AS target_count,
    CASE WHEN target_count = 0 THEN 'missing_in_target' WHEN source_count = 0 THEN 'missing_in_source' ELSE 'repeated'
    END AS status
FROM (SELECT source, object_id, count(*) AS in_source FROM docs GROUP BY ALL)
FULL JOIN (SELECT source, object_id, count(*) AS in_target FROM copies GROUP BY ALL) USING (source, object_id)
WHERE source IN ('vouchers', 'taxonomies') AND (source_count <> 1 OR target_count <> 1)
"""

RECONCILE_COLUMN_AGREEMENT = f"""
WITH {COMPARISON_CTES},
classified AS (
    SELECT source, column_difference AS target_column, CASE
            WHEN value_source = value_target THEN 1
            WHEN {normalize_text("value_source")} = {normalize_text("value_target")} THEN 2
            WHEN {equivalent("value_source", "value_target")} THEN 3 ELSE 4
        END AS grade
    FROM paired_cells)
SELECT source, target_column, count(grade) AS pair_count, count(*) FILTER (grade = 1) AS identical,
    count(*) FILTER (grade = 2) AS same_normalized, count(*) FILTER (grade = 3) AS both_null_like,
    count(*) FILTER (grade = 4) AS different, avg((grade < 4)::INT) AS agreement
FROM mappings LEFT JOIN classified USING (source, target_column)
WHERE source IN ('vouchers', 'taxonomies') GROUP BY ALL
"""

RECHECK_LOGGED_DIFFERENCES = f"""
WITH {COMPARISON_CTES}
SELECT *, CASE
        WHEN (source, column_difference) NOT IN (SELECT (source, target_column) FROM mappings) THEN 'unmapped'
        WHEN (source, object_id) NOT IN (SELECT (source, object_id) FROM paired_cells) THEN 'unpaired'
        WHEN (source, object_id, column_difference) IN (SELECT (source, object_id, column_difference) FROM differences)
            THEN 'differs'
        ELSE 'resolved'
    END AS status
FROM (
    SELECT source, object_id, column_difference, max(timestamp_checked) AS last_logged,
        count(DISTINCT timestamp_checked) AS logged_runs
    FROM difference_log WHERE source IN ('vouchers', 'taxonomies') GROUP BY ALL)
"""

DIFFERENCE_IMPACT = f"""
WITH {COMPARISON_CTES}
SELECT column_difference, count(DISTINCT object_id) AS object_count, count(DISTINCT voucher_id) AS referenced_objects,
    count(voucher_id) AS affected_rows, count(DISTINCT tenant_id) AS affected_tenants
FROM (SELECT DISTINCT column_difference, object_id FROM differences WHERE source = 'vouchers')
LEFT JOIN redemptions ON voucher_id = object_id GROUP BY ALL
"""

REPAIR_COPY = f"""
WITH {COMPARISON_CTES},
versions AS (
    SELECT source, object_id, column_difference, count(DISTINCT value_source) AS version_count
    FROM paired_cells GROUP BY ALL)
SELECT object_id, column_difference, value_source, value_target, CASE
        WHEN object_id = 'None' OR version_count > 1 THEN 'ambiguous'
        WHEN {normalize_text("value_source")} IN {NULL_LIKE} THEN 'cleared'
        WHEN value_source = CASE upper(column_difference)
            WHEN 'TENANT_ID' THEN TRY_CAST(value_source AS BIGINT)::VARCHAR
            WHEN 'QUANTITY' THEN TRY_CAST(value_source AS BIGINT)::VARCHAR
            WHEN 'FACE_VALUE' THEN TRY_CAST(value_source AS DOUBLE)::VARCHAR
            WHEN 'IS_ACTIVE' THEN if(value_source = 'True', 'True', 'False')
            WHEN 'EXPIRES_AT' THEN {format_timestamp("TRY_CAST(value_source AS TIMESTAMP)")}
            WHEN 'TAGS' THEN to_json(TRY_CAST(TRY_CAST(value_source AS JSON) AS VARCHAR[]))::VARCHAR
            ELSE value_source END THEN 'updated'
        ELSE 'unconvertible'
    END AS action,
    CASE action WHEN 'cleared' THEN 'None' WHEN 'updated' THEN value_source ELSE value_target END AS value_after
FROM differences JOIN versions USING (source, object_id, column_difference) WHERE source = 'vouchers'
"""

_FLAT_COLUMNS = "code status quantity face_value is_active expires_at owner_email taxonomy_id tags note".split()
_FLAT_TARGET_EXPRS = ", ".join(
    f"coalesce(cells['{column.upper()}'], 'None') AS {column}"
    for column in _FLAT_COLUMNS
)
_FLAT_SOURCE_EXPRS = ", ".join(
    f"""{field_as_string(f"json_extract(body, '$.' || paths['{column}'])")} AS {column}"""
    for column in _FLAT_COLUMNS
)

LOAD_DOCUMENTS = f"""
WITH {COMPARISON_CTES}
SELECT object_id, {_FLAT_SOURCE_EXPRS}
FROM docs JOIN (SELECT source, map(list(lower(target_column)), list(source_column)) AS paths
    FROM mappings WHERE source = 'vouchers' GROUP BY source) USING (source)
"""

STRINGIFY_COPY = f"WITH {COMPARISON_CTES} SELECT object_id, {_FLAT_TARGET_EXPRS} FROM copies WHERE source = 'vouchers'"

DOCUMENT_FIELD_CENSUS = f"""
WITH RECURSIVE {COMPARISON_CTES},
fields(source, field_path, json_type, body) AS (
    SELECT source, NULL::VARCHAR, 'object', body FROM docs
    UNION ALL
    SELECT source, concat_ws('.', field_path, name), CASE
            WHEN json_keys(child) = ['$oid'] THEN 'object_id' WHEN json_keys(child) = ['$date'] THEN 'date'
            WHEN json_type(child) LIKE '%INT' THEN 'integer' WHEN json_type(child) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(child))
        END, child
    FROM (
        SELECT source, field_path, unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS child
        FROM fields WHERE json_type = 'object'))
SELECT source AS collection_name, field_path, json_type, count(*) AS document_count,
    count(*) / any_value(total) AS share,
    (source, field_path) IN (SELECT (source, source_column) FROM mappings) AS is_mapped
FROM fields JOIN (SELECT source, count(*) AS total FROM docs GROUP BY source) USING (source)
WHERE field_path IS NOT NULL GROUP BY source, field_path, json_type
"""
