"""DuckDB SQL for the learning jobs with exact, deterministic results."""

from assayline.queries.shared_sql import (
    NULL_LIKE,
    COMPARISON_CTES,
    field_as_string,
    normalize_text,
)

LEARN_DISTRIBUTION_DRIFT = """
WITH amounts AS (
    SELECT redeemed_at::DATE AS day, amount, redeemed_at < '2024-02-01' AS is_baseline
    FROM redemptions WHERE redeemed_at IS NOT NULL AND isfinite(amount)),
cut_points AS (
    SELECT DISTINCT sorted[step * len(sorted) // 10 + 1] AS cut_point
    FROM (SELECT list(amount ORDER BY amount) AS sorted FROM amounts WHERE is_baseline), range(1, 10) AS steps(step)),
binned AS (SELECT *, (SELECT count(*) FROM cut_points WHERE cut_point < amount) AS bin FROM amounts),
weights AS (
    SELECT bin, (count(*) FILTER (is_baseline) + 1)
        / ((SELECT count(*) FROM amounts WHERE is_baseline) + (SELECT count(*) + 1 FROM cut_points)) AS q
    FROM binned GROUP BY bin),
shares AS (
    SELECT day, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY day) AS p
    FROM binned WHERE NOT is_baseline AND EXISTS (SELECT 1 FROM amounts WHERE is_baseline) GROUP BY day, bin)
SELECT day, sum(n)::BIGINT AS value_count, sum(p * ln(p / q)) AS divergence, divergence > 0.1 AS drifted
FROM shares JOIN weights USING (bin) GROUP BY day
"""

LEARN_COLUMN_MAPPINGS = f"""
WITH {COMPARISON_CTES},
top_level AS (
    SELECT source, object_id, unnest(json_keys(body)) AS field_path, unnest(json_extract(body, '$.*')) AS child
    FROM docs),
candidates AS (
    SELECT source, object_id, field_path, {normalize_text(field_as_string("child"))} AS spelled
    FROM (
        SELECT * FROM top_level WHERE field_path <> '_id'
        UNION ALL
        SELECT source, object_id, field_path || '.' || unnest(json_keys(child)), unnest(json_extract(child, '$.*'))
        FROM top_level WHERE json_type(child) = 'OBJECT' AND json_keys(child) NOT IN (['$oid'], ['$date']))),
unmapped AS (
    SELECT 'vouchers' AS source, upper(column_name) AS target_column FROM (DESCRIBE vouchers)
    UNION SELECT 'taxonomies', upper(column_name) FROM (DESCRIBE taxonomies)
    EXCEPT SELECT source, upper(target_column) FROM mappings),
filled AS (
    SELECT source, object_id, target_column, {normalize_text("cells[target_column]")} AS spelled
    FROM copies JOIN unmapped USING (source) WHERE spelled NOT IN {NULL_LIKE}),
supported AS (
    SELECT source, target_column, count(*) AS pairs FROM filled JOIN docs USING (source, object_id) GROUP BY ALL),
best AS (
    SELECT source, target_column, field_path, count(*) AS agreements
    FROM filled JOIN candidates USING (source, object_id, spelled) GROUP BY source, target_column, field_path
    QUALIFY row_number() OVER (PARTITION BY source, target_column ORDER BY agreements DESC, field_path) = 1)
SELECT source AS collection_name, target_column, CASE WHEN 2 * agreements > pairs THEN field_path END AS source_column,
    coalesce(pairs, 0) AS support, coalesce(agreements, 0) AS agreeing
FROM unmapped LEFT JOIN supported USING (source, target_column) LEFT JOIN best USING (source, target_column)
WHERE target_column <> 'OBJECT_ID'
"""
