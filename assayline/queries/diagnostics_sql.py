"""DuckDB SQL for profiles, failing rows and values, referential integrity and outliers."""

from assayline.queries.shared_sql import APP_USERS, CHANNELS, REDEMPTIONS

NORMALIZE_DATES = f"SELECT * FROM {APP_USERS}"

_UNPIVOTED_CELLS = f"(UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {REDEMPTIONS}) ON COLUMNS(*) INTO NAME name VALUE cell)"

PROFILE_COLUMNS = f"""
WITH described AS (
    SELECT column_name AS name, (row_number() OVER () - 1)::INT AS position, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * FROM {REDEMPTIONS})),
typed AS (
    SELECT *, CASE WHEN NOT is_text THEN cell::DOUBLE END AS as_number, CASE WHEN is_text THEN cell END AS as_text
    FROM described LEFT JOIN {_UNPIVOTED_CELLS} USING (name))
SELECT upper(name) AS column_name, position, (SELECT count(*) FROM redemptions) - count(cell) AS null_count,
    count(cell) AS value_count, count(DISTINCT if(as_number = 0, '0', cell)) AS distinct_count,
    min(as_number) AS min_number, max(as_number) AS max_number, avg(as_number) AS mean,
    min(as_text) AS min_text, max(as_text) AS max_text, max(length(as_text))::INT AS max_length,
    (SELECT count(*) FROM expectation_rules AS rules
        WHERE table_name = 'REDEMPTIONS' AND upper(rules.column_name) = upper(name)) AS rule_count
FROM typed GROUP BY name, position
"""

VALUE_FREQUENCIES = f"""
SELECT upper(name) AS column_name, cell AS value, count(*) AS frequency FROM {_UNPIVOTED_CELLS}
WHERE name IN ('channel', 'country', 'currency', 'tenant_id', 'voucher_id') GROUP BY ALL
"""

QUARANTINE_FAILING_ROWS = f"""
SELECT redemption_id, voucher_id, user_id, channel, loaded_at, array_to_string(failed, ',') AS failed_checks,
    list_count(failed)::INT AS failed_count
FROM (
    SELECT *, [
        CASE WHEN NOT isnan(amount) AND amount NOT BETWEEN 0 AND 1000 THEN 'amount_in_range' END,
        CASE WHEN channel NOT IN {CHANNELS} THEN 'channel_in_set' END,
        CASE WHEN count(redemption_id) OVER (PARTITION BY redemption_id) > 1 THEN 'id_unique' END,
        CASE WHEN user_id IS NULL THEN 'user_present' END] AS failed
    FROM redemptions)
WHERE failed_count > 0
"""

TOP_UNEXPECTED_VALUES = f"""
WITH unexpected(check_name, unexpected_value) AS (
    SELECT 'channel_in_set', channel FROM redemptions WHERE channel NOT IN {CHANNELS}
    UNION ALL SELECT 'quantity_in_range', quantity::VARCHAR FROM redemptions WHERE quantity NOT BETWEEN 1 AND 10
    UNION ALL (
        SELECT 'voucher_unique', voucher_id FROM redemptions
        QUALIFY count(voucher_id) OVER (PARTITION BY voucher_id) > 1))
SELECT check_name, row_number() OVER (PARTITION BY check_name ORDER BY count(*) DESC, unexpected_value)::INT AS rank,
    unexpected_value, count(*) AS frequency, count(*) / sum(count(*)) OVER (PARTITION BY check_name) AS share
FROM unexpected GROUP BY check_name, unexpected_value QUALIFY rank <= 20
"""

ORPHAN_REFERENCES = """
SELECT 'voucher' AS reference, voucher_id AS missing_key, count(*) AS row_count
FROM redemptions ANTI JOIN vouchers ON voucher_id = object_id WHERE voucher_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'user', user_id::VARCHAR, count(*)
FROM redemptions ANTI JOIN app_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'taxonomy', taxonomy_id, count(*)
FROM vouchers ANTI JOIN taxonomies ON taxonomy_id = taxonomies.object_id WHERE taxonomy_id IS NOT NULL GROUP BY ALL
"""

INCREASING_PER_KEY = """
SELECT voucher_id, count(*) AS element_count, count(*) FILTER (step_back > 0) AS unexpected_count,
    min(redemption_id) FILTER (step_back > 0) AS first_unexpected_id, max(step_back) AS max_step_back_us
FROM (
    SELECT *, epoch_us(lag(redeemed_at) OVER (PARTITION BY voucher_id ORDER BY redemption_id, redeemed_at))
        - epoch_us(redeemed_at) AS step_back
    FROM redemptions WHERE voucher_id IS NOT NULL AND redemption_id IS NOT NULL AND redeemed_at IS NOT NULL)
GROUP BY voucher_id HAVING unexpected_count > 0
"""

ITERATIVE_Z_SCORES = """
WITH RECURSIVE trimmed(currency, cuts, total, kept) AS (
    SELECT currency, 0, count(*), list(amount) FROM redemptions WHERE isfinite(amount) GROUP BY currency
    UNION ALL
    SELECT currency, cuts + 1, total, list_filter(kept, lambda amount: abs(amount - mean) < 3 * deviation) AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM trimmed)
    WHERE deviation > 0 AND greatest(list_max(kept) - mean, mean - list_min(kept)) >= 3 * deviation)
SELECT currency, cuts AS rounds, len(kept) AS kept_count, total - len(kept) AS removed_count, list_avg(kept) AS mean,
    list_stddev_samp(kept) AS stdev, list_min(kept) AS min_kept, list_max(kept) AS max_kept
FROM trimmed QUALIFY cuts = max(cuts) OVER (PARTITION BY currency)
"""

TAXONOMY_ANCESTRY = """
WITH RECURSIVE nodes AS (
    SELECT object_id, min(parent_id) AS parent FROM taxonomies WHERE object_id IS NOT NULL GROUP BY object_id),
reached(object_id, status, end_id, depth) AS (
    SELECT object_id, if(parent IS NULL, 'rooted', 'dangling'), coalesce(parent, object_id), (parent IS NOT NULL)::INT
    FROM nodes WHERE parent IS NULL OR parent NOT IN (SELECT object_id FROM nodes)
    UNION ALL
    SELECT nodes.object_id, status, end_id, depth + 1 FROM nodes JOIN reached ON parent = reached.object_id)
SELECT object_id, coalesce(status, 'cyclic') AS status, end_id, depth FROM nodes LEFT JOIN reached USING (object_id)
"""
