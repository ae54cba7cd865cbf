"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from assayline.queries.differences_sql import LOGGED_RUNS
from assayline.queries.run_logs_sql import FLATTEN_RUN_HISTORY
from assayline.queries.shared_sql import (
    ALERT_BODY,
    CHANNELS,
    COMPARISON_CTES,
    REDEMPTIONS,
    RUN_CTES,
)

STREAM_ALERTS = (
    f"SELECT *, 'DQ issues' AS subject, {ALERT_BODY} AS body FROM ({LOGGED_RUNS})"
)

STREAM_CELL_REGISTER = """
SELECT source, object_id, column_difference, min(timestamp_checked) OVER cell AS first_seen,
    timestamp_checked AS last_seen, count(DISTINCT timestamp_checked) OVER cell AS run_count, value_source, value_target
FROM difference_log WINDOW cell AS (PARTITION BY source, object_id, column_difference)
QUALIFY row_number() OVER (cell ORDER BY timestamp_checked DESC, value_source DESC, value_target DESC) = 1
"""

STREAM_RULE_STATUS = f"""
WITH {RUN_CTES}
SELECT table_name, expectation_type, column_name, run_time, bool_and(success_status) AS success,
    last(observed_value ORDER BY validation_index, result_index) AS observed_value
FROM (
    SELECT * FROM results WHERE expectation_type IS NOT NULL
    QUALIFY run_number = max(run_number) OVER (PARTITION BY table_name, expectation_type, column_name))
GROUP BY ALL
"""

STREAM_VALIDATE_DAILY = f"""
SELECT day, check_name, count(*) AS element_count, count(*) FILTER (passes IS NULL) AS missing_count,
    count(*) FILTER (NOT passes) AS unexpected_count, unexpected_count = 0 AS success
FROM (
    SELECT redeemed_at::DATE AS day, unnest(['amount_in_range', 'channel_in_set', 'user_present']) AS check_name,
        unnest([amount BETWEEN 0 AND 1000, channel IN {CHANNELS}, user_id IS NOT NULL]) AS passes
    FROM {REDEMPTIONS})
GROUP BY day, check_name
"""

STREAM_DUPLICATE_KEYS = """
SELECT redemption_id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM redemptions WHERE redemption_id IS NOT NULL GROUP BY redemption_id HAVING copies > 1
"""

STREAM_FLATTEN_RUNS = FLATTEN_RUN_HISTORY

STREAM_RECONCILE = f"WITH {COMPARISON_CTES} SELECT * FROM differences"
