"""DuckDB SQL for alerts and reports based on the difference log."""

from assayline.queries.shared_sql import (
    ALERT_BODY,
    NULL_LIKE,
    COMPARISON_CTES,
    WHITESPACE_PATTERN,
    normalize_text,
)

LOGGED_RUNS = "SELECT source, timestamp_checked, count(*) AS difference_count FROM difference_log GROUP BY ALL"
_IN_WINDOW = "timestamp_checked BETWEEN '2024-03-29 09:30:00' AND '2024-03-30 09:30:00'"

RUNS_IN_WINDOW = f"SELECT * FROM ({LOGGED_RUNS}) WHERE {_IN_WINDOW}"

DIFFERENCE_ALERT = f"""
SELECT source, count(*) FILTER ({_IN_WINDOW}) OVER (PARTITION BY source) AS runs_in_window, timestamp_checked,
    difference_count, 'DQ issues' AS subject, {ALERT_BODY} AS body
FROM ({LOGGED_RUNS})
QUALIFY runs_in_window > 0 AND timestamp_checked = max(timestamp_checked) OVER (PARTITION BY source)
"""

DAILY_RECONCILE_AND_ALERT = f"""
WITH {COMPARISON_CTES},
grown AS (
    SELECT *, timestamp_checked = max(timestamp_checked) OVER (PARTITION BY source) AS is_newest
    FROM (
        SELECT source, timestamp_checked FROM difference_log
        UNION ALL SELECT source, TIMESTAMP '2024-04-01 09:00:00' FROM differences WHERE source = 'taxonomies')),
watched AS (
    SELECT source, max(scheduled_time) AS window_start FROM alert_evaluations
    WHERE succeeded AND scheduled_time < '2024-04-01 09:30:00' GROUP BY source)
SELECT source, window_start,
    count(*) FILTER (timestamp_checked BETWEEN window_start AND '2024-04-01 09:30:00') > 0 AS fired,
    CASE WHEN fired THEN count(*) FILTER (is_newest) END AS difference_count,
    CASE WHEN fired THEN 'DQ issues' END AS subject, count(timestamp_checked) AS log_rows
FROM watched LEFT JOIN grown USING (source) GROUP BY source, window_start
"""

LATEST_DIFFERENCE_COUNT = f"""
SELECT * FROM ({LOGGED_RUNS}) QUALIFY timestamp_checked = max(timestamp_checked) OVER (PARTITION BY source)
"""

LATEST_DIFFERENCES = """
SELECT * FROM difference_log QUALIFY timestamp_checked = max(timestamp_checked) OVER (PARTITION BY source)
"""

ALERT_HISTORY = f"""
WITH windows AS (
    SELECT source, scheduled_time,
        lag(scheduled_time) OVER (PARTITION BY source ORDER BY scheduled_time) AS window_start
    FROM alert_evaluations WHERE succeeded)
SELECT windows.*, count(timestamp_checked) AS runs_in_window, count(timestamp_checked) > 0 AS fired,
    max(timestamp_checked) AS latest_checked, arg_max(difference_count, timestamp_checked) AS difference_count
FROM windows LEFT JOIN ({LOGGED_RUNS}) AS runs ON runs.source = windows.source
    AND timestamp_checked BETWEEN coalesce(window_start, timestamp_checked) AND scheduled_time
GROUP BY ALL
"""

_OCCURRENCES_CTE = """
sightings AS (
    SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY timestamp_checked) AS run_number
    FROM (SELECT DISTINCT source, object_id, column_difference, timestamp_checked FROM difference_log)),
runs AS (SELECT DISTINCT source, run_number, timestamp_checked FROM sightings)"""

DIFFERENCE_RUN_CHANGES = f"""
WITH {_OCCURRENCES_CTE},
counted AS (
    SELECT source, timestamp_checked, count(*) AS cell_count,
        count(*) FILTER (list_contains(seen_in, run_number - 1)) AS persisting,
        count(*) FILTER (list_min(seen_in) = run_number) AS first_time,
        count(*) FILTER (NOT list_contains(seen_in, run_number + 1)) AS gone_next
    FROM (SELECT *, list(run_number) OVER (PARTITION BY source, object_id, column_difference) AS seen_in FROM sightings)
    GROUP BY ALL)
SELECT source, timestamp_checked, lag(timestamp_checked) OVER in_order AS previous_checked, cell_count, persisting,
    cell_count - persisting - first_time AS recurring, first_time, lag(gone_next, 1, 0) OVER in_order AS resolved
FROM counted WINDOW in_order AS (PARTITION BY source ORDER BY timestamp_checked)
"""

DIFFERENCE_EPISODES = f"""
WITH {_OCCURRENCES_CTE},
episodes AS (
    SELECT source, object_id, column_difference, min(timestamp_checked) AS first_seen,
        max(timestamp_checked) AS last_seen, count(*) AS run_count, max(run_number) + 1 AS run_number
    FROM (
        SELECT *, run_number - row_number() OVER (PARTITION BY source, object_id, column_difference ORDER BY run_number)
            AS island
        FROM sightings)
    GROUP BY source, object_id, column_difference, island)
SELECT episodes.* EXCLUDE (run_number), timestamp_checked AS resolved_at, timestamp_checked IS NULL AS is_open
FROM episodes LEFT JOIN runs USING (source, run_number)
"""

DIFFERENCE_TOP_OBJECTS = """
SELECT source, row_number() OVER (PARTITION BY source ORDER BY run_count DESC, cell_count DESC, object_id)::INT AS rank,
    * EXCLUDE (source)
FROM (
    SELECT source, object_id, count(DISTINCT timestamp_checked) AS run_count,
        count(DISTINCT (timestamp_checked, column_difference)) AS cell_count, max(timestamp_checked) AS last_seen,
        string_agg(DISTINCT column_difference, ',' ORDER BY column_difference) AS column_names
    FROM difference_log GROUP BY ALL)
QUALIFY rank <= 20
"""


def _as_number(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN TRY_CAST({expr} AS DECIMAL(38, 12)) END"


DIFFERENCE_VALUE_PATTERNS = f"""
WITH causes AS (
    SELECT source, column_difference, object_id, CASE
            WHEN ours IN {NULL_LIKE} THEN 'source_missing'
            WHEN theirs IN {NULL_LIKE} THEN 'target_missing'
            WHEN {_as_number("ours")} = {_as_number("theirs")} THEN 'same_number'
            WHEN regexp_replace(ours, '{WHITESPACE_PATTERN}', '', 'g') = regexp_replace(theirs, '{WHITESPACE_PATTERN}', '', 'g')
                THEN 'spacing'
            WHEN starts_with(ours, theirs) THEN 'truncated' ELSE 'other'
        END AS cause
    FROM (
        SELECT DISTINCT *, {normalize_text("value_source")} AS ours, {normalize_text("value_target")} AS theirs
        FROM difference_log))
SELECT source, column_difference, cause, count(*) AS difference_count, count(DISTINCT object_id) AS object_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, column_difference) AS share
FROM causes GROUP BY source, column_difference, cause
"""
