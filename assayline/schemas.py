"""Schemas for the configuration tables and the logs written by the jobs."""

RULES = "table_name string, column_name string, expectation string, parameters string"
MAPPINGS = "collection_name string, source_column string, target_column string"
EXPORT = "collection_name string, document string"

# Per-table validation logs.
RAW_RUNS = "run_status boolean, run_id string, run_validation string"
CLEAN_RESULTS = (
    "expectation_type string, runtime timestamp_ntz, expectation_config string, observed_value string, "
    "success_status boolean"
)

# The same logs combined across tables. The history also records each result's run ID and position within the run.
COMBINED_RAW_RUNS = f"table_name string, {RAW_RUNS}"
COMBINED_CLEAN_RESULTS = f"table_name string, {CLEAN_RESULTS}"
RESULT_HISTORY = f"table_name string, run_id string, validation_index int, result_index int, {CLEAN_RESULTS}"

DIFFERENCES = (
    "object_id string, value_source string, value_target string, column_difference string, "
    "timestamp_checked timestamp_ntz, source string"
)
FINISHED_RUNS = "source string, target_table string, timestamp_checked timestamp_ntz"

ALERTS = (
    "source string, timestamp_checked timestamp_ntz, difference_count bigint, subject string, body string, "
    "recipient string, scheduled_time timestamp_ntz, runs_in_window bigint"
)
ALERT_EVALUATIONS = "source string, scheduled_time timestamp_ntz, succeeded boolean"

HISTOGRAMS = "column_name string, cut_points array<double>, weights array<double>"
