"""DuckDB SQL for column-level aggregate checks and table-level shape and schema checks."""

from assayline.queries.shared_sql import APP_USERS, REDEMPTIONS


def _union_with_check_ids(*selects: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {check_id} AS check_id, * FROM ({sql})"
        for check_id, sql in enumerate(selects, 1)
    )


def _aggregate_check_sql(
    statistic: str,
    condition: str,
    count_exprs: str = "",
    rows: str = REDEMPTIONS,
    as_type: str = "DOUBLE",
) -> str:
    return f"""SELECT {count_exprs} ({statistic})::{as_type} AS observed_value,
        coalesce(observed_value {condition}, false) AS success FROM {rows}"""


def _min_max_check_sql(statistic: str, condition: str, is_text: bool = False) -> str:
    number_expr, text_expr = ("NULL", statistic) if is_text else (statistic, "NULL")
    return f"""SELECT {number_expr}::DOUBLE AS observed_number, {text_expr}::VARCHAR AS observed_text,
        coalesce({statistic} {condition}, false) AS success FROM {REDEMPTIONS}"""


CHECK_MIN_MAX = _union_with_check_ids(
    _min_max_check_sql("min(amount)", ">= 0"),
    _min_max_check_sql("max(quantity)", "BETWEEN 1 AND 100"),
    _min_max_check_sql("min(platform_share)", "> 5"),
    _min_max_check_sql("max(billed)", "BETWEEN 100 AND 1000000"),
    _min_max_check_sql(
        "max(redeemed_at)", "BETWEEN '2024-03-30' AND '2024-03-31'", is_text=True
    ),
    _min_max_check_sql("min(settled_on)", ">= '2024-01-01'", is_text=True),
)

CHECK_SUM_MEAN_STDEV = _union_with_check_ids(
    _aggregate_check_sql("sum(billed)", "> 0"),
    _aggregate_check_sql("sum(quantity)", "BETWEEN 0 AND 1000"),
    _aggregate_check_sql("avg(amount)", "BETWEEN 20 AND 80"),
    _aggregate_check_sql("avg(settled)", "BETWEEN 0 AND 20"),
    _aggregate_check_sql("stddev_samp(amount)", "BETWEEN 1 AND 25"),
    _aggregate_check_sql("stddev_samp(platform_share)", "BETWEEN 3 AND 5"),
)


def _median_check_sql(column: str, condition: str) -> str:
    return _aggregate_check_sql(
        f"median({column}::DOUBLE)", condition, f"count({column}) AS value_count,"
    )


CHECK_MEDIAN = _union_with_check_ids(
    _median_check_sql("amount", "BETWEEN 20 AND 40"),
    _median_check_sql("quantity", "> 1"),
    _median_check_sql("billed", "<= 25"),
    _median_check_sql("quota_left", ">= 0"),
)

CHECK_QUANTILES = f"""
WITH sorted AS (
    SELECT unnest(['AMOUNT', 'BILLED', 'QUANTITY']) AS column_name,
        unnest([list(amount), list(billed::DOUBLE), list(quantity::DOUBLE)]) AS numbers
    FROM {REDEMPTIONS}),
observed AS (
    SELECT column_name, share::DOUBLE AS quantile,
        list_sort(numbers)[round_even(share::DOUBLE * (list_count(numbers) - 1), 0)::BIGINT + 1] AS observed_value,
        observed_value IS NOT NULL AND (observed_value BETWEEN low AND high) IS NOT FALSE AS in_range
    FROM sorted,
        (VALUES (0, NULL, 5), (0.25, 10, 25), (0.5, 20, 40), (0.75, 35, NULL), (1, 100, NULL))
            AS ranges(share, low, high))
SELECT *, bool_and(in_range) OVER (PARTITION BY column_name) AS success FROM observed
"""


def _cardinality_check_sql(column: str, observed: str, condition: str) -> str:
    return _aggregate_check_sql(
        observed,
        condition,
        f"count({column}) AS value_count, count(DISTINCT {column}) AS distinct_count,",
    )


_DISTINCT_RATIO_EXPR = "distinct_count / nullif(value_count, 0)"
CHECK_CARDINALITY = _union_with_check_ids(
    _cardinality_check_sql("channel", "distinct_count", "BETWEEN 1 AND 4"),
    _cardinality_check_sql("tenant_id", "distinct_count", "BETWEEN 10 AND 400"),
    _cardinality_check_sql("redeemed_at", "distinct_count", ">= 90"),
    _cardinality_check_sql("redemption_id", _DISTINCT_RATIO_EXPR, "BETWEEN 0.98 AND 1"),
    _cardinality_check_sql("voucher_id", _DISTINCT_RATIO_EXPR, "> 0.5"),
    _cardinality_check_sql("amount", _DISTINCT_RATIO_EXPR, "<= 0.9"),
)


def _mode_check_sql(
    table: str, column: str, expected: list[str], ties_okay: bool = False
) -> str:
    return f"""SELECT mode_value, coalesce(frequency, 0) AS frequency, count(mode_value) OVER () AS mode_count,
        coalesce(bool_or(mode_value IN {expected}) OVER () AND ({ties_okay} OR mode_count = 1), false) AS success
    FROM (SELECT 1) LEFT JOIN (
        SELECT {column} AS mode_value, count(*) AS frequency FROM {table} WHERE {column} IS NOT NULL
        GROUP BY 1 QUALIFY frequency = max(frequency) OVER ()) ON true"""


CHECK_MOST_COMMON_VALUE = _union_with_check_ids(
    _mode_check_sql("redemptions", "country", ["US", "BR"]),
    _mode_check_sql("redemptions", "channel", ["store"], ties_okay=True),
    _mode_check_sql("redemptions", "voucher_id", ["unknown"]),
    _mode_check_sql("alert_evaluations", "source", ["vouchers"]),
    _mode_check_sql("alert_evaluations", "source", ["vouchers"], ties_okay=True),
)


def _kl_divergence_sql(
    column: str,
    bucket_expr: str,
    weight_expr: str,
    extra_count_expr: str,
    threshold: float,
) -> str:
    return f"""SELECT coalesce(sum(n), 0)::BIGINT AS value_count, {extra_count_expr},
        CASE WHEN min(q) > 0 THEN sum(p * ln(p / nullif(q, 0))) END AS observed_value,
        coalesce(observed_value <= {threshold}, false) AS success
    FROM (
        SELECT cell, count(*) AS n, n / sum(n) OVER () AS p, coalesce({weight_expr}, 0)::DOUBLE AS q
        FROM (SELECT {bucket_expr} AS cell FROM {REDEMPTIONS} WHERE {column} IS NOT NULL) GROUP BY cell)"""


def _category_divergence_sql(
    column: str, weights: dict[str, float], threshold: float
) -> str:
    unlisted_count_expr = "coalesce(sum(n) FILTER (q = 0), 0)::BIGINT AS unlisted_count"
    return _kl_divergence_sql(
        column, column, f"(MAP {weights})[cell]", unlisted_count_expr, threshold
    )


def _bin_divergence_sql(
    column: str, edges: list[float], weights_with_tails: list[float]
) -> str:
    bucket_expr = " + ".join(
        [
            *(f"({column} >= {edge})::INT" for edge in edges[:-1]),
            f"({column} > {edges[-1]})::INT",
        ]
    )
    tail_count_expr = (
        f"coalesce(sum(n) FILTER (cell IN (0, {len(edges)})), 0)::BIGINT AS tail_count"
    )
    return _kl_divergence_sql(
        column, bucket_expr, f"{weights_with_tails}[cell + 1]", tail_count_expr, 0.1
    )


CHECK_KL_CATEGORIES = _union_with_check_ids(
    _category_divergence_sql(
        "currency", {"BRL": 0.2, "EUR": 0.3, "JPY": 0.05, "MXN": 0.1, "USD": 0.35}, 0.05
    ),
    _category_divergence_sql(
        "currency",
        dict.fromkeys(["BRL", "EUR", "JPY", "MXN", "USD"], 0.18) | {"XTS": 0.1},
        0.1,
    ),
    _category_divergence_sql(
        "channel", {"web": 0.45, "app": 0.3, "store": 0.2, "phone": 0.05}, 0.1
    ),
)

CHECK_KL_BINS = _union_with_check_ids(
    _bin_divergence_sql(
        "amount", [0, 15, 30, 60, 200], [0.005, 0.2, 0.32, 0.29, 0.17, 0.015]
    ),
    _bin_divergence_sql("tenant_share", [0, 70, 85, 110], [0, 0.6, 0.3, 0.1, 0]),
    _bin_divergence_sql("quantity", [1, 2, 20], [0, 0.55, 0.45, 0]),
)


def _distinct_set_check_sql(
    column: str, expected: list[str], violation_count_expr: str
) -> str:
    return f"""SELECT count(*) AS distinct_count, count(*) FILTER (seen NOT IN {expected}) AS extra_count,
        {len(expected)} - count(*) FILTER (seen IN {expected}) AS absent_count,
        to_json(coalesce(list(seen ORDER BY seen), []))::VARCHAR AS observed_value, {violation_count_expr} = 0 AS success
    FROM (SELECT DISTINCT {column} AS seen FROM redemptions WHERE {column} IS NOT NULL)"""


CHECK_DISTINCT_SETS = _union_with_check_ids(
    _distinct_set_check_sql("channel", ["web", "app", "store", "phone"], "extra_count"),
    _distinct_set_check_sql(
        "channel", ["web", "app", "store", "phone"], "absent_count"
    ),
    _distinct_set_check_sql(
        "currency", ["BRL", "EUR", "JPY", "MXN", "USD"], "extra_count + absent_count"
    ),
    _distinct_set_check_sql("country", ["US", "BR", "NZ"], "absent_count"),
    _distinct_set_check_sql(
        "currency", ["EUR", "USD", "XTS"], "extra_count + absent_count"
    ),
)

CHECK_TABLE_SHAPE = _union_with_check_ids(
    *(
        _aggregate_check_sql("count(*)", condition, rows=relation, as_type="BIGINT")
        for relation, condition in [
            ("redemptions", ">= 100"),
            ("redemptions", "= 5000"),
            ("app_users", "BETWEEN 1 AND 1000"),
            ("(DESCRIBE redemptions)", "BETWEEN 5 AND 20"),
            ("(DESCRIBE redemptions)", "= 21"),
            ("(DESCRIBE app_users)", "<= 13"),
        ]
    )
)


def _column_names_check_sql(
    table: str, condition: str, observed: str = "to_json(found)"
) -> str:
    return f"""SELECT {observed}::VARCHAR AS observed_value, {condition} AS success
    FROM (SELECT list(upper(column_name)) AS found FROM (DESCRIBE {table}))"""


_TAXONOMY_COLUMNS = (
    "OBJECT_ID PARENT_ID TITLE SLUG SORT_RANK WEIGHT VALID_FROM STYLE LOADED_AT".split()
)
CHECK_COLUMN_NAMES = _union_with_check_ids(
    _column_names_check_sql("taxonomies", f"found = {_TAXONOMY_COLUMNS}"),
    _column_names_check_sql("taxonomies", f"found = {_TAXONOMY_COLUMNS[::-1]}"),
    _column_names_check_sql(
        "taxonomies", f"list_sort(found) = {sorted(_TAXONOMY_COLUMNS)}"
    ),
    _column_names_check_sql(
        "redemptions", "list_sort(found) = ['AMOUNT', 'VOUCHER_ID']"
    ),
    _column_names_check_sql(
        "redemptions", "list_has_all(found, ['AMOUNT', 'VOUCHER_ID'])"
    ),
    _column_names_check_sql("redemptions", "found[2] = 'VOUCHER_ID'", observed="NULL"),
    _column_names_check_sql("redemptions", "found[1] = 'AMOUNT'", observed="NULL"),
    _column_names_check_sql(
        "redemptions", "list_contains(found, 'COUPON')", observed="NULL"
    ),
)


def _column_type_check_sql(rows: str, column: str, expected: list[str]) -> str:
    return f"""SELECT CASE
            WHEN column_type LIKE '%INT%' THEN 'int64' WHEN column_type IN ('FLOAT', 'DOUBLE') THEN 'float64'
            WHEN column_type LIKE 'DECIMAL%' THEN 'decimal' WHEN column_type = 'BOOLEAN' THEN 'bool'
            WHEN column_type = 'VARCHAR' THEN 'str' ELSE 'other'
        END AS observed_type, observed_type IN {expected} AS success
    FROM (DESCRIBE SELECT {column} FROM {rows})"""


CHECK_COLUMN_TYPES = _union_with_check_ids(
    _column_type_check_sql(REDEMPTIONS, "redemption_id", ["int64"]),
    _column_type_check_sql(REDEMPTIONS, "quantity", ["int64"]),
    _column_type_check_sql(REDEMPTIONS, "redeemed_at", ["str"]),
    _column_type_check_sql(REDEMPTIONS, "amount", ["int64", "str"]),
    _column_type_check_sql(REDEMPTIONS, "billed", ["float64", "decimal"]),
    _column_type_check_sql(REDEMPTIONS, "settled_on", ["date"]),
    _column_type_check_sql(APP_USERS, "is_verified", ["bool"]),
    _column_type_check_sql(APP_USERS, "postal_code", ["int64"]),
)
