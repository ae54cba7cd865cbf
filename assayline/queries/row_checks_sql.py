"""DuckDB SQL for row-level checks."""

from assayline.queries.shared_sql import (
    APP_USERS,
    CHANNELS,
    REDEMPTIONS,
    WHITESPACE_PATTERN,
    is_json,
    try_parse_json,
)


def _build_failure_counts_sql(*checks: tuple[str, str, str]) -> str:
    """Build a query that counts failing rows for each (relation, columns, predicate) check.

    A row is skipped when all of the space-separated columns are null. All other rows must satisfy the predicate.
    """
    return "\nUNION ALL\n".join(
        f"""SELECT {check_id} AS check_id, count(*) AS element_count, count(*) FILTER (skipped) AS missing_count,
            count(*) FILTER (NOT skipped AND passes IS NOT TRUE) AS unexpected_count,
            100 * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
            unexpected_count = 0 AS success
        FROM (SELECT {" AND ".join(f"{name} IS NULL" for name in columns.split())} AS skipped, {predicate} AS passes
            FROM {relation})"""
        for check_id, (relation, columns, predicate) in enumerate(checks, start=1)
    )


def _unique_check(relation: str, columns: str) -> tuple[str, str, str]:
    return (
        relation,
        columns,
        f"count(*) OVER (PARTITION BY {', '.join(columns.split())}) = 1",
    )


def _monotonic_check(column: str, operator: str) -> tuple[str, str, str]:
    relation = f"(SELECT redemption_id, if(redemption_id IS NULL, NULL, {column}) AS checked FROM {REDEMPTIONS})"
    direction = "ASC" if operator.startswith(">") else "DESC"
    previous_value = f"lag(checked) OVER (PARTITION BY checked IS NULL ORDER BY redemption_id, checked {direction})"
    return relation, "checked", f"coalesce(checked {operator} {previous_value}, true)"


def _z_score(column: str) -> str:
    return f"(({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0))"


def _is_date(expr: str, pattern: str, date_format: str) -> str:
    return f"(regexp_full_match({expr}, '{pattern}') AND year(try_strptime({expr}, '{date_format}')) > 0)"


_ISO_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_SLASH_DATE_PATTERN = r"\d\d?/\d\d?/\d{4}"
COUNTRY_CURRENCY_PREDICATE = "country || '|' || currency IN ('US|USD', 'BR|BRL', 'DE|EUR', 'ES|EUR', 'MX|MXN', 'JP|JPY')"

CHECK_NULLS = f"""
WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {REDEMPTIONS}) ON COLUMNS(*) INTO NAME name VALUE present)
SELECT expectation, upper(name) AS column_name, total AS element_count,
    if(wants_value, total - present, present) AS unexpected_count,
    100 * if(wants_value, total - present, present) / nullif(total, 0) AS unexpected_percent,
    present = if(wants_value, total, 0) AS success
FROM counts, (SELECT count(*) AS total FROM redemptions),
    (VALUES ('expect_column_values_to_not_be_null', true), ('expect_column_values_to_be_null', false))
        AS checks(expectation, wants_value)
"""

CHECK_VALUE_SETS = _build_failure_counts_sql(
    (REDEMPTIONS, "channel", f"channel IN {CHANNELS}"),
    (REDEMPTIONS, "platform_share", "platform_share IN (5, 10, 15)"),
    (REDEMPTIONS, "amount", "false"),
    (REDEMPTIONS, "country", "country NOT IN ('', '??')"),
    (REDEMPTIONS, "currency", "currency <> 'usd'"),
)

CHECK_VALUE_RANGES = _build_failure_counts_sql(
    (REDEMPTIONS, "amount", "amount BETWEEN 0 AND 1000"),
    (REDEMPTIONS, "amount", "amount > 0"),
    (REDEMPTIONS, "quantity", "quantity >= 1 AND quantity < 250"),
    (REDEMPTIONS, "billed", "billed <= 500.5"),
    (REDEMPTIONS, "redeemed_at", "redeemed_at BETWEEN '2024-01-01' AND '2024-03-31'"),
    (REDEMPTIONS, "settled_on", "settled_on BETWEEN '2024-01-01' AND '2024-03-31'"),
)

CHECK_VALUE_LENGTHS = _build_failure_counts_sql(
    (APP_USERS, "display_name", "length(display_name) BETWEEN 2 AND 40"),
    (APP_USERS, "email", "length(email) <= 254"),
    (APP_USERS, "postal_code", "length(postal_code) = 5"),
    (APP_USERS, "created_at", "length(created_at) = 10"),
)

CHECK_PATTERNS = _build_failure_counts_sql(
    (
        APP_USERS,
        "email",
        r"regexp_matches(email, '^[\p{L}\p{N}_.+-]+@[a-z]+\.example\n?$')",
    ),
    (APP_USERS, "phone", r"regexp_matches(phone, '^\+\p{Nd}{11}\n?$')"),
    (APP_USERS, "display_name", r"NOT regexp_matches(display_name, '\p{Nd}')"),
    (APP_USERS, "tier", "NOT regexp_matches(tier, '[;,]')"),
)

CHECK_PATTERN_LISTS = _build_failure_counts_sql(
    (
        APP_USERS,
        "phone",
        r"regexp_matches(phone, '^(\+999[0-9]{8}|\(999\) [0-9]{4}-[0-9]{4})\n?$')",
    ),
    (
        APP_USERS,
        "email",
        rf"contains(email, '@') AND regexp_matches(email, '^[^{WHITESPACE_PATTERN[1:]}*\.example\n?$')",
    ),
    (
        APP_USERS,
        "display_name",
        f"NOT regexp_matches(display_name, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$|<[a-z]+>')",
    ),
    (APP_USERS, "postal_code", "NOT regexp_matches(postal_code, '[A-Za-z]|^-')"),
)

CHECK_DATE_FORMAT = _build_failure_counts_sql(
    (APP_USERS, "birth_date", _is_date("birth_date", _ISO_DATE_PATTERN, "%Y-%m-%d")),
    (APP_USERS, "birth_date", _is_date("birth_date", _SLASH_DATE_PATTERN, "%m/%d/%Y")),
    (
        APP_USERS,
        "birth_date",
        _is_date(
            "birth_date", rf"{_ISO_DATE_PATTERN}T\d\d?:\d\d?:\d\d?", "%Y-%m-%dT%H:%M:%S"
        ),
    ),
    (APP_USERS, "created_at", _is_date("created_at", _ISO_DATE_PATTERN, "%Y-%m-%d")),
)

_COMMON_DATE_FORMATS = [
    (_ISO_DATE_PATTERN, "%Y-%m-%d"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (_SLASH_DATE_PATTERN, "%m/%d/%Y"),
    (_SLASH_DATE_PATTERN, "%d/%m/%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    (rf"{_ISO_DATE_PATTERN}T\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    (rf"{_ISO_DATE_PATTERN} \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
]
CHECK_DATE_PARSEABLE = _build_failure_counts_sql(
    *(
        (
            APP_USERS,
            column,
            " OR ".join(
                _is_date(f"trim({column}, ' ')", *spec) for spec in _COMMON_DATE_FORMATS
            ),
        )
        for column in ("birth_date", "deleted_on")
    )
)

CHECK_JSON_PARSEABLE = _build_failure_counts_sql(
    (APP_USERS, "preferences", is_json("preferences")),
    (REDEMPTIONS, "details", is_json("details")),
)


def is_integer_between(expr: str, min_value: int, max_value: int) -> str:
    return f"TRY_CAST({expr}::VARCHAR AS DOUBLE) IN (SELECT * FROM generate_series({min_value}, {max_value}))"


_PREFERENCES_SUBQUERY = (
    f"(SELECT preferences, {try_parse_json('preferences')} AS body FROM app_users)"
)
CHECK_JSON_SCHEMA = _build_failure_counts_sql(
    (
        _PREFERENCES_SUBQUERY,
        "preferences",
        rf"""json_extract_string(body, '$.lang') IN ('en', 'es', 'pt', 'de')
        AND {is_integer_between("json_extract(body, '$.digest_days')", 1, 30)}
        AND (NOT json_exists(body, '$.theme') OR json_type(body, '$.theme') = 'VARCHAR'
            AND regexp_matches(json_extract_string(body, '$.theme'), '^[a-z]+\n?$'))
        AND (NOT json_exists(body, '$.alerts') OR json_type(body, '$.alerts') = 'OBJECT')
        AND (NOT json_exists(body, '$.alerts.email') OR json_type(body, '$.alerts.email') = 'BOOLEAN')""",
    ),
    (_PREFERENCES_SUBQUERY, "preferences", "json_type(body) IN ('OBJECT', 'NULL')"),
)

CHECK_COLUMN_PAIRS = _build_failure_counts_sql(
    (REDEMPTIONS, "billed settled", "billed = settled"),
    (REDEMPTIONS, "billed settled", "billed >= settled"),
    (REDEMPTIONS, "settled_on redeemed_at", "settled_on >= redeemed_at"),
    (REDEMPTIONS, "tenant_share platform_share", "tenant_share > platform_share"),
    (REDEMPTIONS, "loaded_at redeemed_at", "loaded_at = redeemed_at"),
)

CHECK_PAIR_SET = _build_failure_counts_sql(
    (REDEMPTIONS, "country currency", COUNTRY_CURRENCY_PREDICATE),
    (
        REDEMPTIONS,
        "country currency",
        f"{COUNTRY_CURRENCY_PREDICATE} OR country = 'US' AND currency IS NULL OR country IS NULL AND currency = 'EUR'",
    ),
)

CHECK_MULTICOLUMN_SUM = _build_failure_counts_sql(
    (
        REDEMPTIONS,
        "tenant_share agent_share platform_share",
        "list_sum([tenant_share, agent_share, platform_share]) = 100",
    ),
    (
        REDEMPTIONS,
        "tenant_share platform_share",
        "list_sum([tenant_share, platform_share]) = 100",
    ),
)

CHECK_UNIQUE_WITHIN_RECORD = _build_failure_counts_sql(
    (REDEMPTIONS, "user_id referrer_id", "user_id IS DISTINCT FROM referrer_id"),
    (
        REDEMPTIONS,
        "user_id referrer_id approver_id",
        """(user_id IS DISTINCT FROM referrer_id) AND (user_id IS DISTINCT FROM approver_id)
        AND (referrer_id IS DISTINCT FROM approver_id)""",
    ),
    (
        REDEMPTIONS,
        "tenant_share platform_share",
        "tenant_share IS DISTINCT FROM platform_share",
    ),
)

CHECK_UNIQUE_VALUES = _build_failure_counts_sql(
    _unique_check(REDEMPTIONS, "redemption_id"),
    _unique_check(REDEMPTIONS, "voucher_id"),
    _unique_check(REDEMPTIONS, "redeemed_at"),
    _unique_check(APP_USERS, "email"),
)

CHECK_COMPOUND_UNIQUE = _build_failure_counts_sql(
    _unique_check(REDEMPTIONS, "voucher_id user_id redeemed_at"),
    _unique_check(REDEMPTIONS, "redemption_id tenant_id"),
    _unique_check("lineitem", "l_orderkey l_linenumber"),
)

CHECK_MONOTONIC = _build_failure_counts_sql(
    _monotonic_check("redeemed_at", ">="),
    _monotonic_check("redemption_id", ">="),
    _monotonic_check("redemption_id", ">"),
    _monotonic_check("quota_left", "<="),
    _monotonic_check("quota_left", "<"),
)

CHECK_Z_SCORES = _build_failure_counts_sql(
    (REDEMPTIONS, "amount", f"abs({_z_score('amount')}) < 3"),
    (REDEMPTIONS, "quantity", f"abs({_z_score('quantity')}) < 4"),
    (REDEMPTIONS, "tenant_share", f"abs({_z_score('tenant_share')}) < 1.5"),
    (REDEMPTIONS, "tenant_share", f"{_z_score('tenant_share')} < 1.5"),
)
