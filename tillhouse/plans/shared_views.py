"""DuckDB views shared by the plans' reference queries. All timestamps are timezone-naive UTC.

The views deliberately reimplement the parsing and validation rules so that they do not inherit bugs from the library.
"""

from __future__ import annotations

_STRING_OR_FILLER = r'"(?:[^"\\]|\\.)*"|[^"{}]'
_LEADING_OBJECT = rf"^\s*\{{(?:{_STRING_OR_FILLER}|\{{(?:{_STRING_OR_FILLER})*\}})*\}}"

_VALID_USER_SQL = (
    "coalesce(user_id IS NOT NULL AND age > 0 AND length(signup_date) = 10, false)"
)
_VALID_TRANSACTION_SQL = "coalesce(price > 0 AND quantity > 0 AND abs(total - price * quantity) <= 0.05 * total, false)"
_VALID_CLICK_SQL = (
    "coalesce(event_id IS NOT NULL AND user_id IS NOT NULL AND length(ts) >= 20, false)"
)


def _parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a UTC timestamp, or returns null if parsing fails."""
    local_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""timezone('UTC', try_cast(CASE
        WHEN {expr} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({expr}, '{local_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr}
        WHEN regexp_full_match({expr}, '{local_pattern}') THEN {expr} || 'Z' END AS TIMESTAMPTZ))"""


def _landing_table_sql(table: str) -> str:
    """Build a subquery that reads a landing table and adds each row's ``run_date``."""
    return f"""(SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at),
        timezone('UTC', landed_at)::DATE + 1 AS run_date FROM {table})"""


def _validate_users_sql(relation: str) -> str:
    return rf"""SELECT *, {_VALID_USER_SQL} AS is_valid,
        try_cast(CASE WHEN regexp_full_match(signup_date, '\d{{4}}-\d\d-\d\d') AND signup_date NOT LIKE '0000%'
            THEN signup_date END AS DATE) AS signed_up FROM {relation}"""


def _validate_transactions_sql(relation: str) -> str:
    return f"SELECT *, {_VALID_TRANSACTION_SQL} AS is_valid, {_parse_timestamp_sql('created_at')} AS instant FROM {relation}"


def _validate_clicks_sql(relation: str) -> str:
    return f"""SELECT *, {_VALID_CLICK_SQL} AS is_valid, {_parse_timestamp_sql("ts")} AS instant,
        string_split(page, '?')[1] AS page_path FROM {relation}"""


def _fields(relation: str, separator: str, skip: int = 0) -> str:
    """Build a subquery of each data line's ``file_path`` and unquoted field list ``f``, omitting the first ``skip``."""
    return rf"""(SELECT file_path, list_transform(
            regexp_extract_all(line_text || '{separator}', '("(?:[^"]|"")*"|[^{separator}]*){separator}', 1),
            lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        )[{skip + 1}:] AS f FROM {relation} WHERE line_no > 1 AND regexp_matches(line_text, '\S'))"""


def _parse_integer_sql(expr: str) -> str:
    return rf"try_cast(CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN {expr} END AS INTEGER)"


def _parse_double_sql(expr: str) -> str:
    return rf"try_cast(CASE WHEN regexp_full_match({expr}, '[\d.eE+-]+|NaN|[+-]?Infinity') THEN {expr} END AS DOUBLE)"


def _user_fields_sql(fields_sql: str) -> str:
    return f"""(SELECT file_path, f[1] AS user_id, f[2] AS signup_date, f[3] AS country, {_parse_integer_sql("f[4]")} AS age,
        f[5] AS signup_channel FROM {fields_sql})"""


def _export_fields_sql(relation: str) -> str:
    """Build a subquery that splits files whose header starts with a tab into fields, dropping the index column."""
    export_files_sql = f"(SELECT file_path FROM {relation} WHERE line_no = 1 AND starts_with(line_text, chr(9)))"
    return _fields(
        f"(SELECT * FROM {relation} WHERE file_path IN {export_files_sql})",
        "\t",
        skip=1,
    )


def _transaction_fields_sql(fields_sql: str) -> str:
    return f"""(SELECT file_path, f[1] AS transaction_id, f[2] AS user_id, f[3] AS item_id, f[4] AS item_category,
        {_parse_double_sql("f[5]")} AS price, {_parse_integer_sql("f[6]")} AS quantity, {_parse_double_sql("f[7]")} AS total,
        f[8] AS currency, f[9] AS payment_type, f[10] AS created_at FROM {fields_sql})"""


def _click_fields_sql(
    relation: str, json_column: str, time_keys: tuple[str, ...]
) -> str:
    """Build a subquery that adds the leading JSON object in ``json_column`` as ``document``, plus its click columns."""
    time_exprs = ", ".join(f"document ->> '{key}'" for key in time_keys)
    return rf"""(SELECT *, document ->> 'event_id' AS event_id, document ->> 'user_id' AS user_id,
            document ->> 'page' AS page, document ->> 'action' AS action, coalesce({time_exprs}) AS ts
        FROM (SELECT *, CASE WHEN json_valid(head) THEN head END AS document
            FROM (SELECT *, regexp_extract({json_column}, '{_LEADING_OBJECT}') AS head FROM {relation})))"""


_CLICK_LINES_SQL = (
    r"(SELECT * FROM click_json_lines WHERE regexp_matches(line_text, '\S'))"
)
_DELIVERY_RECORDS_SQL = r"""(SELECT file_path, generate_subscripts(pieces, 1) AS record_no, unnest(pieces) AS piece
    FROM (SELECT file_path, list_filter(
        list_transform(string_split(file_text, '{"event_id"'), lambda x, i: if(i = 1, x, '{"event_id"' || x)),
        lambda x: regexp_matches(x, '\S')) AS pieces FROM delivery_files))"""

# Each view may reference earlier views. The ``judged`` views keep all rows and add ``is_valid`` and the parsed time.
SHARED_VIEWS = {
    "judged_users": _validate_users_sql(_landing_table_sql("raw_users")),
    "judged_transactions": _validate_transactions_sql(
        _landing_table_sql("raw_transactions")
    ),
    "judged_clicks": _validate_clicks_sql(_landing_table_sql("raw_clickstream")),
    "judged_user_lines": _validate_users_sql(
        _user_fields_sql(_fields("user_csv_lines", ","))
    ),
    "judged_transaction_lines": _validate_transactions_sql(
        _transaction_fields_sql(_fields("transaction_csv_lines", ","))
    ),
    "judged_tab_lines": _validate_transactions_sql(
        _transaction_fields_sql(_export_fields_sql("transaction_csv_lines"))
    ),
    "judged_user_tab_lines": _validate_users_sql(
        _user_fields_sql(_export_fields_sql("user_csv_lines"))
    ),
    "judged_click_lines": _validate_clicks_sql(
        _click_fields_sql(_CLICK_LINES_SQL, "line_text", ("ts",))
    ),
    "reread_click_lines": _validate_clicks_sql(
        _click_fields_sql(_CLICK_LINES_SQL, "line_text", ("ts", "timestamp"))
    ),
    "judged_payloads": _validate_clicks_sql(
        _click_fields_sql("stream_records", "payload", ("ts", "timestamp"))
    ),
    "judged_pieces": _validate_clicks_sql(
        _click_fields_sql(_DELIVERY_RECORDS_SQL, "piece", ("ts", "timestamp"))
    ),
    "valid_users": "SELECT * FROM judged_users WHERE is_valid",
    "current_users": """SELECT * FROM valid_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
        landed_at DESC, signup_date DESC, age DESC, country DESC NULLS LAST, signup_channel DESC NULLS LAST) = 1""",
    "sales": "SELECT * FROM judged_transactions WHERE is_valid AND isfinite(total)",
    "timed_sales": "SELECT * FROM sales WHERE instant IS NOT NULL",
    "basket_items": """SELECT DISTINCT user_id, instant, item_id FROM timed_sales
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL""",
    "valid_clicks": "SELECT * FROM judged_clicks WHERE is_valid",
    "timed_clicks": "SELECT * FROM valid_clicks WHERE instant IS NOT NULL",
}
