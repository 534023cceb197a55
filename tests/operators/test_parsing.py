"""Tests for parsing lines, payloads and concatenated JSON into schema columns. Malformed inputs are synthetic."""

import json
from collections import Counter
from itertools import product

import pytest

from tests.support import START, assert_same_rows, frame, collect_rows
from tillhouse.analytics.click_files import key_drift
from tillhouse.datasets import (
    CLICKS,
    DELIVERY_FILES_SCHEMA,
    LINES_SCHEMA,
    TRANSACTIONS,
    USERS,
)
from tillhouse.functions.csv_fields import TAB_EXPORT
from tillhouse.operators import parsing

COMPLETE_JSON_LINES = [
    '{"event_id": "E1", "user_id": 42, "page": "/a?q=\\"b\\",}", "action": null, "ts": ""}',
    ' {"ts":"t","more":{"page":[1,{"x":"}"}]},"\\u0070age":"caf\\u00e9 \\ud83d\\ude00","ok":true,"n":-1.5} ',
    '{"page": "it\'s",\t"Action": "a\\\\", "tags": ["x", ","], "": ":"}',
]
EDGE_CASE_JSON_LINES = [
    '{"page": "first", "page": 2}',
    '{"page": "a"}{"page": "b"}',
    '{"page": "a"},{"end":0}',
    '{"page": "a"} trailing',
    '{"page": "a",}',
    '{"page": "raw\ttab"}',
    '{"page": "bad \\x escape"}',
    '{"user_id": 007}',
    '{"_corrupt_record": "x"}',
    "{'page': 'a'}",
    '[{"page": "a"}]',
    '"page"',
    "{}",
]
JSON_LINES = [
    line[:length] for line in COMPLETE_JSON_LINES for length in range(len(line) + 1)
] + EDGE_CASE_JSON_LINES
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def make_lines_df(spark, lines):
    return frame(
        spark,
        [("file", line_no, text, START) for line_no, text in enumerate(lines, 1)],
        LINES_SCHEMA,
    )


def leading_object(text):
    """Parse the leading JSON object of ``text`` with Python's decoder; return it (or None) and the trailing text."""
    try:
        value, end = json.JSONDecoder().raw_decode(text.strip())
    except json.JSONDecodeError:
        return None, ""
    return (value if isinstance(value, dict) else None), text.strip()[end:]


def test_truncated_json_lines_match_python_parser(spark):
    expected = []
    for text in filter(str.strip, JSON_LINES):
        record, _ = leading_object(text)
        values = [(record or {}).get(key) for key in CLICKS.columns]
        expected.append(
            (
                text,
                *(None if value is None else str(value) for value in values),
                record is None,
            )
        )
    parsed_df = parsing.parse_json_lines(make_lines_df(spark, JSON_LINES), CLICKS)
    assert_same_rows(
        parsed_df.select("line_text", *CLICKS.columns, "damaged"), expected
    )


def test_keys_and_value_types_match_python_parser_for_complete_objects(spark):
    records = [
        record
        for record, trailing in map(leading_object, JSON_LINES)
        if record and not trailing
    ]
    expected = Counter(
        (key, JSON_TYPE_NAMES.get(type(value), "null"))
        for record in records
        for key, value in record.items()
    )
    drift_df = key_drift(make_lines_df(spark, JSON_LINES)).select(
        "key_name", "value_kind", "line_count"
    )
    assert_same_rows(drift_df, [(*pair, count) for pair, count in expected.items()])


def test_duplicate_key_uses_last_value_regardless_of_whitespace_or_apostrophes(spark):
    values = ['"U"', "null", "7", "1.50", "[1, 2]", "true"]
    lines = [
        f'{{"page": "{first} {last}",{whitespace}"note": "{note}", "user_id": {values[first]}, "user_id": {values[last]}}}'
        for first, last, whitespace, note in product(
            range(6), range(6), ["", " ", "\t"], ["", "it's"]
        )
    ]
    parsed_df = (
        parsing.parse_json_lines(make_lines_df(spark, lines), CLICKS)
        .select("page", "user_id")
        .distinct()
    )
    expected_values = ["U", None, "7", "1.5", "[1,2]", "true"]
    assert_same_rows(
        parsed_df,
        [
            (f"{first} {last}", expected_values[last])
            for first, last in product(range(6), repeat=2)
        ],
    )


def test_any_number_of_extra_fields_is_ignored(spark):
    parsed_df = parsing.parse_csv_lines(
        make_lines_df(spark, ["header", "U1,d,FR,30,web" + ",x" * 1_100_000]), USERS
    )
    assert collect_rows(parsed_df) == [("U1", "d", "FR", 30, "web")]


def test_unpaired_surrogate_does_not_affect_other_fields(spark):
    parsed_df = parsing.parse_json_lines(
        make_lines_df(spark, ['{"event_id": "E1", "page": "cut \\ud83d"}']), CLICKS
    )
    assert collect_rows(parsed_df.select("event_id", "damaged")) == [("E1", False)]


def test_csv_fields_map_to_columns_by_position(spark):
    expected = {
        "U1,2024-01-01,FR,30,web,extra": ("U1", "2024-01-01", "FR", 30, "web"),
        'U2,,"",+7,"a, ""b"" \\"': ("U2", None, None, 7, 'a, "b" \\'),
        " U3 ,x": (" U3 ", "x", None, None, None),
        "#U4,x,NA,34.0,null": ("#U4", "x", "NA", None, "null"),
        "U5,x,y,2147483648,z": ("U5", "x", "y", None, "z"),
        "U6,x,y, 5,z": ("U6", "x", "y", None, "z"),
        "1\tU7\tx": ("1\tU7\tx", None, None, None, None),
    }
    lines_df = make_lines_df(spark, ["any,header", "", " ", *expected])
    assert_same_rows(parsing.parse_csv_lines(lines_df, USERS), expected.values())


@pytest.mark.parametrize(
    ("texts", "converts"),
    [
        (["1.5", "-.5", "2.", "1e3", "NaN", "-Infinity"], True),
        (["1.5f", "0x1p3", "inf"], False),
    ],
)
def test_amounts_are_cast_only_from_standard_numeric_formats(spark, texts, converts):
    lines_df = make_lines_df(spark, ["header", *(f"T,U,I,c,{text}" for text in texts)])
    prices_df = parsing.parse_csv_lines(lines_df, TRANSACTIONS).select("price")
    assert_same_rows(
        prices_df, [(float(text) if converts else None,) for text in texts]
    )


def test_tab_export_drops_index_column_and_shifts_fields_on_missing_tab(spark):
    lines_df = make_lines_df(
        spark,
        [
            "\tuser_id",
            "1\tU1\t2024-01-01\ta,b\t30\tweb",
            "2  U2\t2024-01-01\tFR\t30\tweb",
        ],
    )
    assert_same_rows(
        parsing.parse_csv_lines(lines_df, USERS, TAB_EXPORT),
        [
            ("U1", "2024-01-01", "a,b", 30, "web"),
            ("2024-01-01", "FR", "30", None, None),
        ],
    )


def test_ts_falls_back_to_producer_timestamp_only_when_null(spark):
    payloads = [
        '{"ts": "", "timestamp": "b"}',
        '{"ts": null, "timestamp": "b"}',
        '{"page": "p"}',
    ]
    parsed_df = parsing.parse_payloads(frame(spark, zip(payloads), "payload string"))
    assert collect_rows(parsed_df.select("ts", "time_field")) == [
        ("", "ts"),
        ("b", "timestamp"),
        (None, None),
    ]


def test_parses_concatenated_json_despite_braces_in_values_and_malformed_record(spark):
    record_with_braces = json.dumps({"event_id": "E1", "page": '}{"event_id" }{'})
    text = f'{record_with_braces}{{"event_id": "E2", "pa{{"event_id": "E3"}} \n{{"event_id": "E3"}}'
    files_df = frame(
        spark, [("glued", text, START), ("empty", "", START)], DELIVERY_FILES_SCHEMA
    )
    assert collect_rows(
        parsing.parse_delivery_files(files_df).select(
            "record_no", "event_id", "page", "damaged"
        )
    ) == [
        (1, "E1", '}{"event_id" }{', False),
        (2, None, None, True),
        (3, "E3", None, False),
        (4, "E3", None, False),
    ]
