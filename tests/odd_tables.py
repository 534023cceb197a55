"""Small landing tables dominated by edge cases: nulls, duplicates, ties, boundary values and one hot user key.

All data here is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache
from random import Random

import pyarrow as pa

from tests.support import make_arrow_table
from tillhouse.datasets import (
    CLICKS,
    DELIVERY_FILES_SCHEMA,
    LINES_SCHEMA,
    STREAM_RECORDS_SCHEMA,
    TRANSACTIONS,
    USERS,
    Dataset,
)

GUEST_USER_ID = "guest"

# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_CHARACTERS = ["\x00", "\ufeff", "\u2028", "\uff5e", "\U0001f600"]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    'a "b", c\\',
    "two\nlines\r",
    "#1 ",
    "it's",
    "}{",
    *_EDGE_CASE_CHARACTERS,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "1762128000000",
    "2025-02-30T10:00:00Z",
    "2025-11-03 10:00:00Z",
    "2025-11-03T10:00:00",
]
_EXTREME_TIMESTAMPS = [
    "1969-12-31T23:59:59.5Z",
    "1970-01-01T00:00:00Z",
    "0001-01-09T00:00:00Z",
    "9999-12-01T00:00:00Z",
]
# Each is one hour before a midnight boundary: the end of a load, a model cutoff or the start of a run day.
_BASE_TIMES = [datetime(2025, 11, day) - timedelta(hours=1) for day in (1, 5, 12, 18)]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 0, 1e-6, -1e-6, 59.999999, 60)
]
_DELAYS = [timedelta(minutes=minutes) for minutes in (0, 1, 10, 10, 11, -90, 1440)]
_EDGE_CASE_AMOUNTS = [
    (95.0, 1, 100.0),
    (105.0, 1, 100.0),
    (94.0, 1, 100.0),
    (1.0, 1, math.nan),
    (math.nan, 1, 1.0),
    (1.0, 1, math.inf),
    (math.inf, 1, math.inf),
    (0.0, 1, -0.0),
    (-0.0, 1, 0.0),
    (-5.0, 2, -10.0),
    (2.0, 0, 0.0),
    (None, 1, 1.0),
    (1.0, None, 1.0),
    (1.0, 1, None),
    (0.5, 2**31 - 1, 2.0**30),
]
_EDGE_CASE_CSV_LINES = [
    "",
    "  ",
    ",,,,",
    "#U1,short",
    '"",2024-01-01,"",+7,web',
    "U1,2024-01-01,FR,34.0,web,1,2,3,4,5,6",
]
_EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "gateway timed out",
    "{}",
    "null",
    '[{"event_id": "E1"}]',
    '{"event_id": "E1", "user_id": "U',
    "{'event_id': 'E1', 'user_id': 'U1', 'ts': '2025-11-17T23:00:00Z'}",
    ' {"event_id": "E\\u0031", "user_id": 7, "ts": "2025-11-17T23:00:00Z"} and more',
    '{"event_id": "E2", "USER_ID": "U1", "ts": null, "tags": [1], "device": {"kind": "phone"}, "seen": true}',
]


@cache
def odd_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Return all landing tables keyed by name, with their rows in random order."""
    generator = _ShopDataGenerator(seed)
    table_specs = {
        USERS.landing_table: (
            generator.repeat_some([generator.user() for _ in range(90)]),
            USERS.landed_schema,
        ),
        TRANSACTIONS.landing_table: (
            generator.repeat_some(generator.transactions(130)),
            TRANSACTIONS.landed_schema,
        ),
        CLICKS.landing_table: (
            generator.repeat_some([generator.click() for _ in range(900)]),
            CLICKS.landed_schema,
        ),
        USERS.lines_table: (
            generator.csv_lines(USERS, [generator.user() for _ in range(90)]),
            LINES_SCHEMA,
        ),
        TRANSACTIONS.lines_table: (
            generator.csv_lines(TRANSACTIONS, generator.transactions(60)),
            LINES_SCHEMA,
        ),
        CLICKS.lines_table: (generator.json_lines(), LINES_SCHEMA),
        "stream_records": (generator.stream_records(), STREAM_RECORDS_SCHEMA),
        "delivery_files": (generator.delivery_files(), DELIVERY_FILES_SCHEMA),
    }
    return {
        name: make_arrow_table(generator.sample(rows, len(rows)), schema)
        for name, (rows, schema) in table_specs.items()
    }


class _ShopDataGenerator(Random):
    def mostly(
        self,
        typical_values: Sequence[object],
        edge_cases: Sequence[object] = _EDGE_CASE_STRINGS,
    ) -> object:
        return self.choice(typical_values if self.random() < 0.85 else edge_cases)

    def repeat_some(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5)

    def user_id(self) -> str | None:
        return (
            GUEST_USER_ID
            if self.random() < 1 / 3
            else self.mostly(
                [f"U{n}" for n in range(12)], [None, "u1", *_EDGE_CASE_STRINGS]
            )
        )

    def moment(self) -> datetime:
        return (
            self.choice(_BASE_TIMES)
            + timedelta(minutes=15 * self.randrange(9))
            + self.choice(_TIME_OFFSETS)
        )

    def sent_and_landed(self) -> tuple[str | None, datetime]:
        event_time = self.moment()
        timestamp_strings = [
            f"{event_time.isoformat()}Z",
            event_time.isoformat(timespec="microseconds"),
            f"{(event_time + timedelta(hours=5.5)).isoformat()}+05:30",
            f"{(event_time - timedelta(hours=8)).isoformat()}-08:00",
        ]
        return self.mostly(
            timestamp_strings, _INVALID_TIMESTAMPS + _EXTREME_TIMESTAMPS
        ), event_time + self.choice(_DELAYS)

    def user(self) -> tuple:
        return (
            self.user_id(),
            self.mostly(
                ["2025-10-26", "2025-10-27", "2025-11-10"],
                [None, "2024-1-1", "abcdefghij", "2025-02-30"],
            ),
            self.mostly(["FR", "JP"]),
            self.mostly([29, 30], [None, 0, -1, 999, 2**31 - 1]),
            self.mostly(["web", "app"]),
            self.moment(),
        )

    def transactions(self, num_checkouts: int) -> list[tuple]:
        rows = []
        for _ in range(num_checkouts):
            user_id, timestamps, item_group = (
                self.user_id(),
                self.sent_and_landed(),
                self.randrange(4),
            )
            for _ in range(self.randint(1, 4)):
                price = self.mostly([10.0, 10.25, 12.5], [2.0, 1.75, 50.0, 102.5])
                quantity = self.randint(1, 3)
                rows.append(
                    (
                        self.mostly([f"T{self.randrange(num_checkouts)}"]),
                        user_id,
                        self.mostly([f"I{item_group}{n}" for n in range(4)]),
                        self.mostly(["books", "home, garden"]),
                        *self.mostly(
                            [(price, quantity, price * quantity)], _EDGE_CASE_AMOUNTS
                        ),
                        self.mostly(["USD"], [None, "usd", "EUR"]),
                        self.mostly(["card", "wallet"]),
                        *timestamps,
                    )
                )
        return rows

    def click(self) -> tuple:
        return (
            self.mostly([f"E{self.randrange(300)}"]),
            self.user_id(),
            self.mostly(
                ["/home", "/search?q=a?b", "/product", "/cart", "/checkout?step=2"],
                ["?", *_EDGE_CASE_STRINGS],
            ),
            self.mostly(
                ["page_view", "add_to_cart", "purchase"],
                [None, "", "007", "a/b=c", "x" * 300],
            ),
            *self.sent_and_landed(),
        )

    def payload(self) -> str:
        record = dict(zip(CLICKS.columns, self.click()))
        if self.random() < 0.3:
            record.update(timestamp=record.pop("ts"), user_id=self.randrange(5))
        return self.mostly(
            [json.dumps(record, ensure_ascii=self.random() < 0.5)],
            _EDGE_CASE_JSON_LINES,
        )

    def csv_lines(self, dataset: Dataset, rows: list[tuple]) -> list[tuple]:
        records = self.repeat_some(
            [row[:-1] for row in rows if "\n" not in "".join(map(str, row))]
        )
        header = ",".join(dataset.columns)
        folder = f"{dataset.csv_folder}/2025-11-18"
        files = {
            f"{folder}/plain.csv": [
                header,
                *map(_format_csv_line, records),
                header,
                *_EDGE_CASE_CSV_LINES,
            ],
            f"{folder}/export.csv": [
                _format_csv_line(["", *dataset.columns], "\t"),
                *(
                    _format_csv_line([index, *record], "\t")
                    for index, record in enumerate(records[:40])
                ),
                "41  " + _format_csv_line(records[0], "\t"),
            ],
            f"{folder}/only header.csv": [header],
        }
        return self.numbered(files)

    def json_lines(self) -> list[tuple]:
        paths = [
            "2025/11/17/23/a.json",
            "2025/11/18/00/a b%20.json",
            "2025/11/18/00/b.json",
            "2025/11/18/late/é.json",
        ]
        paths += ["2025/11/18/00/deeper/c.json", "2025/11/18/d.json"]
        files = {
            path: self.repeat_some([self.payload() for _ in range(50)])
            for path in paths
        }
        return self.numbered(
            {
                **files,
                "2025/11/18/01/odd.json": _EDGE_CASE_JSON_LINES,
                "2025/11/18/02/blank.json": [""],
            }
        )

    def numbered(self, files: dict[str, list[str]]) -> list[tuple]:
        landed_at = {path: self.moment() for path in files}
        return [
            (path, line_no, text, landed_at[path])
            for path, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]

    def stream_records(self) -> list[tuple]:
        payloads = self.repeat_some([self.payload() for _ in range(300)])
        return [
            (2**60 + 3 * i, self.user_id() or "", payload, self.moment())
            for i, payload in enumerate(payloads)
        ]

    def delivery_files(self) -> list[tuple]:
        contents = [
            sep.join(self.payload() for _ in range(40)) for sep in ("", "\n", "  ")
        ] + ["", " \n", "junk"]
        return [
            (f"clickstream/2025-11-18/{i}", text, self.moment())
            for i, text in enumerate(contents)
        ]


def _format_csv_line(fields: Sequence[object], separator: str = ",") -> str:
    formatted_fields = [
        json.dumps(field) if isinstance(field, float) else field for field in fields
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="").writerow(
        formatted_fields
    )
    return buffer.getvalue()
