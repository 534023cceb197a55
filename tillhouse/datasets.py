"""Dataset definitions: declared schemas, validation rules, and folder and table names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """Definition of a dataset that is loaded from the raw zone into the processed zone.

    Attributes:
        name: folder name in the processed zone, also used as the label in summaries.
        schema: declared schema of a raw record, with dates and timestamps as strings.
        rules: named SQL predicates, in evaluation order. A row is valid if all are true.
        time_column: column that is a string in the raw zone and ``time_type`` in the processed zone.
        csv_folder: raw zone folder for CSV uploads; ``None`` if the dataset arrives as JSON lines.
        landing_table: table of raw rows with their landing timestamps.
        lines_table: table of raw file contents, with one row per line.
        catalog_table: table name in the catalog.
        relational_table: table name in the relational database.
    """

    name: str
    schema: StructType
    rules: Mapping[str, str]
    time_column: str
    time_type: DataType
    csv_folder: str | None
    landing_table: str
    lines_table: str
    catalog_table: str
    relational_table: str

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self.schema.fieldNames()

    @property
    def landed_schema(self) -> StructType:
        """The declared schema plus ``landed_at``, the time the row arrived in the raw zone."""
        return build_schema(*self.schema, landed_at=TimestampType())

    @property
    def processed_schema(self) -> StructType:
        """The declared schema with ``time_column`` typed as ``time_type``."""
        column_types = {field.name: field.dataType for field in self.schema}
        return build_schema(**{**column_types, self.time_column: self.time_type})

    def stored_as(self, name: str) -> Dataset:
        """Return a copy with a different ``name``, for a table stored separately from the processed one."""
        return replace(self, name=name)


USERS = Dataset(
    name="users_sample",
    schema=build_schema(
        user_id=_STRING,
        signup_date=_STRING,
        country=_STRING,
        age=IntegerType(),
        signup_channel=_STRING,
    ),
    rules={
        "user_id": "user_id IS NOT NULL",
        "age": "age > 0",
        "signup_date": "length(signup_date) = 10",
    },
    time_column="signup_date",
    time_type=DateType(),
    csv_folder="users",
    landing_table="raw_users",
    lines_table="user_csv_lines",
    catalog_table="users",
    relational_table="user_table",
)

TRANSACTIONS = Dataset(
    name="transactions_sample",
    schema=build_schema(
        transaction_id=_STRING,
        user_id=_STRING,
        item_id=_STRING,
        item_category=_STRING,
        price=DoubleType(),
        quantity=IntegerType(),
        total=DoubleType(),
        currency=_STRING,
        payment_type=_STRING,
        created_at=_STRING,
    ),
    rules={
        "price": "price > 0",
        "quantity": "quantity > 0",
        # The total must match price * quantity within a tolerance of 5% of the total.
        "total": "abs(total - price * quantity) <= 0.05 * total",
    },
    time_column="created_at",
    time_type=TimestampType(),
    csv_folder="transactions",
    landing_table="raw_transactions",
    lines_table="transaction_csv_lines",
    catalog_table="transactions",
    relational_table="transaction_table",
)

CLICKS = Dataset(
    name="clickstream",
    schema=build_schema(
        event_id=_STRING, user_id=_STRING, page=_STRING, action=_STRING, ts=_STRING
    ),
    rules={
        "event_id": "event_id IS NOT NULL",
        "user_id": "user_id IS NOT NULL",
        "ts": "length(ts) >= 20",
    },
    time_column="ts",
    time_type=TimestampType(),
    csv_folder=None,
    landing_table="raw_clickstream",
    lines_table="click_json_lines",
    catalog_table="clickstreams",
    relational_table="clickstream_table",
)

DATASETS = (USERS, TRANSACTIONS, CLICKS)

LINES_SCHEMA = build_schema(
    file_path=_STRING, line_no=LongType(), line_text=_STRING, landed_at=TimestampType()
)
DELIVERY_FILES_SCHEMA = build_schema(
    file_path=_STRING, file_text=_STRING, landed_at=TimestampType()
)
STREAM_RECORDS_SCHEMA = build_schema(
    sequence_number=LongType(),
    partition_key=_STRING,
    payload=_STRING,
    arrived_at=TimestampType(),
)

# Click actions that make up the purchase funnel.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
