"""Parsing of lines, stream payloads and delivery files into schema columns. Malformed input never fails a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CLICKS, Dataset
from tillhouse.functions.csv_fields import (
    COMMA_SEPARATED,
    TAB_EXPORT,
    CsvDialect,
    cast_to_schema,
)
from tillhouse.functions.json_fields import (
    is_corrupt,
    parse_leading_object,
    extract_fields_fast,
    split_records,
)
from tillhouse.functions.values import has_content
from tillhouse.operators.columns import with_column_evaluated_once

# Producer events store their timestamp under this key instead of ``ts``.
_PRODUCER_TIME_KEY = "timestamp"


def parse_lines(
    lines: DataFrame, dataset: Dataset, dialect: CsvDialect | None = COMMA_SEPARATED
) -> DataFrame:
    """Parse the lines of a dataset's raw files into its schema columns plus ``file_path``.

    If ``dialect`` is None, the CSV dialect is detected per file.
    """
    if not dataset.csv_folder:
        records = parse_json_lines(lines, dataset)
    else:
        records = (
            parse_csv_lines(lines, dataset, dialect, "file_path")
            if dialect
            else parse_uploads(lines, dataset)
        )
    return records.select(*dataset.columns, "file_path")


def parse_csv_lines(
    lines: DataFrame,
    dataset: Dataset,
    dialect: CsvDialect = COMMA_SEPARATED,
    *passthrough_cols: str,
) -> DataFrame:
    """Parse CSV lines into the schema columns plus ``passthrough_cols``, skipping the header and blank lines.

    Fields map to columns by position. Extra fields are ignored; missing, empty and uncastable fields become null.
    """
    return _with_csv_fields(
        lines,
        dataset,
        dialect.split(F.col("line_text"), dataset.schema),
        passthrough_cols,
    )


def parse_uploads(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse like :func:`parse_csv_lines`, keeping all input columns and adding each file's detected ``dialect``.

    The dialect is ``tab`` if the header starts with a tab, as in an export with an unnamed index column, and
    ``comma`` otherwise.
    """
    tab_files = _find_files_by_header_prefix(lines, TAB_EXPORT.separator).withColumn(
        "dialect", F.lit("tab")
    )
    lines_with_dialect = lines.join(tab_files, "file_path", "left").fillna(
        {"dialect": "comma"}
    )
    tab_fields, comma_fields = (
        dialect.split(F.col("line_text"), dataset.schema)
        for dialect in (TAB_EXPORT, COMMA_SEPARATED)
    )
    fields = F.when(F.col("dialect") == "tab", tab_fields).otherwise(comma_fields)
    return _with_csv_fields(
        lines_with_dialect, dataset, fields, lines_with_dialect.columns
    )


def filter_by_header_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Keep the lines of files whose header starts with ``prefix``."""
    return lines.join(
        _find_files_by_header_prefix(lines, prefix), "file_path", "left_semi"
    )


def parse_json_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse non-blank JSON lines, adding the schema columns and a ``damaged`` flag for corrupt records."""
    return _with_json_fields(
        lines.filter(has_content(F.col("line_text"))), "line_text", dataset.columns
    )


def parse_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with the click columns, ``damaged`` and ``time_field`` (the source key of ``ts``).

    Both sender formats are supported. IDs, pages and actions are not normalised.
    """
    parsed = _with_json_fields(
        records, "payload", [*CLICKS.columns, _PRODUCER_TIME_KEY]
    )
    time_field = F.when(F.col("ts").isNotNull(), "ts").when(
        F.col(_PRODUCER_TIME_KEY).isNotNull(), _PRODUCER_TIME_KEY
    )
    conformed = parsed.withColumns(
        {"time_field": time_field, "ts": F.coalesce("ts", _PRODUCER_TIME_KEY)}
    )
    return conformed.drop("payload", _PRODUCER_TIME_KEY)


def parse_delivery_files(files: DataFrame) -> DataFrame:
    """Parse files of concatenated JSON into one row per record, numbered from 1 within each file.

    A JSON Lines reader would keep only the first record of such a file. A corrupt record does not affect the others.
    """
    payloads = files.select(
        "file_path",
        F.posexplode(split_records(F.col("file_text"))).alias("position", "payload"),
    )
    record_no = (F.col("position") + 1).alias("record_no")
    return parse_payloads(payloads).select(
        "file_path", record_no, *CLICKS.columns, "damaged"
    )


def _find_files_by_header_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(
        (F.col("line_no") == 1) & F.col("line_text").startswith(prefix)
    ).select("file_path")


def _with_csv_fields(
    lines: DataFrame, dataset: Dataset, fields: Column, passthrough_cols: Sequence[str]
) -> DataFrame:
    records = lines.filter((F.col("line_no") != 1) & has_content(F.col("line_text")))
    parsed = with_column_evaluated_once(records, "_fields", fields).select(
        "_fields.*", *passthrough_cols
    )
    return parsed.select(*cast_to_schema(dataset.schema), *passthrough_cols)


def _with_json_fields(df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
    """Add the ``keys`` columns and a ``damaged`` flag.

    Falls back to the strict parser only for the rare rows where the fast parser extracts nothing.
    """
    text = F.col(text_col)
    needs_fallback = F.coalesce(*keys).isNull()
    strict_result = F.col("_object")
    fast_parsed = df.select("*", extract_fields_fast(text, keys))
    parsed = with_column_evaluated_once(
        fast_parsed, "_object", F.when(needs_fallback, parse_leading_object(text, keys))
    )
    is_malformed = needs_fallback & is_corrupt(strict_result)
    fields = {
        key: F.when(~is_malformed, F.coalesce(key, strict_result[key])) for key in keys
    }
    return parsed.withColumns({**fields, "damaged": is_malformed}).drop("_object")
