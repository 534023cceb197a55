"""CSV parsing and casting expressions, shared by the file reader and the line parser.

Fields are parsed as strings first and then cast here, because Spark's own conversion also accepts
padded, hexadecimal and suffixed numbers such as ``1.5f``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_NUMBER_PATTERNS = {
    IntegerType(): r"\A[+-]?\d+\z",
    DoubleType(): r"\A(?:NaN|[+-]?(?:Infinity|(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?))\z",
}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'
# Spark's CSV parser fails on lines that exceed maxColumns, so extra fields are truncated before parsing.
_MAX_PARSER_COLUMNS = 1_000_000


@dataclass(frozen=True)
class CsvDialect:
    """Format options for a delimited file.

    Attributes:
        separator: the field delimiter.
        index_column: whether each line starts with a row number that is not part of the record.
    """

    separator: str = ","
    index_column: bool = False

    def split(self, line: Column, schema: StructType) -> Column:
        """Parse ``line`` into a struct of strings, matched to ``schema`` by position. Extra fields are ignored."""
        field_names = (
            ["_index", *schema.fieldNames()]
            if self.index_column
            else schema.fieldNames()
        )
        options = {
            "sep": self.separator,
            "escape": '"',
            "mode": "PERMISSIVE",
            "maxColumns": str(_MAX_PARSER_COLUMNS + 1),
        }
        truncated_line = F.substring_index(line, self.separator, _MAX_PARSER_COLUMNS)
        fields = F.from_csv(
            truncated_line, ", ".join(f"{name} string" for name in field_names), options
        )
        return (
            F.transform(F.array(fields), lambda parsed: parsed.dropFields("_index"))[0]
            if self.index_column
            else fields
        )


COMMA_SEPARATED = CsvDialect()
TAB_EXPORT = CsvDialect(separator="\t", index_column=True)


def cast_to_schema(schema: StructType) -> list[Column]:
    """Cast string columns to their types in ``schema``. Values that cannot be cast become null."""
    return [_cast_field(field).alias(field.name) for field in schema]


def field_count(line: Column) -> Column:
    """Count the comma-separated fields in ``line``, ignoring commas inside quoted fields."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1


def _cast_field(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == StringType():
        return text
    return F.when(text.rlike(_NUMBER_PATTERNS[field.dataType]), text).try_cast(
        field.dataType
    )
