"""Lossless reading and writing of CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from larder.functions.sql import assign, named_columns, quote_identifier, text

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a sentinel that matches no real value, unquoted empty fields are null and quoted ones stay "".
_NULL_SENTINEL = chr(0xFFFF)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read the columns in `schema` by header name, ignoring column order and extra columns.

    Columns missing from the file are omitted, so only the jobs that need them fail. The file is
    splittable if the schema has no string columns or `line_breaks` is False.
    """
    multiline = line_breaks and any(
        isinstance(field.dataType, StringType) for field in schema
    )
    raw_df = spark.read.csv(
        path, multiLine=multiline, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )
    present_fields = [field for field in schema if field.name in raw_df.columns]
    return raw_df.select(
        *named_columns(**{field.name: _cast_expr(field) for field in present_fields})
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, serialising array columns as JSON."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    csv_df = assign(
        df, **{name: f"to_json({quote_identifier(name)})" for name in array_columns}
    )
    csv_df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", **_CSV_OPTIONS
    ).csv(path)


def _cast_expr(field: StructField) -> str:
    column = quote_identifier(field.name)
    data_type = field.dataType.simpleString()
    if isinstance(field.dataType, StringType):
        return column
    if isinstance(field.dataType, ArrayType):
        return f"from_json({column}, {text(data_type)})"
    if isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write 12 as 12.0 in columns that contain nulls.
        column = f"regexp_replace({column}, '[.]0*$', '')"
    return f"CAST(nullif({column}, '') AS {data_type})"
