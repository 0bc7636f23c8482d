"""Read CSV with an explicit schema and write spreadsheet-compatible CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from corpuslake.functions.values import MISSING_TOKENS, null_if_missing, parse_integer

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def _cast_field(
    raw_value: Column, field: StructField, missing: Sequence[str]
) -> Column:
    value = null_if_missing(raw_value, missing)
    if isinstance(field.dataType, IntegralType):
        value = parse_integer(value)
    return value.try_cast(field.dataType).alias(field.name)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_records(
    records: DataFrame,
    column: str,
    schema: str,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse the raw CSV records in ``column``, adding a ``well_formed`` flag and the typed fields of ``schema``.

    Stricter than ``from_csv``, which tolerates unescaped quotes: a well-formed record must have
    exactly the declared number of correctly quoted fields. All fields of a malformed record are null.
    Values that are missing or cannot be cast become null.
    """
    fields = StructType.fromDDL(schema).fields
    record_pattern = (
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(fields) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(lit(","), column), lit(f",({_FIELD_PATTERN})"), 1
    )
    flagged = records.withColumn("well_formed", col(column).rlike(record_pattern))
    parsed = flagged.withColumn(
        "_fields", transform(when(col("well_formed"), raw_fields), _unquote_field)
    )
    typed_cols = [
        _cast_field(get("_fields", index), field, missing)
        for index, field in enumerate(fields)
    ]
    return parsed.select(*flagged.columns, *typed_cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = True,
    multi_line: bool = True,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files using the column names and types in ``schema``, ignoring header names.

    Values that are missing or cannot be cast become null. Disable ``multi_line`` if no field
    contains a line break, since files are only splittable across tasks when it is off.
    """
    fields = StructType.fromDDL(schema).fields
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in fields]
    )
    df = spark.read.csv(
        path, schema=string_schema, header=header, multiLine=multi_line, escape='"'
    )
    return df.select([_cast_field(df[field.name], field, missing) for field in fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, serializing array columns as JSON."""
    json_cols = {
        name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    df.withColumns(json_cols).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
