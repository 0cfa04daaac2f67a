"""Validate Parquet files against a declared schema.

Spark fills a column missing from a file with nulls, which a load would treat as real data. Here
missing columns default to a sentinel value instead, so the affected files can be detected.
"""

from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starloom.errors import SchemaMismatch
from starloom.sources.schemas import SOURCE_SCHEMAS, check_schema

MISSING_COLUMN_MESSAGE = "is missing from a file"

# One sentinel per type, outside the range of real data so min/max statistics can skip valid files.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "long": "-9223372036854770001L",
    "decimal": "-9999999999999999.87",
    "date": "DATE '+99999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+99999-01-01 00:00:00'",
}


def check_types(spark: SparkSession, name: str, path: str, all_files: bool) -> None:
    """Raise ``SchemaMismatch`` if a declared column has the wrong type or is in no file."""
    try:
        actual_schema = spark.read.parquet(path, mergeSchema=all_files).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(
            f"{name}: its files give a column different types"
        ) from error
    else:
        check_schema(name, actual_schema, SOURCE_SCHEMAS[name])


def check_files(
    spark: SparkSession, name: str, path: str, date_filter: Column | None = None
) -> None:
    """Raise ``SchemaMismatch`` if a file lacks a column. ``date_filter`` limits the check."""
    schema = build_schema_with_sentinels(name)
    df = spark.read.schema(schema).parquet(path).select("*", "_metadata.file_name")
    if date_filter is not None:
        df = df.filter(date_filter | _is_column_missing(schema["snap_dt"]))
    # Predicates on TIMESTAMP_NTZ columns are not pushed down, so scan those columns separately.
    ntz_fields = [field for field in schema if field.dataType == TimestampNTZType()]
    scans = [
        df.filter(reduce(or_, map(_is_column_missing, fields))).select(
            _first_missing_column(fields), "file_name"
        )
        for fields in (
            [field for field in schema if field not in ntz_fields],
            ntz_fields,
        )
        if fields
    ]
    for column, file in reduce(DataFrame.union, scans).orderBy("file_name").take(1):
        raise SchemaMismatch(f"{name}: {column} {MISSING_COLUMN_MESSAGE}, {file}")


def build_schema_with_sentinels(name: str) -> StructType:
    """Return a source's schema with sentinel defaults to distinguish missing columns from nulls."""
    fields = StructType.fromDDL(SOURCE_SCHEMAS[name])
    metadata = (
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.typeName()]}
        for field in fields
    )
    return StructType(
        [StructField(f.name, f.dataType, True, m) for f, m in zip(fields, metadata)]
    )


def fail_on_missing_columns(name: str, df: DataFrame) -> DataFrame:
    """Add a runtime assertion that fails as soon as a file is missing a column.

    ``df`` must have been read with the schema from ``build_schema_with_sentinels``.
    """
    missing_column = _first_missing_column(df.schema.fields)
    message = F.format_string(f"{name}: %s {MISSING_COLUMN_MESSAGE}", missing_column)
    validated_df = df.filter(F.assert_true(missing_column.isNull(), message).isNull())
    return validated_df.select(
        [F.col(column).alias(column, metadata={}) for column in df.columns]
    )


def _is_column_missing(field: StructField) -> Column:
    return F.col(field.name) == F.expr(
        _MISSING_COLUMN_SENTINELS[field.dataType.typeName()]
    )


def _first_missing_column(fields: list[StructField]) -> Column:
    return F.coalesce(
        *(F.when(_is_column_missing(field), field.name) for field in fields)
    )
