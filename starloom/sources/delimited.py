"""Read and write CSV files for bulk loading, with a lossless round trip for every value.

The files follow RFC 4180 in UTF-8. An empty field is null; a quoted empty field is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.errors import SchemaMismatch

# The column that holds the raw text of a record that does not match the declared schema.
MALFORMED_RECORD_COLUMN = "malformed_record"
# Multiline CSV is not splittable, so one task reads each file. This limit keeps those tasks short.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, split_by: str) -> None:
    """Write CSV files with upper-case headers to a new directory, partitioned by ``split_by``.

    The partition column is also kept in the data, so each file is self-contained.
    """
    output_df = df.select(
        *(F.col(name).alias(name.upper()) for name in df.columns),
        F.col(split_by).alias("part"),
    )
    writer = output_df.write.partitionBy("part").options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_FILE,
    )
    writer.csv(path, mode="errorifexists")


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the declared columns, then ``MALFORMED_RECORD_COLUMN``, from all files under ``path``.

    Columns are matched by name, ignoring case and order. All files must have the same header: it
    is inferred from one of them, and a task fails on any file whose header differs.
    """
    expected_schema = StructType.fromDDL(schema)
    # Spark reads both unquoted empty fields and nullValue as null. With the default nullValue,
    # an empty string, quoted empty fields would become null as well.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "recursiveFileLookup": True,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
    }
    files = spark.read.options(**options).csv(path, schema=expected_schema).inputFiles()
    header = (
        spark.read.options(**options).csv(path).columns
        if files
        else expected_schema.names
    )
    header = [name.lower() for name in header]
    missing = [name for name in expected_schema.names if name not in header]
    if missing:
        raise SchemaMismatch(
            f"the header of the files in {path} lacks {', '.join(missing)}"
        )
    read_fields = [
        (
            expected_schema[name]
            if name in expected_schema.names
            else StructField(name, StringType())
        )
        for name in [*header, MALFORMED_RECORD_COLUMN]
    ]
    df = spark.read.options(**options).csv(path, schema=StructType(read_fields))
    return df.select(*expected_schema.names, MALFORMED_RECORD_COLUMN)
