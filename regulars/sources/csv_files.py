"""CSV I/O that preserves quotes, line breaks, whitespace, nulls and empty strings.

Quoting follows RFC 4180. A null is an empty field and an empty string is a pair of quotes.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from regulars.sources.csv_records import read_records
from regulars.sources.schemas import require_columns

# Sentinel for an empty field on read. Spark's default would also convert "" to null.
_NULL_MARKER = "\x00null\x00"
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "mode": "FAILFAST", "nullValue": _NULL_MARKER}


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new folder, one CSV file per task, and return the data read back from it.

    Each file was written by a single task, so it can be read without splitting.
    """
    df.write.options(**_DIALECT).csv(folder, header=True, lineSep="\n")
    reader = df.sparkSession.read.options(**_READ_OPTIONS).schema(df.schema)
    return reader.csv(
        folder, header=True, multiLine=True, lineSep="\n", enforceSchema=False
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns by header name, regardless of their order in the files.

    Supports spreadsheet and pandas exports: 'Family size' is normalised to `family_size`, an
    unnamed first column maps to the schema's row number, and integers may end in '.0'. Extra
    columns are ignored. A missing column raises immediately, and an unparseable value fails the
    job that reads it.

    Large files are split across tasks. All files in a folder must have the same header.
    """
    header, records = read_records(spark, path)
    names = [
        raw_name.strip().lower().replace(" ", "_")
        for raw_name in next(csv.reader([header]))
    ]
    if (
        names[:1] == [""]
        and schema.names[0].endswith("_no")
        and schema.names[0] not in names
    ):
        names[0] = schema.names[0]
    require_columns(names, schema, path)
    raw_schema = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed_df = records.select(
        F.inline(F.array(F.from_csv("record", raw_schema, _READ_OPTIONS)))
    )
    renamed_df = parsed_df.select(
        *(F.col(f"c{names.index(name)}").alias(name) for name in schema.names)
    )
    return renamed_df.selectExpr(*map(_parse_field_sql, schema))


def _parse_field_sql(field: StructField) -> str:
    name = field.name
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return name
    cleaned_sql = (
        f"if(endswith({name}, '.0'), left({name}, length({name}) - 2), {name})"
    )
    error_sql = (
        f"raise_error('column {name} holds a value that is no {data_type}: ' || {name})"
    )
    return f"if({name} != '', coalesce(try_cast({cleaned_sql} AS {data_type}), {error_sql}), NULL) AS {name}"
