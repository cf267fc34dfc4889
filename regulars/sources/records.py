"""Validation and type casting of raw CSV records, one per row of a feed.

Spark's CSV reader silently repairs invalid quoting and parses numbers leniently, so it cannot tell
which records to quarantine. Here each record is matched against the RFC 4180 grammar instead. The
result is a plain projection, which works on both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.sources import schemas

STATUSES = ("ok", "header", "malformed", "bad_value")

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Validation patterns for typed fields. The first capture group is the value to cast.
_ID_PATTERN = r"([0-9]{1,18})"
_EXPORTED_ID_PATTERN = rf"{_ID_PATTERN}(?:\.0)?"
_NUMBER_PATTERN = r"(-?[0-9]{1,18}(?:\.[0-9]++)?)"
_DATE_PATTERN = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"


@dataclass(frozen=True)
class RecordLayout:
    """A feed's record schema, required key, field patterns (`forms`) and output fields (`kept`)."""

    schema: StructType
    key: str
    forms: dict[str, str]
    kept: tuple[str, ...]


ORDER_RECORD = RecordLayout(
    schema=schemas.ORDERS,
    key="order_no",
    forms={
        "order_no": _EXPORTED_ID_PATTERN,
        "order_date": _DATE_PATTERN,
        "sales_qty": _NUMBER_PATTERN,
        "sales_amount": _NUMBER_PATTERN,
        "user_id": _EXPORTED_ID_PATTERN,
        "r_id": _EXPORTED_ID_PATTERN,
    },
    kept=tuple(schemas.ORDERS.names),
)
RESTAURANT_RECORD = RecordLayout(
    schema=schemas.RESTAURANTS,
    key="id",
    forms={"id": _ID_PATTERN},
    kept=("id", "name", "city", "rating", "rating_count", "cost", "cuisine", "address"),
)


def parse_records(feed_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each feed line into a validation status and, if that is 'ok', its typed fields.

    A line is 'malformed' if it is null, has invalid quoting or has the wrong number of fields; a
    'header' if its first field is the name of the first column; and a 'bad_value' if its key is
    empty or a non-empty field fails its pattern or cast. Empty fields become null and values are
    not trimmed.
    """
    field_names = layout.schema.names
    feed_columns = schemas.FEED.names
    is_well_formed = F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.expr("',' || line"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    raw_fields_df = feed_df.select(
        *feed_columns, F.when(is_well_formed, fields).alias("fields")
    ).selectExpr(
        *feed_columns,
        "fields IS NULL AS malformed",
        *(
            f"{_unquote_sql(f'fields[{i}]')} AS {name}_text"
            for i, name in enumerate(field_names)
        ),
    )
    has_invalid_field = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in layout.forms
    )
    status_expr = f"""CASE WHEN malformed THEN 'malformed'
                      WHEN {field_names[0]}_text = '{field_names[0]}' THEN 'header'
                      WHEN {layout.key} IS NULL OR {has_invalid_field} THEN 'bad_value'
                      ELSE 'ok' END AS status"""
    return (
        raw_fields_df.withColumns(
            {name: _cast_field(name, layout) for name in layout.kept}
        )
        .selectExpr(*feed_columns, status_expr, *layout.kept)
        .selectExpr(
            *feed_columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in layout.kept),
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records, without their status and raw line."""
    return parsed_df.filter("status = 'ok'").drop("status", "line")


def filter_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their status and raw line."""
    return parsed_df.filter("status IN ('malformed', 'bad_value')").select(
        "line_no", "file_name", "status", "line"
    )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                    WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def _cast_field(name: str, layout: RecordLayout) -> Column:
    if name not in layout.forms:
        return F.col(f"{name}_text")
    value = F.regexp_extract(f"{name}_text", rf"\A{layout.forms[name]}\z", 1)
    return value.try_cast(layout.schema[name].dataType)
