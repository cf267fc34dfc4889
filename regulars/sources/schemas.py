"""Schema definitions and validation for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from regulars.errors import InputError

_ID = LongType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


ORDERS = _schema(
    order_no=_ID,
    order_date=DateType(),
    sales_qty=_NUMBER,
    sales_amount=_NUMBER,
    currency=_TEXT,
    user_id=_ID,
    r_id=_ID,
)
RESTAURANTS = _schema(
    row_no=_ID,
    id=_ID,
    name=_TEXT,
    city=_TEXT,
    rating=_TEXT,
    rating_count=_TEXT,
    cost=_TEXT,
    cuisine=_TEXT,
    lic_no=_TEXT,
    link=_TEXT,
    address=_TEXT,
    menu=_TEXT,
)
USERS = _schema(
    row_no=_ID,
    user_id=_ID,
    name=_TEXT,
    email=_TEXT,
    password=_TEXT,
    age=_INT,
    gender=_TEXT,
    marital_status=_TEXT,
    occupation=_TEXT,
    monthly_income=_TEXT,
    educational_qualifications=_TEXT,
    family_size=_INT,
)
FEED = _schema(line_no=_ID, file_name=_TEXT, line=_TEXT)

SCHEMAS = {
    "food_orders": ORDERS,
    "restaurants": RESTAURANTS,
    "app_users": USERS,
    "order_feed": FEED,
    "restaurant_feed": FEED,
    "city_regions": _schema(city=_TEXT, region=_TEXT, priority=_INT),
    "city_aliases": _schema(spelling=_TEXT, city=_TEXT),
    "cuisine_categories": _schema(token=_TEXT, category=_TEXT),
}

PERSONAL_COLUMNS = ("name", "email", "password")

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


def require_columns(
    actual_columns: Iterable[str], schema: StructType, source: str
) -> None:
    """Raise `InputError` listing any schema columns that are missing from `source`."""
    missing = sorted(set(schema.names) - set(actual_columns))
    if missing:
        raise InputError(f"{source} lacks the column(s) {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate `df` and return only the schema's columns, in the declared order and types."""
    require_columns(df.columns, schema, source)
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    for name, dtype in expected_types.items():
        if actual_types[name] != dtype and actual_types[
            name
        ] not in _NARROWER_TYPES.get(dtype, ()):
            raise InputError(
                f"{source}: column {name} is {actual_types[name]}, expected {dtype}"
            )
    if df.dtypes == list(expected_types.items()):
        return df
    return df.select(
        *(df[name].cast(dtype).alias(name) for name, dtype in expected_types.items())
    )
