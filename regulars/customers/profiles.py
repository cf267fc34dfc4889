"""Demographic profiles and email addresses from the user export."""

from pyspark.sql import DataFrame

from regulars.functions.text import email_address
from regulars.operators.dedup import first_row

DEMOGRAPHIC_COLUMNS = (
    "age",
    "gender",
    "marital_status",
    "occupation",
    "monthly_income",
    "educational_qualifications",
    "family_size",
)


def get_demographic_profiles(users: DataFrame) -> DataFrame:
    """Return the demographics from each user's first account row. PII columns are never read."""
    return _deduplicate_accounts(users, *DEMOGRAPHIC_COLUMNS)


def get_email_addresses(users: DataFrame) -> DataFrame:
    """Return the `email` from each user's first account row, or null if it is malformed."""
    return _deduplicate_accounts(users, "email").withColumn(
        "email", email_address("email")
    )


def _deduplicate_accounts(users: DataFrame, *columns: str) -> DataFrame:
    accounts = users.filter("user_id IS NOT NULL").select("row_no", "user_id", *columns)
    return first_row(accounts, ["user_id"], "row_no").drop("row_no")
