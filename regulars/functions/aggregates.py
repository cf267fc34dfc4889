"""Helpers that apply one aggregate function to multiple columns, preserving their names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def means(*columns: str) -> list[Column]:
    """Return a mean expression for each column."""
    return [F.expr(f"avg({name}) AS {name}") for name in columns]
