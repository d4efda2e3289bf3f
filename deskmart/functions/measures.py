"""Shared ticket predicates and aggregates that keep definitions consistent across reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.text import literals_sql
from deskmart.settings import HIGH_PRIORITIES


def is_high_priority() -> Column:
    """Return whether the staged priority is high or urgent."""
    return F.expr(f"priority IN ({literals_sql(HIGH_PRIORITIES)})")


def is_investor_ticket() -> Column:
    """Return whether an investor raised the ticket."""
    return F.expr("requester_type = 'investor'")


def investor_tickets(fact: DataFrame) -> DataFrame:
    """Return tickets raised by investors. Filtering on the id lets Spark optimise the email join to an inner join."""
    return fact.filter("investor_id IS NOT NULL")


def is_manager_ticket() -> Column:
    """Return whether a relationship manager raised the ticket."""
    return F.expr("requester_type = 'relationship_manager'")


def resolved_hours() -> Column:
    """Return the resolution time in hours for tickets with a resolved status, otherwise null."""
    return F.expr("CASE WHEN is_resolved THEN resolution_time_hours END")


def most_common(value_column: str, count_column: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    return F.expr(
        f"min(struct(-{count_column}, {value_column})) FILTER (WHERE {value_column} IS NOT NULL)"
    )[value_column]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column over ``df`` as a scalar subquery, for use as a denominator."""
    return df.agg(F.sum(column)).scalar()
