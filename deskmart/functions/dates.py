"""Date and TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, so they are avoided here.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_day(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.expr(f"date({column})")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(truncate_to_day(column), "month")


def truncate_to_week(column: str) -> Column:
    """Return the first day of the week (Monday) as a date."""
    return F.trunc(truncate_to_day(column), "week")


def day_of_week(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.expr(f"dayofweek(date({column})) - 1")


def month_number(column: str) -> Column:
    """Return a month index that increases by one each calendar month, across years."""
    return F.expr(f"year({column}) * 12 + month({column})")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_HOUR).cast("bigint")


def hour_boundaries_between(start: str, end: str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 gives 1."""
    return F.expr(
        f"24L * datediff(date({end}), date({start})) + hour({end}) - hour({start})"
    )
