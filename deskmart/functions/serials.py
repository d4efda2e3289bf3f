"""Parsing of spreadsheet serial dates: days since 1899-12-30, with the time of day as the fractional part.

Serials are never cast to floating point, so halves round consistently at every magnitude.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1899-12-30"
# Spreadsheets incorrectly treat 1900 as a leap year, so the epoch is only valid from 1900-03-01.
FIRST_SERIAL = 61
# 9999-12-31
LAST_SERIAL = 2958465
SECONDS_PER_DAY = 86400


def _is_well_formed_sql(column: str) -> str:
    return rf"{column} RLIKE r'\A *+[0-9]++(?:[.][0-9]++)?+ *+\z'"


def _whole_days_sql(column: str) -> str:
    return f"try_cast(substring_index({column}, '.', 1) AS INT)"


def _is_valid_serial_sql(column: str) -> str:
    is_in_range = (
        f"{_whole_days_sql(column)} BETWEEN {FIRST_SERIAL} AND {LAST_SERIAL - 1}"
    )
    is_upper_bound = rf"{column} RLIKE r'\A *0*{LAST_SERIAL}([.]0+)? *\z'"
    return f"{_is_well_formed_sql(column)} AND ({is_in_range} OR {is_upper_bound})"


def serial_date_sql(column: str) -> str:
    """Convert a serial to the nearest date, rounding noon up. Null, blank and invalid serials yield null."""
    rounds_up = f"contains({column}, '.') AND substring_index({column}, '.', -1) >= '5'"
    days = f"{_whole_days_sql(column)} + int({rounds_up})"
    return f"date_add(DATE '{EPOCH}', CASE WHEN {_is_valid_serial_sql(column)} THEN {days} END)"


def serial_midnight_sql(column: str) -> str:
    """Convert a serial to a TIMESTAMP_NTZ at midnight of the nearest date."""
    return f"CAST({serial_date_sql(column)} AS TIMESTAMP_NTZ)"


def serial_timestamp_sql(column: str) -> str:
    """Convert a serial to a TIMESTAMP_NTZ, rounded to the nearest second."""
    seconds = (
        f"bigint(round(try_cast({column} AS DECIMAL(32, 25)) * {SECONDS_PER_DAY}))"
    )
    valid_seconds = f"CASE WHEN {_is_valid_serial_sql(column)} THEN {seconds} END"
    return f"TIMESTAMP_NTZ '{EPOCH}' + INTERVAL '1' SECOND * {valid_seconds}"


def serial_error_reason(column: str) -> Column:
    """Return why a serial is invalid ('not_a_serial' or 'out_of_range'), or null if it is valid, null or blank."""
    return F.expr(f"""CASE
            WHEN {column} IS NULL OR trim({column}) = '' OR {_is_valid_serial_sql(column)} THEN NULL
            WHEN {_is_well_formed_sql(column)} THEN 'out_of_range'
            ELSE 'not_a_serial'
        END""")
