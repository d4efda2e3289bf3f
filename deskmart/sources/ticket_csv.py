"""Parse manually exported ticket CSV files with one record per line.

Spark's CSV reader silently repairs invalid quoting, but such lines must be quarantined. Each line is therefore
validated against the RFC 4180 grammar with a regular expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmart.sources.raw import SCHEMAS, TICKET_COLUMNS

REJECTED_OUTCOMES = ("malformed", "bad_id")

# Possessive quantifiers never backtrack, so a field of any length is matched in linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TICKET_COLUMNS) - 1}}}\z"
)
_TICKET_ID_PATTERN = r'\A("?)([0-9]{1,18})\1,'


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))


def parse_ticket_lines(lines: DataFrame) -> DataFrame:
    """Assign each line an ``outcome`` and parse 'loaded' lines into the raw ticket columns.

    The other outcomes are 'empty', 'header', 'malformed', 'bad_id' and 'repeat'. 'repeat' marks a duplicate
    ticket ID already loaded from an earlier line of any file.
    """
    line = F.col("line")
    skip_reason = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(line == ",".join(TICKET_COLUMNS), "header")
        .when(~line.rlike(_RECORD_PATTERN), "malformed")
        .when(~line.rlike(_TICKET_ID_PATTERN), "bad_id")
    )
    # Join back on line ID rather than ticket ID to avoid skew from heavily duplicated tickets.
    first_occurrences = (
        lines.filter(skip_reason.isNull())
        .groupBy(F.regexp_extract(line, _TICKET_ID_PATTERN, 2).try_cast("bigint"))
        .agg(F.min("line_id").alias("line_id"))
        .selectExpr("line_id", "'loaded' AS outcome")
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    parsed_lines = lines.join(first_occurrences, "line_id", "left").select(
        "line_id",
        "file_name",
        F.coalesce("outcome", skip_reason, F.lit("repeat")).alias("outcome"),
        F.when(F.col("outcome") == "loaded", fields).alias("fields"),
    )
    typed_columns = [
        _unquote(F.get("fields", position)).cast(column.dataType).alias(column.name)
        for position, column in enumerate(StructType.fromDDL(SCHEMAS["tickets"]))
    ]
    return parsed_lines.select("line_id", "file_name", "outcome", *typed_columns)
