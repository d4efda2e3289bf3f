"""Read and write the partner label lookup as an editable UTF-8 CSV file with a header row."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.sources.raw import SCHEMAS

# RFC 4180 quoting with whitespace preserved. Spark reads a quoted empty string as null unless nullValue is
# overridden, so use NUL as a sentinel that nobody would type. Omitted fields are still read as null.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\0",
}


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as unmodified strings. A mismatched header or malformed record fails the read."""
    reader = spark.read.schema(SCHEMAS["partner_label_map"]).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_label_csv(label_map: DataFrame, output_dir: str) -> None:
    """Write the lookup, sorted by label, to a new directory for editing and reloading."""
    label_map.orderBy("partner_label_normalised").write.options(**_CSV_OPTIONS).csv(
        output_dir, quoteAll=True
    )
