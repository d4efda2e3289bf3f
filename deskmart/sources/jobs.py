"""Jobs that load manually maintained files into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.plans.build import load_csv_lines
from deskmart.quality.column_tests import run_tests
from deskmart.sources.label_csv import read_label_csv
from deskmart.sources.raw import read_source
from deskmart.storage import layout
from deskmart.storage.warehouse import Warehouse


def load_partner_label_map(
    spark: SparkSession, csv_path: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the seed table of partner label variants from a CSV file and run its data quality tests."""
    label_map = Warehouse(spark, warehouse_dir).replace(
        layout.PARTNER_LABEL_MAP, read_label_csv(spark, csv_path)
    )
    run_tests({"partner_label_map": label_map}).report()
    return label_map


def ingest_ticket_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load manually exported CSV lines into a raw ticket table, quarantine invalid ones and return each line's outcome.

    The load is idempotent: tickets and lines stored by a previous run are not inserted again.
    """
    return load_csv_lines(
        read_source(spark, source_dir, "ticket_csv_lines"),
        Warehouse(spark, warehouse_dir),
    )
