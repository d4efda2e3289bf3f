"""A directory of stored tables, published to the Spark catalog with one namespace per layer."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from deskmart.functions.text import literals_sql
from deskmart.storage import files
from deskmart.storage.layout import ALL_TABLES
from deskmart.storage.scratch import new_scratch_folder
from deskmart.storage.tables import Table, TableSpec

OWNERSHIP_MARKER = "Published by deskmart"


class Warehouse:
    """The output location for jobs that persist data.

    If no directory is given, it is a trial warehouse: its files are deleted when the application exits, and its
    namespaces get a unique prefix so that it never replaces published catalog entries.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, warehouse_dir or new_scratch_folder(spark)
        )
        files.reject_glob_path(self.folder)
        self.is_trial = not warehouse_dir
        self._prefix = f"trial_{uuid.uuid4().hex[:8]}_" if self.is_trial else ""

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet."""
        return Table(self.spark, f"{self.folder}/{spec.namespace}/{spec.name}", spec)

    def stored_tables(self) -> list[Table]:
        """List the tables that have been written so far."""
        return [table for table in map(self.table, ALL_TABLES) if table.exists()]

    def ensure(
        self, spec: TableSpec, build_initial_df: Callable[[], DataFrame]
    ) -> Table:
        """Return the table, creating it from ``build_initial_df()`` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            table.replace(build_initial_df())
        return table

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, publish it and return the stored rows."""
        self.table(spec).replace(df)
        return self.publish(spec)

    def replace_where(
        self, spec: TableSpec, condition: Column, df: DataFrame
    ) -> DataFrame:
        """Replace the rows matching ``condition`` with ``df``, publish the table and return the rows that now match."""
        retained_df = self.table(spec).read().filter(~condition)
        return self.replace(
            spec, retained_df.unionByName(df.selectExpr(*spec.columns))
        ).filter(condition)

    def publish(self, spec: TableSpec) -> DataFrame:
        """Compact a table, register it as ``<namespace>.<name>`` and return its rows."""
        table = self.table(spec)
        table.compact()
        self.register_table(table)
        return table.read()

    def register_table(self, table: Table) -> None:
        """Register a table's base files as an external table, without writing any data.

        The catalog lists the partition column last, whether it is a declared column or a derived bucket.
        """
        spec, (unpartitioned_dir, partitions, _pending) = table.spec, table.snapshot()
        if unpartitioned_dir:
            self.register_files(spec.namespace, spec.name, spec.ddl, unpartitioned_dir)
        elif partitions:
            column = spec.partitioning.column
            ddl = spec.ddl if column in spec.columns else f"{spec.ddl}, {column} bigint"
            full_name = self.register_files(
                spec.namespace, spec.name, ddl, table.path, (column,)
            )
            partition_clauses = (
                f"PARTITION ({column} = {literals_sql([spec.partitioning.value_of(name)])}) "
                f"LOCATION {literals_sql([partition_dir])}"
                for name, partition_dir in partitions.items()
            )
            self.spark.sql(f"ALTER TABLE {full_name} ADD {' '.join(partition_clauses)}")

    def register_files(
        self,
        namespace: str,
        name: str,
        ddl: str,
        path: str,
        partition_by: tuple[str, ...] = (),
    ) -> str:
        """Register existing Parquet files as an external table and return its qualified name."""
        full_name = self._claim(namespace, name, drop=("TABLE", "VIEW"))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        location = literals_sql([files.qualify_path(self.spark, path)])
        self.spark.sql(
            f"CREATE TABLE {full_name} ({ddl}) USING parquet {partition_clause} LOCATION {location} COMMENT '{OWNERSHIP_MARKER}'"
        )
        return full_name

    def register_view(self, namespace: str, name: str, query: str) -> str:
        """Register a query as a view and return its qualified name."""
        full_name = self._claim(namespace, name, drop=("TABLE",))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {full_name} COMMENT '{OWNERSHIP_MARKER}' AS {query}"
        )
        return full_name

    def _claim(self, namespace: str, name: str, drop: tuple[str, ...]) -> str:
        """Check that a catalog name is unused or owned by this library, and drop its entry if the type is in ``drop``.

        This library only creates views and external tables, so dropping one leaves the data files in place.
        """
        database = f"{self._prefix}{namespace}"
        full_name = f"{database}.{name}"
        location = literals_sql([f"{self.folder}/{namespace}"])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        if self.spark.catalog.tableExists(full_name):
            entry = self.spark.catalog.getTable(full_name)
            if entry.description != OWNERSHIP_MARKER or entry.tableType == "MANAGED":
                raise RuntimeError(
                    f"{full_name} already exists and was not published by this library."
                )
            object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            if object_type in drop:
                self.spark.sql(f"DROP {object_type} {full_name}")
        return full_name
