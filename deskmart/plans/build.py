"""The full build, from raw exports to tested marts."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.models.closes import close_volume, daily_load
from deskmart.models.desk import Desk
from deskmart.models.requesters import resolve_requesters
from deskmart.models.staging import STAGED_SOURCES, build_staging_query
from deskmart.models.tickets import Lookups, deduplicate_label_map, ticket_fact
from deskmart.quality.column_tests import run_tests
from deskmart.quality.source_checks import (
    SERIAL_COLUMNS,
    check_serials,
    find_unparseable_serials,
)
from deskmart.sources.raw import SCHEMAS, source_path
from deskmart.sources.ticket_csv import REJECTED_OUTCOMES, parse_ticket_lines
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import TableSpec
from deskmart.storage.warehouse import Warehouse


def publish_staging_views(
    desk: Desk, warehouse: Warehouse, *sources: str
) -> dict[str, DataFrame]:
    """Register ``raw.<source>`` and a ``staging.stg_<source>`` view per source, and store unparseable date serials."""
    views = {}
    for source in sources:
        path = source_path(desk.source_dir, source)
        raw_table = warehouse.register_files("raw", source, SCHEMAS[source], path)
        view = warehouse.register_view(
            "staging",
            f"stg_{source}",
            build_staging_query(desk.spark, source, raw_table),
        )
        views[f"stg_{source}"] = desk.spark.table(view)
    serial_sources = {
        source: desk.raw(source) for source in sources if source in SERIAL_COLUMNS
    }
    if serial_sources:
        source_filter = F.col("source_table").isin(*serial_sources)
        check_serials(
            warehouse.replace_where(
                layout.BAD_SERIALS,
                source_filter,
                find_unparseable_serials(serial_sources),
            )
        ).report()
    return views


def publish_and_test(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Overwrite a table, run and report its declared tests, and return the stored rows."""
    stored = warehouse.replace(spec, df)
    run_tests({spec.name: stored}).report()
    return stored


def build_all(
    desk: Desk, warehouse: Warehouse, label_map: DataFrame, run_date: date
) -> DataFrame:
    """Publish and test the label map, six staging views and three marts, and return a summary per model.

    Each mart is built from stored upstream tables and published atomically, so an interrupted build is
    safe to rerun. Test failures are reported and stored; they do not stop the build.
    """
    views = publish_staging_views(desk, warehouse, *STAGED_SOURCES)
    tables, test_results = build_marts(
        views, desk.addresses, warehouse, label_map, run_date
    )
    summaries = [
        _summarise_model(name, "staging", "view", df) for name, df in views.items()
    ]
    summaries += [
        _summarise_model(spec.name, spec.namespace, "table", df)
        for spec, df in tables.items()
    ]
    test_counts = test_results.groupBy("model").agg(
        F.count("*").alias("tests_run"),
        F.count_if(~F.col("passed")).alias("tests_failed"),
    )
    return (
        reduce(DataFrame.unionByName, summaries)
        .join(test_counts, "model")
        .orderBy(F.desc("layer"), "model")
    )


def build_marts(
    staged: Mapping[str, DataFrame],
    addresses: DataFrame,
    warehouse: Warehouse,
    label_map: DataFrame,
    run_date: date,
) -> tuple[dict[TableSpec, DataFrame], DataFrame]:
    """Write the label map and three marts built from ``staged``; return the tables and the stored test results."""
    tickets = staged["stg_tickets"]
    partners = staged["stg_partners"]
    tables = {}

    def write_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        tables[spec] = warehouse.replace(spec, df)
        return tables[spec]

    label_map = write_table(layout.PARTNER_LABEL_MAP, label_map)
    requesters = write_table(
        layout.DIM_REQUESTERS, resolve_requesters(tickets, addresses, partners)
    )
    lookups = Lookups(requesters, deduplicate_label_map(label_map), partners)
    fact = write_table(layout.FCT_TICKETS, ticket_fact(tickets, lookups))
    volume_by_close = close_volume(
        staged["stg_fund_closes"], daily_load(fact), partners, run_date
    )
    write_table(layout.FCT_TICKET_VOLUME_BY_CLOSE, volume_by_close)

    test_results = run_tests(
        {**staged, **{spec.name: df for spec, df in tables.items()}}
    )
    return tables, warehouse.replace(layout.TEST_RESULTS, test_results.report())


def load_csv_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert parsed tickets and rejected lines that are not already stored, and return each line's outcome."""
    outcomes = checkpoint_rows(parse_ticket_lines(lines))
    reject_reasons = outcomes.filter(
        F.col("outcome").isin(*REJECTED_OUTCOMES)
    ).selectExpr("line_id", "outcome AS reason")
    for spec, df in (
        (layout.CSV_TICKETS, outcomes.filter("outcome = 'loaded'")),
        (layout.REJECTED_CSV_LINES, lines.join(reject_reasons, "line_id")),
    ):
        table = warehouse.table(spec)
        if table.exists():
            table.append(df.join(table.read(), list(spec.key), "left_anti"))
        else:
            table.replace(df)
        warehouse.publish(spec)
    return outcomes


def _summarise_model(
    model: str, layer: str, materialized: str, df: DataFrame
) -> DataFrame:
    return df.selectExpr(
        f"'{model}' AS model",
        f"'{layer}' AS layer",
        f"'{materialized}' AS materialized",
        "count(*) AS row_count",
    )
