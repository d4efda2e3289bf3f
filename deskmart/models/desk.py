"""Entry point to the models built from one source directory."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.dates import timestamp_ntz_literal
from deskmart.models.closes import close_volume, daily_load, with_days_until_close
from deskmart.models.requesters import (
    build_address_lookup,
    get_confirmed_links,
    build_platform_people,
    resolve_requesters,
)
from deskmart.models.staging import stage
from deskmart.models.tickets import (
    OWN_COLUMNS,
    Lookups,
    external_tickets,
    deduplicate_label_map,
    ticket_fact,
)
from deskmart.operators.sieve import bloom_filter_by_keys
from deskmart.settings import RUN_DATE, RUNUP_DAYS
from deskmart.sources.raw import read_source
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import TableSpec
from deskmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Desk:
    """A support desk's sources, staging models and marts, exposed as lazily built DataFrames.

    If ``warehouse_dir`` is set, marts already built there are read instead of being recomputed from the
    sources. Use this for reports on large datasets, so that they share a single build.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.source_dir = source_dir
        self._warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None

    def raw(self, source: str) -> DataFrame:
        """Read a raw source."""
        return read_source(self.spark, self.source_dir, source)

    def staged(self, source: str) -> DataFrame:
        """Read a source and apply its staging projection."""
        return stage(source, self.raw(source))

    def staging_models(self, *sources: str) -> dict[str, DataFrame]:
        """Return staged sources keyed by model name, such as ``stg_tickets``."""
        return {f"stg_{source}": self.staged(source) for source in sources}

    @cached_property
    def external_tickets(self) -> DataFrame:
        """Deduplicated tickets with only ``OWN_COLUMNS``, excluding staff tests. Cheaper to compute than the fact."""
        stored = self._stored(layout.FCT_TICKETS)
        return (
            external_tickets(self.staged("tickets")) if stored is None else stored
        ).selectExpr(*OWN_COLUMNS)

    @cached_property
    def label_map(self) -> DataFrame:
        """The manually maintained mapping from free-text labels to partners."""
        stored = self._stored(layout.PARTNER_LABEL_MAP)
        return self.raw("partner_label_map") if stored is None else stored

    @cached_property
    def people(self) -> DataFrame:
        """One row per investor and relationship manager."""
        return build_platform_people(
            *map(self.staged, ("investors", "entities", "relationship_managers"))
        )

    @cached_property
    def addresses(self) -> DataFrame:
        """One row per platform email address, with its owner."""
        return build_address_lookup(self.people)

    @cached_property
    def platform_lookups(self) -> Lookups:
        """The platform's address, label and partner lookups. A stored label map's source file may have duplicates."""
        label_map = (
            deduplicate_label_map(self.label_map) if self._warehouse else self.label_map
        )
        return Lookups(self.addresses, label_map, self.staged("partners"))

    @cached_property
    def lookups(self) -> Lookups:
        """The ticket attribution lookups: the platform lookups plus any confirmed links in the warehouse."""
        verdicts_table = self._warehouse and self._warehouse.table(
            layout.ADDRESS_VERDICTS
        )
        if not (verdicts_table and verdicts_table.exists()):
            return self.platform_lookups
        links = get_confirmed_links(
            verdicts_table.read(), self.people, self.addresses
        ).drop("review_id")
        return replace(
            self.platform_lookups, addresses=self.addresses.unionByName(links)
        )

    @cached_property
    def requesters(self) -> DataFrame:
        """The ``dim_requesters`` mart."""
        stored = self._stored(layout.DIM_REQUESTERS)
        if stored is not None:
            return stored
        return resolve_requesters(
            self.staged("tickets"), self.addresses, self.staged("partners")
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The ``fct_tickets`` mart."""
        return self.fact_where(F.lit(True))

    def fact_where(self, condition: Column | str) -> DataFrame:
        """Return the fact rows matching a condition on the ticket's own columns.

        Spark cannot push the predicate down past deduplication, so it is applied here before any shuffle.
        """
        stored = self._stored(layout.FCT_TICKETS)
        if stored is not None:
            return stored.filter(condition)
        return ticket_fact(self.staged("tickets").filter(condition), self.lookups)

    def fact_covering(self, tickets: DataFrame, lookups: Lookups) -> DataFrame:
        """Return a superset of the fact rows for ``tickets``, Bloom-filtering on ``ticket_id`` before attribution."""
        stored = self._stored(layout.FCT_TICKETS)
        ticket_ids = tickets.select("ticket_id")
        if stored is not None:
            return bloom_filter_by_keys(stored, ticket_ids)
        return ticket_fact(
            stage("tickets", bloom_filter_by_keys(self.raw("tickets"), ticket_ids)),
            lookups,
        )

    def fact_for_reuse(self, *columns: str) -> DataFrame:
        """Select fact columns for repeated reads, checkpointing them if not stored so attribution runs only once."""
        stored = self._stored(layout.FCT_TICKETS)
        return (
            checkpoint_rows(self.fact.select(*columns))
            if stored is None
            else stored.select(*columns)
        )

    def fact_between(self, first_day: date, end: date) -> DataFrame:
        """Return the fact rows created in ``[first_day, end)``. Other months are pruned when reading a stored fact."""
        created_at = F.col("created_at")
        in_range = self.fact_where(
            (created_at >= timestamp_ntz_literal(first_day))
            & (created_at < timestamp_ntz_literal(end))
        )
        return in_range.filter(
            F.col("ticket_month").between(
                timestamp_ntz_literal(first_day.replace(day=1)),
                timestamp_ntz_literal(end),
            )
        )

    @cached_property
    def daily_load(self) -> DataFrame:
        """Ticket counts by partner and day, aggregated from the fact."""
        return daily_load(self.fact)

    def close_volume(
        self, run_date: date = RUN_DATE, fact: DataFrame | None = None
    ) -> DataFrame:
        """The mart ``fct_ticket_volume_by_close`` as seen from ``run_date``. A ``fact`` at hand spares deriving one."""
        stored = self._stored(layout.FCT_TICKET_VOLUME_BY_CLOSE)
        if stored is not None:
            return with_days_until_close(stored, run_date)
        daily_counts = self.daily_load if fact is None else daily_load(fact)
        return close_volume(
            self.staged("fund_closes"), daily_counts, self.staged("partners"), run_date
        )

    def close_volume_ahead(self, run_date: date, days: int) -> DataFrame:
        """Return ``close_volume`` for closes due within ``days``. Only tickets in their run-up windows are needed."""
        last_day = run_date + timedelta(days=days)
        is_due = F.col("scheduled_close_date").between(run_date, last_day)
        stored = self._stored(layout.FCT_TICKET_VOLUME_BY_CLOSE)
        if stored is not None:
            return with_days_until_close(stored.filter(is_due), run_date)
        daily_counts = daily_load(
            self.fact_between(run_date - timedelta(days=RUNUP_DAYS), last_day)
        )
        return close_volume(
            self.staged("fund_closes").filter(is_due),
            daily_counts,
            self.staged("partners"),
            run_date,
        )

    def _stored(self, spec: TableSpec) -> DataFrame | None:
        if self._warehouse is None:
            return None
        table = self._warehouse.table(spec)
        if not table.exists():
            logger.warning(
                "%s has not been built, so it is taken from the sources", table.path
            )
            return None
        return table.read()
