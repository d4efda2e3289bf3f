"""Jobs that trade a small, bounded error for speed."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.models.desk import Desk
from deskmart.models.tickets import timed_tickets
from deskmart.sketches import estimates


def approx_requesters_by_partner(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct requesters per partner by month, by year and overall."""
    return estimates.estimate_requesters_by_period(
        Desk(spark, source_dir, warehouse_dir).fact
    )


def approx_requesters_before_close(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct requesters in the 30 days before each fund close."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return estimates.estimate_requesters_in_runups(
        desk.fact, desk.staged("fund_closes")
    )


def approx_resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly median and tail resolution times in seconds, cheaply enough for a dashboard."""
    return estimates.estimate_resolution_quantiles(
        timed_tickets(Desk(spark, source_dir).raw("tickets"))
    )


def heavy_requesters(
    spark: SparkSession, source_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the requester emails that account for a large share of ticket rows."""
    return estimates.find_heavy_hitters(
        Desk(spark, source_dir).staged("tickets"), one_in
    )
