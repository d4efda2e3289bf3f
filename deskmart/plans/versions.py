"""Select the latest ticket versions from the daily exports, and split the exports into batches.

A ticket's latest version has the greatest ``updated_at``, with ties broken by ``update_id``. Arrival order
never matters, and any version supersedes the ticket's row in the full export.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, timestamp_ntz_literal
from deskmart.models.tickets import distinct_tickets
from deskmart.operators.ordering import best_row
from deskmart.operators.sieve import transform_duplicate_keys
from deskmart.settings import RUN_DATE

VERSION_COLUMNS = ("update_id", "updated_at")


def with_null_version(tickets: DataFrame) -> DataFrame:
    """Deduplicate the full export's tickets and add null version columns, so any update supersedes them."""
    return transform_duplicate_keys(
        tickets, ["ticket_id"], distinct_tickets
    ).selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS updated_at",
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each ticket."""
    return best_row(updates, ["ticket_id"], [F.desc("updated_at"), F.desc("update_id")])


def get_versions_to_apply(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest version of each ticket in ``updates``, unless ``stored`` has a newer one.

    A version equal to the stored one is reapplied, so an interrupted batch can be retried.
    """
    latest_versions = get_latest_versions(updates)
    # Rows from the full export have no version, so the scan can skip their files entirely.
    stored_versions = stored.filter("update_id IS NOT NULL")
    stored_versions = stored_versions.selectExpr(
        "ticket_id", "struct(updated_at, update_id) AS stored_version"
    )
    return (
        latest_versions.join(stored_versions, "ticket_id", "left")
        .filter(
            "stored_version IS NULL OR struct(updated_at, update_id) >= stored_version"
        )
        .drop("stored_version")
    )


def split_into_batches(
    updates: DataFrame,
    batch_days: int,
    time_column: str = "exported_at",
    id_column: str = "update_id",
) -> dict[str, DataFrame]:
    """Split the updates into batches of ``batch_days`` days by ``time_column``, oldest first, keyed by a stable name.

    The name includes a checksum of the ids, so a batch that has changed since it was applied is reapplied.
    """
    if batch_days < 1:
        raise ValueError("A batch must span at least one day.")
    first_export_date = F.lit(RUN_DATE + timedelta(days=1))
    export_date = truncate_to_day(time_column)
    batch_start = F.date_sub(
        export_date, F.pmod(F.datediff(export_date, first_export_date), batch_days)
    )
    hashes = F.xxhash64(id_column).cast("decimal(28)")
    checksums = updates.groupBy(batch_start).agg(
        F.hex(F.xxhash64(F.lit(id_column), F.sum(hashes)))
    )
    batches = {}
    for start_date, checksum in sorted(checksums.collect()):
        end_date = start_date + timedelta(days=batch_days)
        in_batch = (F.col(time_column) >= timestamp_ntz_literal(start_date)) & (
            F.col(time_column) < timestamp_ntz_literal(end_date)
        )
        batches[f"{start_date}_{batch_days}d_{checksum}"] = updates.filter(in_batch)
    return batches
