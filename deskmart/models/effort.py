"""Agents' logged and rostered working time on tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, truncate_to_week

# Longer entries come from timers that were left running.
MAX_ENTRY_MINUTES = 480
HOURS_IN_A_WEEK = 7 * 24


def sum_minutes_per_ticket(entries: DataFrame) -> DataFrame:
    """Sum ``minutes`` per ticket from raw time entries, dropping invalid and duplicate entries."""
    valid_entries = entries.filter(
        f"ticket_id IS NOT NULL AND minutes BETWEEN 1 AND {MAX_ENTRY_MINUTES}"
    )
    deduplicated = valid_entries.select("entry_id", "ticket_id", "minutes").distinct()
    return deduplicated.groupBy("ticket_id").agg(F.sum("minutes").alias("minutes"))


def compute_worked_hours(entries: DataFrame) -> DataFrame:
    """Compute ``logged_hours`` and ``busy_hours`` per agent and ``week_start``. Busy hours count overlaps once.

    Each valid entry is split at hour boundaries, and its minutes within each hour are encoded as a bitmask. The
    masks are merged with a bitwise OR aggregate, which avoids sorting an agent's entries in a single task.
    """
    intervals = (
        entries.filter(F.col("minutes").between(1, MAX_ENTRY_MINUTES))
        .select("entry_id", "agent_id", "started_at", "minutes")
        .dropna()
        .distinct()
        .withColumn("start", F.hour("started_at") * 60 + F.minute("started_at"))
        .withColumn("end", F.col("start") + F.col("minutes"))
    )
    bitmask_sql = "shiftleft(1L, least(end - 60 * hour, 60)) - shiftleft(1L, greatest(start - 60 * hour, 0))"
    day = F.date_add(truncate_to_day("started_at"), F.expr("int(hour div 24)"))
    return (
        intervals.withColumn(
            "hour",
            F.expr("explode(sequence(int(start div 60), int((end - 1) div 60)))"),
        )
        .withColumn("bits", F.expr(bitmask_sql))
        .groupBy("agent_id", day.alias("day"), F.col("hour") % 24)
        .agg(
            F.sum(F.bit_count("bits")).alias("logged"),
            F.bit_count(F.bit_or("bits")).alias("busy"),
        )
        .groupBy("agent_id", truncate_to_week("day").alias("week_start"))
        .agg(
            (F.sum("logged") / 60).alias("logged_hours"),
            (F.sum("busy") / 60).alias("busy_hours"),
        )
    )


def get_rostered_hours(rota: DataFrame) -> DataFrame:
    """Return the latest ticket hours per agent and ``week_start`` as ``rota_hours``, null if missing or invalid."""
    valid_hours = F.when(
        F.col("ticket_hours").between(0, HOURS_IN_A_WEEK), F.col("ticket_hours")
    )
    by_week = rota.groupBy(
        "agent_id", truncate_to_week("week_start").alias("week_start")
    )
    return by_week.agg(F.max_by(valid_hours, "rota_id").alias("rota_hours"))
