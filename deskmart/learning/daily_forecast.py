"""Desk-wide daily ticket forecast based on ticket history, day of week and the fund close calendar."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.models.closes import active_closes, aggregate_closes_by_day
from deskmart.operators.days import DayRange, build_date_spine, sum_over_day_ranges
from deskmart.storage.scratch import checkpoint_rows

BASELINE_DAYS = 91
# Training uses every day since the first ticket, with sample weights that decay at this half-life.
HALF_LIFE_DAYS = 365
# Lead-time buckets, in days ahead. The close count in each bucket is a separate feature.
CLOSE_LEADS = ((1, 7), (8, 14), (15, 30))
REGULARISATION = 0.001


def count_tickets_per_day(tickets: DataFrame) -> DataFrame:
    """Count the tickets created on each ``day``."""
    return tickets.groupBy(truncate_to_day("created_at").alias("day")).agg(
        F.count("*").alias("ticket_count")
    )


def forecast_days(
    daily_counts: DataFrame, closes: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``first_day`` with a Poisson regression fitted on all earlier days.

    The same model is used for any length of history. Regularisation shrinks trends supported by only a few days,
    so a short history gives a forecast near its mean. With no earlier tickets, the forecast is 0.

    ``daily_counts`` holds ``ticket_count`` per ``day``; counts on or after ``first_day`` only populate
    ``actual_tickets``. ``baseline_tickets`` is the daily mean over the preceding quarter.
    """
    daily_counts = checkpoint_rows(daily_counts)
    age_days = F.datediff(F.lit(first_day), "day")
    last_quarter_total = F.sum(F.when(age_days <= BASELINE_DAYS, F.col("ticket_count")))
    history_days, recent_tickets = (
        value or 0
        for value in daily_counts.filter(age_days > 0)
        .agg(F.max(age_days), last_quarter_total)
        .first()
    )
    baseline = recent_tickets / BASELINE_DAYS
    daily_features = checkpoint_rows(
        _build_daily_features(
            daily_counts,
            closes,
            first_day,
            history_days,
            horizon_days,
            is_dormant=not recent_tickets,
        )
    )

    horizon = daily_features.filter("days_ahead >= 0")
    if history_days:
        history = daily_features.filter("days_ahead < 0").withColumn(
            "weight", F.pow(2, F.col("days_ahead") / HALF_LIFE_DAYS)
        )
        poisson_glm = GeneralizedLinearRegression(
            labelCol="actual_tickets",
            weightCol="weight",
            family="poisson",
            regParam=REGULARISATION,
        )
        predictions = poisson_glm.fit(history).transform(horizon)
    else:
        predictions = horizon.withColumn("prediction", F.lit(0.0))
    return predictions.select(
        F.col("day").alias("forecast_date"),
        F.round("prediction", 2).alias("predicted_tickets"),
        F.lit(baseline).alias("baseline_tickets"),
        "actual_tickets",
    )


def _build_daily_features(
    daily_counts: DataFrame,
    closes: DataFrame,
    first_day: date,
    history_days: int,
    horizon_days: int,
    is_dormant: bool,
) -> DataFrame:
    """Build one row per day of the history and forecast horizon, with its ticket count and ``features``.

    A day is dormant if its trailing quarter has no tickets; forecast days carry forward the last known state.
    This flag stops the empty years after a single misdated ticket from being fitted as a steep trend.
    """
    date_spine = build_date_spine(
        daily_counts.sparkSession,
        first_day - timedelta(days=history_days),
        history_days + horizon_days,
    )
    series = daily_counts.unionByName(
        aggregate_closes_by_day(active_closes(closes)), allowMissingColumns=True
    )
    close_ranges = {
        f"closes_within_{end}": DayRange("close_count", start, end)
        for start, end in CLOSE_LEADS
    }
    ticket_ranges = {
        "actual_tickets": DayRange("ticket_count", 0, 0),
        "lately": DayRange("ticket_count", -BASELINE_DAYS, 0),
    }
    totals = sum_over_day_ranges(date_spine, series, [], ticket_ranges | close_ranges)
    days_ahead = F.datediff("day", F.lit(first_day))
    features = F.array(
        days_ahead / 365,
        F.when(days_ahead < 0, F.col("lately") == 0)
        .otherwise(is_dormant)
        .cast("double"),
        *((F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)),
        *map(F.log1p, close_ranges),
    )
    return totals.select(
        "day",
        "actual_tickets",
        days_ahead.alias("days_ahead"),
        array_to_vector(features).alias("features"),
    )
