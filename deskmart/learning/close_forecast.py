"""Ticket volume forecasts for fund closes, made as of the first day of each run-up.

Closes with the same partner and date share their tickets, so the model works at partner-day grain, weighted by
close count. Each feature is itself a naive forecast, and a linear regression learns how to blend them.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.models.closes import active_closes, aggregate_closes_by_day
from deskmart.operators.days import DayRange, sum_over_day_ranges
from deskmart.operators.joins import lookup_join
from deskmart.settings import RUNUP_DAYS
from deskmart.storage.scratch import checkpoint_rows

# Lookback windows for the naive forecasts, in days before the start of the run-up.
LOOKBACK_DAYS = (30, 90, 360)
REGULARISATION = 0.01


def forecast_runups(
    closes: DataFrame, daily_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast the partner's ticket count for each active close whose run-up starts on or after ``cutoff``.

    The model is trained on closes before ``cutoff``, whose mean ticket count is ``baseline_tickets``. If
    the target is constant, training is skipped and that mean is used as the forecast.
    ``actual_tickets`` is the run-up ticket count recorded in ``daily_load`` so far.
    """
    closes = active_closes(closes)
    partner_days = checkpoint_rows(
        _build_partner_day_features(aggregate_closes_by_day(closes), daily_counts)
    )
    train_df = partner_days.filter(F.col("day") < F.lit(cutoff))
    baseline, has_variance = train_df.selectExpr(
        "coalesce(sum(actual_tickets * close_count) / sum(close_count), 0)",
        "min(actual_tickets) < max(actual_tickets)",
    ).first()
    prediction = _fit_blend(train_df) if has_variance else F.lit(baseline)
    forecasts = partner_days.withColumn(
        "predicted_tickets", F.round(F.greatest(prediction, F.lit(0.0)), 2)
    )

    upcoming_closes = closes.filter(
        F.col("scheduled_close_date") >= F.lit(cutoff + timedelta(days=RUNUP_DAYS))
    )
    upcoming_closes = upcoming_closes.withColumn("day", F.col("scheduled_close_date"))
    return (
        lookup_join(
            upcoming_closes, forecasts, ["partner_id", "day"], spread_by=["close_id"]
        )
        .withColumn("baseline_tickets", F.lit(baseline))
        .select(
            "close_id",
            "scheduled_close_date",
            "predicted_tickets",
            "baseline_tickets",
            "actual_tickets",
        )
        .fillna(0)
    )


def _build_partner_day_features(
    schedule: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Compute the close count, run-up ticket count and naive ``forecasts`` per partner and close date.

    Each lookback window yields two forecasts. One assumes a constant ticket rate per day, the other a
    constant rate per unit of ``pressure``, where one unit is one run-up day of one close.
    """
    runup_days = F.explode(
        F.sequence(F.date_sub("day", RUNUP_DAYS), F.date_sub("day", 1))
    )
    pressure = schedule.select(
        "partner_id", runup_days.alias("day"), F.col("close_count").alias("pressure")
    )
    time_series = (
        daily_counts.filter("partner_id IS NOT NULL")
        .unionByName(pressure, allowMissingColumns=True)
        .unionByName(schedule, allowMissingColumns=True)
    )
    ranges = {
        "close_count": DayRange("close_count", 0, 0),
        "actual_tickets": DayRange("ticket_count", -RUNUP_DAYS, -1),
        "pressure_ahead": DayRange("pressure", -RUNUP_DAYS, -1),
    }
    forecasts = []
    for days in LOOKBACK_DAYS:
        ranges[f"tickets_{days}"] = DayRange(
            "ticket_count", -RUNUP_DAYS - days, -RUNUP_DAYS - 1
        )
        ranges[f"pressure_{days}"] = DayRange(
            "pressure", -RUNUP_DAYS - days, -RUNUP_DAYS - 1
        )
        forecasts.append(F.expr(f"tickets_{days} * {RUNUP_DAYS} / {days}"))
        # Include pressure_ahead in the denominator to avoid division by zero when the lookback has no closes.
        forecasts.append(
            F.expr(
                f"tickets_{days} * (pressure_ahead / (pressure_{days} + pressure_ahead))"
            )
        )
    return sum_over_day_ranges(schedule, time_series, ["partner_id"], ranges).select(
        "partner_id",
        "day",
        "close_count",
        "actual_tickets",
        F.array(*forecasts).alias("forecasts"),
    )


def _fit_blend(train_df: DataFrame) -> Column:
    """Fit a weighted linear regression on the naive forecasts and return its prediction expression.

    The variance of a count scales with its mean, so high-volume partners are down-weighted.
    """
    examples = train_df.select(
        array_to_vector("forecasts").alias("features"),
        F.col("actual_tickets").alias("label"),
        F.expr("close_count / (1 + array_max(forecasts)) AS weight"),
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=REGULARISATION
    )
    coefficients = regression.fit(examples).coefficients
    return sum(
        F.col("forecasts")[index] * float(coefficient)
        for index, coefficient in enumerate(coefficients)
    )
