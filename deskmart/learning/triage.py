"""Ticket triage models that predict resolution time and urgency at ticket creation.

Both are linear models over bag-of-words features: the words of the full subject, tags and categorical features
such as ``priority=low``. To avoid leakage, they only use data available when the ticket is created.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, timestamp_ntz_literal
from deskmart.functions.measures import is_high_priority
from deskmart.functions.text import parse_tags, words
from deskmart.learning.scores import PROBABILITY_DECIMALS
from deskmart.models.closes import attach_next_close
from deskmart.settings import ROUTINE_PRIORITIES, RUNUP_DAYS
from deskmart.storage.scratch import checkpoint_rows

# Feature hashing bounds the model size for any input without dropping terms.
NUM_HASH_BUCKETS = 2**20
# L2 regularization strength as a pseudo-count of tickets. Shrinks rare terms' weights and barely affects others.
HOURS_PRIOR_TICKETS = 1
URGENCY_PRIOR_TICKETS = 10
_CONTEXT_COLUMNS = (
    "requester_type",
    "investor_kyc_status",
    "entity_type",
    "partner_id",
    "ticket_day_of_week",
)


def predict_hours(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict resolution time for tickets created on or after ``cutoff``, training on those resolved before it.

    The label is log-transformed so that the model predicts the typical time rather than a mean dominated by
    a few very slow tickets. ``baseline_hours`` is the median of the training set.
    """
    actual_hours = F.expr(
        "if(is_resolved AND resolution_time_hours >= 0, resolution_time_hours, NULL)"
    )
    tickets_df = checkpoint_rows(
        fact_df.select(
            "ticket_id",
            actual_hours.alias("actual_hours"),
            (F.col("resolved_at") < timestamp_ntz_literal(cutoff)).alias("is_past"),
            (F.col("created_at") >= timestamp_ntz_literal(cutoff)).alias("is_new"),
            _hash_terms("priority", *_CONTEXT_COLUMNS),
        )
    )
    # Durations are whole days, so add one day to keep same-day resolutions from dominating on the log scale.
    train_df = tickets_df.filter("is_past AND actual_hours IS NOT NULL")
    train_df = train_df.withColumn("label", F.log1p(F.col("actual_hours") / 24))
    histogram_df = train_df.groupBy("actual_hours").count()
    stats_df = histogram_df.selectExpr(
        "min(actual_hours)", "percentile(actual_hours, 0.5, count)", "max(actual_hours)"
    )
    min_hours, median_hours, max_hours = (value or 0 for value in stats_df.first())

    scoring_df = tickets_df.filter("is_new").withColumn(
        "baseline_hours", F.lit(float(median_hours))
    )
    hours = F.col("baseline_hours")
    if min_hours < max_hours:
        # Spark averages the loss over the rows and divides this penalty by the label's standard deviation.
        penalty = (
            HOURS_PRIOR_TICKETS
            * train_df.selectExpr("stddev(label) / count(*)").first()[0]
        )
        ridge = LinearRegression(
            regParam=penalty,
            standardization=False,
            solver="l-bfgs",
            maxIter=50,
            tol=1e-4,
        )
        scoring_df = _fit(train_df, ridge).transform(scoring_df)
        # Clip to the training range, since a long subject such as a pasted email can give an extreme prediction.
        hours = F.round(
            F.least(
                F.greatest(24 * F.expm1("prediction"), F.lit(min_hours)),
                F.lit(max_hours),
            ),
            1,
        )
    return scoring_df.select(
        "ticket_id", hours.alias("predicted_hours"), "actual_hours", "baseline_hours"
    )


def predict_urgency(
    fact_df: DataFrame, closes_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on tickets created before ``cutoff`` and predict the probability that the rest are high or urgent."""
    label = F.when(is_high_priority(), True).when(
        F.col("priority").isin(*ROUTINE_PRIORITIES), False
    )
    dated_df = fact_df.filter("created_at IS NOT NULL").select(
        "ticket_id",
        truncate_to_day("created_at").alias("day"),
        "subject",
        "tags",
        *_CONTEXT_COLUMNS,
        label.alias("is_high"),
    )
    weeks_to_close = F.expr(
        f"if(days_to_close <= {RUNUP_DAYS}, ceil(days_to_close / 7), NULL)"
    )
    tickets_df = checkpoint_rows(
        attach_next_close(dated_df, closes_df, spread_by=["ticket_id"])
        .withColumn("weeks_to_close", weeks_to_close)
        .select(
            "ticket_id",
            "day",
            "is_high",
            _hash_terms("weeks_to_close", *_CONTEXT_COLUMNS),
        )
    )
    is_new = F.col("day") >= F.lit(cutoff)
    train_df = (
        tickets_df.filter(~is_new)
        .filter("is_high IS NOT NULL")
        .withColumn("label", F.expr("double(is_high)"))
    )
    positive_rate, train_count = train_df.selectExpr(
        "coalesce(avg(label), 0)", "count(*)"
    ).first()

    scoring_df = tickets_df.filter(is_new)
    probability = F.lit(positive_rate)
    if 0 < positive_rate < 1:
        ridge = LogisticRegression(
            regParam=URGENCY_PRIOR_TICKETS / train_count,
            standardization=False,
            tol=1e-4,
        )
        scoring_df = _fit(train_df, ridge).transform(scoring_df)
        probability = F.round(vector_to_array("probability")[1], PROBABILITY_DECIMALS)
    return scoring_df.select(
        "ticket_id",
        probability.alias("probability"),
        F.col("is_high").alias("is_high_priority"),
    )


def _hash_terms(*feature_columns: str) -> Column:
    tag_terms = F.transform(parse_tags(), lambda tag: F.concat(F.lit("tag="), tag))
    categorical_terms = F.array(
        *(
            F.expr(f"'{name}=' || coalesce(string({name}), '')")
            for name in feature_columns
        )
    )
    terms = F.concat(F.array_distinct(words("subject")), tag_terms, categorical_terms)
    return F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), NUM_HASH_BUCKETS).cast("string")
    ).alias("terms")


def _fit(train_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit ``estimator`` on the vectorized terms. Only unused hash buckets are omitted, as their weights would be 0."""
    vectorizer = CountVectorizer(
        vocabSize=NUM_HASH_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(train_df)
