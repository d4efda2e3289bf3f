"""Suggest a tag from the ticket subject alone, using a decision list (Yarowsky, 1994).

Each unigram and bigram in the training data yields one rule, which predicts the most common tag on its tickets.
A subject is tagged by its most reliable matching rule. Rules are stored as a table and applied with a join, so
there is no need to cap the vocabulary size or the number of tags.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import timestamp_ntz_literal
from deskmart.functions.measures import most_common
from deskmart.functions.text import digest, parse_tags, extract_bigrams, words
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import best_row
from deskmart.storage.scratch import checkpoint_rows

# Pseudocount of misses added to each rule, so that low-support rules do not outrank well-supported ones.
RELIABILITY_SMOOTHING = 5


def suggest(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Train on tagged tickets created before ``cutoff`` and suggest a tag for all other staged tickets.

    Tickets with the same normalised subject are grouped for both training and inference.
    """
    preprocessed = checkpoint_rows(
        tickets.select(
            "ticket_id",
            F.array_join(words("subject"), " ").alias("wording"),
            parse_tags().alias("tags"),
            F.coalesce(
                F.col("created_at") < timestamp_ntz_literal(cutoff), F.lit(False)
            ).alias("is_past"),
        )
    )
    is_training = F.expr("is_past AND size(tags) > 0")
    inference_tickets = preprocessed.filter(~is_training).withColumn(
        "wording_key", digest("wording")
    )
    suggestions = apply_rules(
        inference_tickets.select("wording_key", "wording").distinct(),
        learn_rules(preprocessed.filter(is_training)),
    )
    return lookup_join(
        inference_tickets, suggestions, ["wording_key"], spread_by=["ticket_id"]
    ).selectExpr(
        "ticket_id",
        "suggested_tag",
        "size(tags) > 0 AS is_tagged",
        "if(size(tags) > 0, array_contains(tags, suggested_tag) IS TRUE, NULL) AS hit",
    )


def learn_rules(training_tickets: DataFrame) -> DataFrame:
    """Learn a ``suggested_tag`` and its ``reliability`` for each ``phrase`` in the training tickets' ``wording``."""
    # Append a null tag to every ticket so that the null group holds the total ticket count.
    ticket_tags = training_tickets.selectExpr(
        "wording", "explode(array_append(tags, string(NULL))) AS tag"
    )
    return (
        ticket_tags.groupBy("wording", "tag")
        .agg(F.count("*").alias("tickets"))
        .select(_explode_phrases(), "tag", "tickets")
        .groupBy("phrase", "tag")
        .agg(F.sum("tickets").alias("tickets"))
        .groupBy("phrase")
        .agg(
            most_common("tag", "tickets").alias("suggested_tag"),
            F.expr(
                f"max(tickets) FILTER (WHERE tag IS NOT NULL) / (max(tickets) + {RELIABILITY_SMOOTHING}) AS reliability"
            ),
        )
    )


def apply_rules(subjects: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``suggested_tag`` of the most reliable rule for each distinct ``wording``, keyed by ``wording_key``."""
    phrases = subjects.select("wording_key", _explode_phrases())
    matched_rules = lookup_join(
        phrases,
        checkpoint_rows(rules),
        ["phrase"],
        spread_by=["wording_key"],
        how="inner",
    )
    best_rules = best_row(
        matched_rules, ["wording_key"], [F.desc("reliability"), "suggested_tag"]
    )
    return best_rules.select("wording_key", "suggested_tag")


def _explode_phrases() -> Column:
    """Explode ``wording`` into its distinct unigrams and bigrams, plus the empty phrase.

    The empty phrase matches every subject, so its rule is the fallback when no other rule matches.
    """
    unigrams = F.split("wording", " ")
    return F.explode(
        F.array_distinct(
            F.concat(F.array(F.lit("")), unigrams, extract_bigrams("wording"))
        )
    ).alias("phrase")
