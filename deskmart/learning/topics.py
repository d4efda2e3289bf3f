"""Discover recurring themes in ticket subjects that match no existing tag.

Subjects are only a few words long, too short for topic modelling to work well, so themes are mined as key phrases
(El-Kishky et al., "Scalable Topical Phrase Mining from Text Corpora", 2014). Adjacent words that frequently
co-occur form a collocation, and each maximal run of collocations in a subject is a theme. A standalone word can
also be a theme. A phrase spread evenly across all tags, such as 'not working', carries no information about the
topic and is marked as boilerplate.
"""

from string import ascii_lowercase

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import grand_total, most_common
from deskmart.functions.text import digest, parse_tags, extract_bigrams, words
from deskmart.operators.joins import lookup_join, materialize_lookup
from deskmart.storage.scratch import checkpoint_rows

# Courtesy words and email subject prefixes, removed along with the English stop words.
FILLER_WORDS = (
    "fw",
    "fwd",
    "hello",
    "help",
    "hi",
    "need",
    "please",
    "question",
    "re",
    "ref",
    "thanks",
)
# Stop words that are kept because they describe the problem: 'not working', 'cannot find'.
NEGATIONS = ("cannot", "no", "not")
# Two words form a collocation if they are adjacent in at least this share of the subjects containing the rarer one.
MIN_COLLOCATION_STRENGTH = 1 / 3
# A theme refines a tag if at least this share of its tickets have that tag.
MIN_TAG_SHARE = 0.5
# A theme is boilerplate unless the share of some tag (or UNTAGGED) is this much higher on its tickets than on the rest.
MIN_TAG_EXCESS = 0.2
# Sentinel for tickets with no tags; real tags are never empty.
UNTAGGED = ""


def preprocess_tickets(tickets: DataFrame) -> DataFrame:
    """Normalise the subjects of staged tickets and checkpoint the columns needed downstream."""
    return checkpoint_rows(
        _with_normalised_text(tickets, "subject").select(
            "ticket_id", "created_at", "tags", "wording"
        )
    )


def extract_ticket_themes(
    tickets: DataFrame, min_tickets: int, one_in: int
) -> DataFrame:
    """Return one row per preprocessed ticket and recurring theme in its subject, identified by ``key_words``.

    A theme must appear on at least ``min_tickets`` tickets and at least 1 / ``one_in`` of all tickets. Themes
    that match a normalised tag, such as 'capital call' for 'capital_call', are excluded.
    """
    tickets = tickets.withColumn("wording_key", digest("wording"))
    subject_counts = checkpoint_rows(
        tickets.groupBy("wording_key", "wording").agg(F.count("*").alias("tickets"))
    )
    min_support = max(
        min_tickets, (subject_counts.agg(F.sum("tickets")).first()[0] or 0) / one_in
    )
    phrases = checkpoint_rows(
        _extract_phrases(
            subject_counts, _find_frequent_terms(subject_counts, min_support)
        )
    )

    tags = _with_normalised_text(
        tickets.select(F.explode(parse_tags()).alias("tag")).distinct(), "tag"
    )
    frequent_phrases = (
        phrases.groupBy("key_words")
        .agg(F.sum("tickets").alias("total"))
        .filter(F.col("total") >= min_support)
    )
    non_tag_phrases = frequent_phrases.join(
        tags, F.col("key_words") == F.col("wording"), "left_anti"
    )
    themes_by_subject = (
        lookup_join(
            phrases,
            checkpoint_rows(non_tag_phrases),
            ["key_words"],
            spread_by=["wording_key"],
            how="left_semi",
        )
        .groupBy("wording_key")
        .agg(F.collect_list("key_words").alias("themes_of_subject"))
    )
    tickets_with_themes = lookup_join(
        tickets,
        themes_by_subject,
        ["wording_key"],
        spread_by=["ticket_id"],
        how="inner",
    )
    return tickets_with_themes.select(
        "ticket_id",
        F.explode("themes_of_subject").alias("key_words"),
        "created_at",
        "tags",
    )


def summarise_themes(ticket_themes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count tickets per theme from ``extract_ticket_themes`` and compare their tags with the rest of ``tickets``.

    ``kind`` is 'boilerplate' if no tag is over-represented, otherwise 'refines_tag' if most of the theme's tickets
    share a tag, and 'cuts_across_tags' if they do not.
    """
    theme_tag_stats = checkpoint_rows(
        _explode_tags(ticket_themes)
        .groupBy("key_words", "tag")
        .agg(
            F.count("*").alias("tickets"),
            F.min(truncate_to_day("created_at")).alias("first_day"),
            F.max(truncate_to_day("created_at")).alias("last_day"),
        )
    )
    theme_totals = theme_tag_stats.filter("tag IS NULL").selectExpr(
        "key_words", "tickets AS ticket_count", "first_day", "last_day"
    )
    tag_totals = checkpoint_rows(
        _explode_tags(tickets).groupBy("tag").agg(F.count("*").alias("tag_tickets"))
    )
    counts = theme_tag_stats.filter("tag IS NOT NULL").select(
        "key_words", "tag", "tickets"
    )
    counts = lookup_join(
        lookup_join(counts, tag_totals, ["tag"], ["key_words"]),
        materialize_lookup(theme_totals),
        ["key_words"],
        ["tag"],
    )

    other_ticket_count = grand_total(
        tag_totals.filter("tag IS NULL"), "tag_tickets"
    ) - F.col("ticket_count")
    background_share = F.coalesce(
        F.try_divide(F.expr("tag_tickets - tickets"), other_ticket_count), F.lit(0)
    )
    # Subtract one standard error so that sampling noise does not make a small theme look significant.
    share_lower_bound = F.expr("share - sqrt(share * (1 - share) / ticket_count)")
    kind = (
        F.when(F.col("excess") < MIN_TAG_EXCESS, "boilerplate")
        .when(F.col("nearest_tag_share") >= MIN_TAG_SHARE, "refines_tag")
        .otherwise("cuts_across_tags")
    )
    return (
        counts.withColumn("share", F.expr("tickets / ticket_count"))
        .withColumns(
            {
                "excess": share_lower_bound - background_share,
                "tag": F.nullif("tag", F.lit(UNTAGGED)),
            }
        )
        .groupBy(*theme_totals.columns)
        .agg(
            most_common("tag", "tickets").alias("nearest_tag"),
            F.expr("max(nvl2(tag, share, 0)) AS nearest_tag_share"),
            F.max("excess").alias("excess"),
        )
        .withColumn("kind", kind)
    )


def join_themes_to_tickets(themes: DataFrame, ticket_themes: DataFrame) -> DataFrame:
    """Join the ``summarise_themes`` output to each ``ticket_id``, with the largest themes first and boilerplate last."""
    joined = lookup_join(
        ticket_themes.select("key_words", "ticket_id"),
        themes,
        ["key_words"],
        ["ticket_id"],
        "inner",
    )
    sort_keys = (
        F.expr("kind = 'boilerplate'"),
        F.desc("ticket_count"),
        "key_words",
        "ticket_id",
    )
    return joined.select(*themes.columns, "ticket_id").orderBy(*sort_keys)


def _explode_tags(tickets: DataFrame) -> DataFrame:
    """Explode each ticket into one row per ``tag`` (``UNTAGGED`` if it has none), plus a null-tag row for totals."""
    tags = F.when(F.size(parse_tags()) > 0, parse_tags()).otherwise(
        F.array(F.lit(UNTAGGED))
    )
    return tickets.withColumn(
        "tag", F.explode(F.array_append(tags, F.lit(None).cast("string")))
    )


def _with_normalised_text(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``wording``: all tokens of ``text_col`` except stop words and filler words, joined by spaces."""
    stop_words = {
        *StopWordsRemover.loadDefaultStopWords("english"),
        *FILLER_WORDS,
    } - set(NEGATIONS)
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="kept",
        stopWords=sorted(stop_words),
        caseSensitive=True,
    )
    return remover.transform(df.withColumn("words", words(text_col))).withColumn(
        "wording", F.array_join("kept", " ")
    )


def _find_frequent_terms(subject_counts: DataFrame, min_support: float) -> DataFrame:
    """Return each ``term`` (a unigram or two-word collocation) that appears on at least ``min_support`` tickets."""
    terms = F.array_distinct(
        F.concat(F.split("wording", " "), extract_bigrams("wording"))
    )
    grouped_terms = subject_counts.select(
        F.explode(terms).alias("term"), "tickets"
    ).groupBy("term")
    frequent_terms = checkpoint_rows(
        grouped_terms.agg(F.sum("tickets").alias("tickets")).filter(
            F.col("tickets") >= min_support
        )
    )
    return (
        frequent_terms.filter("contains(term, ' ')")
        .selectExpr(
            "term AS pair", "tickets AS together", "explode(split(term, ' ')) AS term"
        )
        .join(frequent_terms, "term")
        .filter(F.col("together") >= MIN_COLLOCATION_STRENGTH * F.col("tickets"))
        .selectExpr("pair AS term")
        .distinct()
        .union(frequent_terms.filter("NOT contains(term, ' ')").select("term"))
    )


def _extract_phrases(subject_counts: DataFrame, frequent_terms: DataFrame) -> DataFrame:
    """Extract the distinct runs of frequent words linked by collocations from each subject, using gaps and islands.

    Unigrams take the even positions and the bigrams between them the odd ones, so a missing position ends a run.
    No window partition or group is larger than one subject. Single letters and standalone negations are dropped.
    """
    interleaved_terms = F.flatten(
        F.zip_with(
            F.split("wording", " "),
            extract_bigrams("wording"),
            lambda a, b: F.array(a, b),
        )
    )
    term_positions = subject_counts.select(
        "wording_key",
        "tickets",
        F.posexplode(interleaved_terms).alias("position", "term"),
    )
    island_id = F.col("position") - F.row_number().over(
        Window.partitionBy("wording_key").orderBy("position")
    )
    return (
        lookup_join(
            term_positions,
            materialize_lookup(frequent_terms),
            ["term"],
            spread_by=["wording_key"],
            how="left_semi",
        )
        .withColumn("chain", island_id)
        .filter("position % 2 = 0")
        .groupBy("wording_key", "tickets", "chain")
        .agg(F.expr("listagg(term, ' ') WITHIN GROUP (ORDER BY position) AS key_words"))
        .filter(~F.col("key_words").isin(*NEGATIONS, *ascii_lowercase, ""))
        .drop("chain")
        .distinct()
    )
