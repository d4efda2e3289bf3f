"""Exact edit-distance (Levenshtein) matching, using equi-joins instead of all-pairs comparison.

An edit inserts, deletes or replaces one code point.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.operators.joins import lookup_join
from deskmart.operators.sieve import bloom_filter_by_keys
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import is_small

# Number of segments each string is split into when prefiltering candidates for edit distance 1.
NUM_SEGMENTS = 4


def _segment_signatures_sql(length: str) -> str:
    """Return SQL emitting one signature per segment of a ``length``-long string: a hash of the ``text`` outside it."""
    hashes = (
        f"xxhash64({length}, {segment}, left(text, int({length} * {segment} div {NUM_SEGMENTS})), "
        f"right(text, int({length} - {length} * {segment + 1} div {NUM_SEGMENTS})))"
        for segment in range(NUM_SEGMENTS)
    )
    return f"explode(array({', '.join(hashes)})) AS outline"


def _filter_one_edit_candidates(strings: DataFrame) -> DataFrame:
    """Keep all left ``strings``, plus the right strings that share a segment signature with a left string.

    One edit affects only one segment, so no pair is lost, and most strings avoid the per-character explode.
    """
    left = strings.filter("is_left")
    lengths = left.selectExpr(
        "text",
        "explode(sequence(greatest(length(text) - 1, 0), length(text) + 1)) AS size",
    )
    left_signatures = lengths.selectExpr(_segment_signatures_sql("size"))
    right_signatures = strings.filter("NOT is_left").selectExpr(
        "*", _segment_signatures_sql("length(text)")
    )
    candidates = lookup_join(
        bloom_filter_by_keys(right_signatures, left_signatures),
        left_signatures.distinct(),
        ["outline"],
        ["text"],
        "left_semi",
        right_signatures,
    )
    return left.unionByName(candidates.select(*strings.columns).distinct())


def _shared_variants(strings: DataFrame) -> DataFrame:
    """Expand ``strings`` to one row per deletion ``variant`` of ``text`` that is shared with another row.

    A variant is the string with the character at position ``cut`` deleted, or the original for cut 0. Two strings
    are one edit apart if and only if they share a variant at the same position, or one is a variant of the other.

    There is one variant per character and almost all are unique, so they are shuffled as hashes and
    materialized only for the few that collide. A variant is shared by at most alphabet size x length strings.
    """
    variant_sql = "if(cut = 0, text, overlay(text, '', cut, 1))"
    hashed = strings.withColumn("text_hash", F.xxhash64(*strings.columns))
    variant_window = Window.partitionBy("variant_hash")
    collisions = (
        hashed.selectExpr(
            "text_hash", "text", "explode(sequence(0, length(text))) AS cut"
        )
        .selectExpr("text_hash", "cut", f"xxhash64({variant_sql}) AS variant_hash")
        .withColumn("sharers", F.count("*").over(variant_window))
        .filter("sharers > 1")
        .select("text_hash", "cut")
    )
    return hashed.join(collisions, "text_hash").selectExpr(
        *strings.columns, "cut", f"{variant_sql} AS variant"
    )


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of ``left`` and ``right`` strings with an edit distance of exactly 1.

    Each input must have a single column, and the result contains both. Pass the smaller input as ``left``.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    strings = left.selectExpr(f"{left_column} AS text", "true AS is_left").unionByName(
        right.selectExpr(f"{right_column} AS text", "false AS is_left")
    )
    strings = checkpoint_rows(strings.filter("text IS NOT NULL").distinct())
    variants = _shared_variants(
        strings
        if is_small(strings)
        else checkpoint_rows(_filter_one_edit_candidates(strings))
    )
    # A deletion variant matches deletions at the same position and originals; an original matches any deletion.
    left_variants = variants.filter("is_left").selectExpr(
        f"text AS {left_column}",
        "variant",
        "explode(if(cut = 0, array(-1), array(cut, 0))) AS slot",
    )
    right_variants = variants.filter("NOT is_left").selectExpr(
        f"text AS {right_column}",
        "variant",
        "explode(if(cut = 0, array(0), array(cut, -1))) AS slot",
    )
    pairs = left_variants.join(right_variants, ["variant", "slot"]).filter(
        f"{left_column} != {right_column}"
    )
    return pairs.select(left_column, right_column).distinct()


def build_one_edit_edges(strings: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connected components as all pairs at edit distance 1.

    ``strings`` must have one column of distinct values. Strings that differ at the same position are linked to
    the smallest of them rather than pairwise, so the edge count grows linearly.
    """
    variants = _shared_variants(strings.toDF("text"))
    deletion_match = F.min(F.expr("if(cut = 0, text, NULL)")).over(
        Window.partitionBy("variant")
    )
    min_substitution_match = F.min("text").over(Window.partitionBy("variant", "cut"))
    return (
        variants.withColumn("whole", deletion_match)
        .withColumn("smallest_alike", min_substitution_match)
        .selectExpr("text AS node", "coalesce(whole, smallest_alike) AS other")
        .filter("node != other")
    )


def find_pairs_within_distance(
    strings: DataFrame, dictionary: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (string, dictionary entry) pairs within ``max_distance`` edits, with their ``distance``.

    Each input must have a single column. Entries are split into ``max_distance + 1`` segments, at least one of
    which must remain unedited and near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    Only strings that contain such a segment are compared with the entry.
    """
    (string_column,), (entry_column,) = strings.columns, dictionary.columns
    segments_sql = f"explode(sequence(0, {max_distance})) AS segment"
    shifts_sql = f"explode(sequence(-{max_distance}, {max_distance}))"
    start_sql = f"int(segment * entry_length div {max_distance + 1})"
    width_sql = (
        f"int((segment + 1) * entry_length div {max_distance + 1}) - {start_sql}"
    )
    index = dictionary.selectExpr(
        entry_column, f"length({entry_column}) AS entry_length", segments_sql
    ).withColumn(
        "piece", F.expr(f"substring({entry_column}, {start_sql} + 1, {width_sql})")
    )
    probes = (
        strings.selectExpr(string_column, f"{shifts_sql} AS growth")
        .selectExpr(string_column, "growth", f"{shifts_sql} AS shift")
        .filter(f"abs(shift) + abs(growth - shift) <= {max_distance}")
        .selectExpr(
            string_column,
            "shift",
            f"length({string_column}) - growth AS entry_length",
            segments_sql,
        )
        .withColumn(
            "piece",
            F.expr(f"substring({string_column}, {start_sql} + shift + 1, {width_sql})"),
        )
    )
    return (
        probes.join(index, ["entry_length", "segment", "piece"])
        .select(
            string_column,
            entry_column,
            F.levenshtein(string_column, entry_column, max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
