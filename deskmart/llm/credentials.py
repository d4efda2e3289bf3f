"""Detect and mask credentials, including multi-part credentials identified by proximity.

Strong patterns are sufficient on their own. Weak patterns, such as user names, short passwords, random-looking
tokens and server addresses, also occur in harmless text. A weak match is reported only if there is a complementary
match nearby in the same scope: an identifier or endpoint needs a secret, and a secret needs either of those.
Scopes are delimited by blank lines, ``[section]`` headers and ``---``.

Only built-in Spark functions are used. Only match offsets are shuffled until the findings are joined back to
their documents.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmart.llm.batches import unique_column_name
from deskmart.storage.scratch import staged


class Detector(NamedTuple):
    """A Java regex with one capture group, which holds the detected value and must end the match.

    Values shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    is_secret: bool = False
    is_weak: bool = False
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
SECRET_NAMES = "password|passwd|secret|token|api_?key"
WEAK_SECRET_NAMES = (
    "pass|pwd|pw|pin|passphrase|auth|(?:access|account|private|secret)_?key"
)
ACCOUNT_NAMES = "user(?:_?name|[_ ]?id)?|uid|login|account(?:_?name|_?s?id)?|(?:client|app|key|tenant)_?id"
HOST_NAMES = "host(?:name)?|server|endpoint"
SERVICE_SCHEMES = r"postgres(?:ql)?|mysql|mariadb|sqlserver|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?|s3"
HOST_PATTERN = r"[\w.-]*\w(?::\d+)?"
KEY_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
MIXED_CHARS_LOOKAHEAD = "".join(
    rf"(?={KEY_CHAR_PATTERN}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)

DETECTORS = (
    Detector(
        "assign",
        rf"(?i:{SECRET_NAMES}){ASSIGNMENT_PATTERN}{VALUE_PATTERN}",
        is_secret=True,
        min_length=6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})", is_secret=True),
    Detector(
        "password",
        rf"""(?<![A-Za-z])(?i:{SECRET_NAMES}|{WEAK_SECRET_NAMES}){ASSIGNMENT_PATTERN}([^\s"',;&<>\[\]{{}}()]{{3,}})""",
        is_secret=True,
        is_weak=True,
    ),
    Detector(
        "password", r"://[^\s:/@]*+:([^\s/@\[\]]++)(?=@)", is_secret=True, is_weak=True
    ),
    Detector(
        "opaque",
        rf"(?<![A-Za-z0-9+/_.-])(?={KEY_CHAR_PATTERN}{{24}}){MIXED_CHARS_LOOKAHEAD}({KEY_CHAR_PATTERN}+={{0,2}})",
        is_secret=True,
        is_weak=True,
    ),
    Detector(
        "account",
        rf"(?<![A-Za-z])(?i:{ACCOUNT_NAMES}){ASSIGNMENT_PATTERN}([\w.@+-]*\w)",
        is_weak=True,
    ),
    Detector("account", r"://([^\s:/@\[\]]++)(?=:[^\s/@]++@)", is_weak=True),
    Detector(
        "endpoint",
        rf"(?<![A-Za-z])(?i:{HOST_NAMES}){ASSIGNMENT_PATTERN}(?:https?://)?({HOST_PATTERN})",
        is_weak=True,
    ),
    Detector(
        "endpoint",
        rf"(?<![A-Za-z])(?i:{SERVICE_SCHEMES})://(?:[^\s/@]*+@)?+({HOST_PATTERN})",
        is_weak=True,
    ),
)
# Cheap prefilter: every detector match also contains this pattern.
PREFILTER_PATTERN = rf"[:=]|{KEY_CHAR_PATTERN}{{20}}"
SCOPE_BREAK = Detector(
    "scope", r"(\n)(?=[ \t\r]*+\n|\[[\w .-]++\][ \t\r]*+\n|---)", is_weak=True
)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(
    docs: DataFrame,
    max_distance: int = 200,
    output_col: str = "secrets",
    include_names: bool = False,
) -> DataFrame:
    """Scan each full ``text`` and add an array of detected spans with ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by ``DETECTORS``
    order. Each detector returns its leftmost non-overlapping matches, but spans of different kinds may overlap.
    Complementary matches must be at most ``max_distance`` code points apart. With ``include_names``, an 'assign'
    span covers the full match, starting at the name being assigned to; this does not affect what is detected.

    Null and empty texts get an empty array. Rows with null or duplicate ids are scanned normally. Other columns
    are preserved, but an existing ``output_col`` is overwritten. Empty input produces empty output.
    """
    if max_distance < 1:
        raise ValueError("The reach must be positive.")
    doc_key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    matches = staged(
        _assign_scopes(_extract_matches(docs.select(doc_key.alias("doc"), "text")))
    )
    kinds = F.lit([detector.kind for detector in DETECTORS])
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "detector", "end"))),
        lambda span: F.struct(kinds[span["detector"]], span["start"], span["end"]),
    )
    findings_col = unique_column_name(docs, f"{output_col}_found")
    strong_matches = matches.filter("NOT is_weak").withColumn(
        "start", F.col("match_start" if include_names else "start")
    )
    findings = strong_matches.unionByName(_confirm_weak_matches(matches, max_distance))
    doc_spans = staged(
        findings.groupBy("doc")
        .agg(sorted_spans.cast(SPANS_TYPE).alias("spans"))
        .select(F.struct("*").alias(findings_col))
    )
    return (
        docs.join(doc_spans, doc_key == F.col(findings_col)["doc"], "left")
        .withColumn(
            output_col,
            F.coalesce(F.col(findings_col)["spans"], F.array().cast(SPANS_TYPE)),
        )
        .drop(findings_col)
    )


def mask_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace the spans ``find_secrets`` detects in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Texts with no findings, including null and empty ones, are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")
    masked = F.when(
        F.size(spans_col) > 0, _mask_spans(F.col("text"), F.col(spans_col), mask)
    ).otherwise(F.col("text"))
    return (
        find_secrets(docs, max_distance, spans_col)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match or scope break for texts that match a strong or secret detector.

    Spark returns matches and the gaps between them but no offsets, so offsets are derived from a running sum
    of their lengths.
    """
    detectors = [*DETECTORS, SCOPE_BREAK]
    reportable_pattern = "|".join(
        detector.pattern
        for detector in DETECTORS
        if detector.is_secret or not detector.is_weak
    )

    def get_match_lengths(detector: Detector) -> Column:
        segments = {
            "gap": F.split("text", detector.pattern),
            "whole": F.regexp_extract_all("text", F.lit(detector.pattern), 0),
            "value": F.regexp_extract_all("text", F.lit(detector.pattern), 1),
        }
        return F.arrays_zip(
            *(
                F.transform(strings, F.length).alias(name)
                for name, strings in segments.items()
            )
        )

    def get_detector_field(field: str) -> Column:
        return F.lit([getattr(detector, field) for detector in detectors])[
            F.col("detector")
        ].alias(field)

    running_window = Window.partitionBy("doc", "detector").orderBy("number")
    return (
        texts.filter(
            F.col("text").rlike(PREFILTER_PATTERN)
            & F.col("text").rlike(reportable_pattern)
        )
        .select("doc", F.array(*map(get_match_lengths, detectors)).alias("matches"))
        .dropDuplicates(["doc"])
        .select("doc", F.posexplode("matches").alias("detector", "matches"))
        .select("doc", "detector", F.posexplode("matches").alias("number", "match"))
        .filter("match.whole IS NOT NULL")
        .withColumn(
            "end", F.sum(F.expr("match.gap + match.whole")).over(running_window)
        )
        .filter(F.col("match.value") >= get_detector_field("min_length"))
        .select(
            "doc",
            "detector",
            F.expr("end - match.whole").alias("match_start"),
            F.expr("end - match.value").alias("start"),
            "end",
            get_detector_field("is_secret"),
            get_detector_field("is_weak"),
        )
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """Assign scope ids, then drop scope breaks and weak matches contained in a strong match."""
    is_break = F.col("detector") == len(DETECTORS)
    running_window = (
        Window.partitionBy("doc")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_strong_end = F.max(F.expr("if(is_weak, 0, end)")).over(running_window)
    return (
        matches.withColumns(
            {
                "scope": F.count_if(is_break).over(running_window),
                "strong_until": max_strong_end,
            }
        )
        .filter(~is_break & F.expr("NOT is_weak OR end > strong_until"))
        .drop("strong_until")
    )


def _confirm_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches that have a complementary match within ``max_distance``, using a binned range join.

    Bins are ``max_distance`` wide. A match's search range is wider than that, so it overlaps a match in a bin if
    and only if it overlaps the interval from that bin's minimum start to its maximum end. Each bin can therefore
    be aggregated to one row, regardless of how many matches it contains.
    """

    def explode_bins(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) div {max_distance}, (end + {margin}) div {max_distance})) AS bin"
        )

    complement_bounds = (
        matches.select("*", explode_bins(0))
        .groupBy("doc", "scope", "bin", F.expr("NOT is_secret").alias("is_secret"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    return (
        matches.filter("is_weak")
        .select("*", explode_bins(max_distance))
        .join(complement_bounds, ["doc", "scope", "bin", "is_secret"])
        .filter(
            f"first_start <= end + {max_distance} AND last_end >= start - {max_distance}"
        )
        .select(*matches.columns)
        .distinct()
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Concatenate the text segments outside ``spans``, using ``mask`` as the separator.

    With starts and ends sorted independently, the n-th segment runs from the n-th end to the next start, provided
    that start is later. Segments are read from a code point array because ``substring`` would rescan the text for
    each one.
    """
    chars_and_bounds = F.struct(
        F.split(text, "").alias("characters"),
        F.array_prepend(F.sort_array(spans["end"]), 0)
        .cast("array<int>")
        .alias("froms"),
        F.array_append(F.sort_array(spans["start"]), F.length(text))
        .cast("array<int>")
        .alias("tos"),
    )

    def join_segments(arrays: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            end = arrays["tos"][index]
            characters = F.transform(
                F.sequence(start, end - 1), lambda offset: arrays["characters"][offset]
            )
            is_first_or_last = (index == 0) | (index == F.size(spans))
            return F.when(start < end, F.array_join(characters, "")).when(
                is_first_or_last, ""
            )

        return F.array_join(F.transform(arrays["froms"], extract_segment), mask)

    # Bind the arrays to a lambda argument so they are evaluated only once per text.
    return F.transform(F.array(chars_and_bounds), join_segments)[0]
