"""Expressions for text normalisation, email and tag parsing, and tokenization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literals_sql(values: Iterable[str]) -> str:
    """Format the values as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def normalise_text_sql(column: str) -> str:
    """Return SQL that lowercases and trims a column. Tabs and inner spaces are preserved."""
    return f"lower(trim({column}))"


def folded(column: str) -> Column:
    """Lowercase and trim a column. Tabs and inner spaces are preserved."""
    return F.expr(normalise_text_sql(column))


def extract_email_domain(email_column: str) -> Column:
    """Return the text after the last '@', or null if there is no '@'."""
    return F.when(
        F.col(email_column).contains("@"), F.substring_index(email_column, "@", -1)
    )


def has_email_domain_sql(email_column: str, domains: Iterable[str]) -> str:
    """Return SQL that checks whether the email's domain exactly matches one of ``domains``; false for a null email."""
    suffix_condition = " OR ".join(
        f"endswith({email_column}, {literals_sql(['@' + domain])})"
        for domain in domains
    )
    return f"coalesce({suffix_condition}, false)"


def mailbox(email_column: str) -> Column:
    """Return the email's local part without any '+' suffix. People tend to reuse it across providers."""
    return F.substring_index(F.substring_index(email_column, "@", 1), "+", 1)


def normalise_person_name(column: str) -> Column:
    """Normalise a name to lowercase letters, first name first: both 'Lee,  Ann' and 'ANN LEE.' give 'ann lee'."""
    reordered = F.regexp_replace(F.lower(column), r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    cleaned = F.regexp_replace(reordered, r"[^\p{L}\p{M}\s.]+", "")
    return F.trim(F.regexp_replace(cleaned, r"[\s.]+", " "))


def is_non_empty(column: str) -> Column:
    """Return a filter predicate that excludes nulls and empty strings."""
    return F.col(column) != ""


def parse_tags(column: str = "tags") -> Column:
    """Split a comma-separated string into distinct, normalised, non-empty tags. Null yields an empty array."""
    # Run the regex only on tag lists that contain a space, which are rare.
    trimmed = f"if(contains({column}, ' '), regexp_replace(trim({column}), ' *+, *+', ','), coalesce({column}, ''))"
    return F.expr(f"array_distinct(array_remove(split(lower({trimmed}), ','), ''))")


def words(column: str) -> Column:
    """Tokenize the full text into lowercase runs of letters, in order. Null yields an empty array."""
    # Case-fold the German sharp s (U+00DF) to 'ss' so that words match their uppercase form, e.g. 'STRASSE'.
    casefolded = F.expr(f"replace(lower(coalesce({column}, '')), 'ß', 'ss')")
    return F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}]+"), 0)


def extract_bigrams(column: str | Column) -> Column:
    """Extract word bigrams in order. Words must be separated by single spaces."""
    return F.regexp_extract_all(column, F.lit(r"(?<![^ ])(?=([^ ]++ [^ ]++))"))


def digest(column: str) -> Column:
    """Return a binary MD5 hash as a compact key. Repeating the full text on per-word rows takes quadratic space."""
    return F.unhex(F.md5(column))
