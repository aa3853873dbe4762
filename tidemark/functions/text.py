"""Text analysis and message formatting, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and numeric characters; anything
# else (punctuation, emoji, '#', apostrophes, underscores, combining marks)
# separates words. Java regular-expression syntax.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def analyze(text) -> Column:
    """Split a text column into lower-case words (no stemming, no stop words).

    Words are found on the original text and lower-cased afterwards, so case
    mapping can never merge or split a word. A null text gives a null array.
    """
    words = F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), F.lit(0))
    return F.transform(words, lambda w: F.lower(w))


def analyze_literal(query: str | None) -> list[str]:
    """Distinct words of a query string, in first-seen order (driver-side, tiny input)."""
    import regex

    if not query:
        return []
    seen: dict[str, None] = {}
    for w in regex.findall(r"[\p{L}\p{N}]+", query):
        seen.setdefault(w.lower(), None)
    return list(seen)


def format_message(user, event) -> Column:
    """'User <user> sent <event>', with a null printed as 'null' like string concatenation."""
    return F.concat(F.lit("User "), F.coalesce(_col(user).cast("string"), F.lit("null")),
                    F.lit(" sent "), F.coalesce(_col(event).cast("string"), F.lit("null")))
