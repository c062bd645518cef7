"""Text expressions shared by the word, filter and report operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate words: space, tab, LF,
# VT, FF and CR. Other blanks (such as the no-break space) are word content.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"
_TOKEN = f"[^{WHITESPACE_CLASS}]+"
_LEADING_BLANK_THEN_WORD = f"^[{WHITESPACE_CLASS}]+[^{WHITESPACE_CLASS}]"

# A word for subscription matching: a maximal run of Unicode letters,
# decimal digits and underscore.
_MATCH_WORD = r"[\p{L}\p{Nd}_]+"


def tokens(text: Column | str) -> Column:
    """Whitespace tokens of a text, with the classic ``split("\\s+")`` edges.

    Leading whitespace gives one empty first token, trailing whitespace gives
    none, the empty text gives a single empty token and a text made only of
    whitespace gives none. A null text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    leading = F.when(t.rlike(_LEADING_BLANK_THEN_WORD), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>")
    )
    return F.when(t == "", F.array(F.lit(""))).otherwise(
        F.concat(leading, F.regexp_extract_all(t, F.lit(_TOKEN), 0))
    )


def utf16_length(word: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond the BMP counts 2."""
    w = F.col(word) if isinstance(word, str) else word
    return F.octet_length(F.encode(w, "UTF-16BE")) / 2


def long_word(word: Column | str, min_length: int = 5) -> Column:
    """True when a word is at least ``min_length`` UTF-16 code units long."""
    w = F.col(word) if isinstance(word, str) else word
    # Compare byte counts so the test stays in integer arithmetic.
    return F.octet_length(F.encode(w, "UTF-16BE")) >= 2 * min_length


def all_match_words(text: Column | str) -> Column:
    """Lower-cased words of a text for term matching, in order."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(t, F.lit(_MATCH_WORD), 0), lambda w: F.lower(w))


def match_words(text: Column | str) -> Column:
    """Lower-cased words of a text for term matching (distinct, unordered)."""
    return F.array_distinct(all_match_words(text))


def format_nullable(c: Column) -> Column:
    """String form of a value, with null printed as the four letters ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def format_double(c: Column) -> Column:
    """Shortest decimal that reads back to the same double, or ``NaN`` for null.

    Spark's double-to-string cast already gives that form (``3.5``, ``12.0``,
    ``3.3333333333333335``); the exponent form is used only for very large or
    very small magnitudes, which a mean of word counts never reaches.
    """
    return F.coalesce(c.cast("double").cast("string"), F.lit("NaN"))
