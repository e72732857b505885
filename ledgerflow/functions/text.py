"""Text expressions: masking and rendering values for flat sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: ASCII letter, ASCII digit or underscore (Java's default \w).
WORD_RUN = r"[A-Za-z0-9_]+"


def regex_replace(col: Column, pattern: str, replacement: str) -> Column:
    """Every match of ``pattern`` replaced by ``replacement`` (Java regular expressions)."""
    return F.regexp_replace(col, pattern, replacement)


def mask_words(col: Column, mask: str = ".") -> Column:
    """Every maximal run of word characters replaced by ``mask``; other characters (blanks,
    punctuation, non-ASCII letters) stay."""
    return regex_replace(col, WORD_RUN, mask)


def array_to_text(col: Column) -> Column:
    """An array as ``[a,b,c]``: elements sorted ascending, joined by commas without spaces, so
    collected sets can be written to CSV, text files and database tables."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(col).cast("array<string>"), ","),
                    F.lit("]"))
