"""Tokenizers for word counts, as Spark built-in expressions.

Two word definitions are in use and must not be mixed:

* frequency words: the line is cut at every space (U+0020) only; a piece is kept when it holds a character that is
  not white space, and it is not trimmed, so tabs and punctuation stay inside it; words are then lower-cased.
* count words: the line is cut at runs of space, tab, line feed, carriage return and form feed; empty pieces are
  dropped and case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space: Unicode white space plus the four C0 separators U+001C..U+001F.
NON_WHITE_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]"
SPACE_SPLIT = " "
DOCUMENT_SPACE_SPLIT = r"[ \r\n]"
WHITESPACE_RUN_SPLIT = r"[ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_visible_char(c: str | Column) -> Column:
    return _col(c).rlike(NON_WHITE_PATTERN)


def is_blank_text(c: str | Column) -> Column:
    """Empty or white space only."""
    return ~has_visible_char(c)


def tokenize_spaces(c: str | Column, split_pattern: str = SPACE_SPLIT) -> Column:
    """array<string>: the kept pieces of a line, not yet lower-cased."""
    return F.filter(F.split(_col(c), split_pattern), lambda w: w.rlike(NON_WHITE_PATTERN))


def tokenize_whitespace(c: str | Column) -> Column:
    """array<string>: the whitespace-separated pieces of a line, case kept, empty ones dropped."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN_SPLIT), lambda w: w != "")


def lowercase(c: str | Column) -> Column:
    """Unicode lower case, accents kept."""
    return F.lower(_col(c))
