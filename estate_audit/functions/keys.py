"""Matching keys for device, database and option names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode White_Space: ASCII controls tab to carriage return, NEL and every separator
# (spaces such as the no-break space, line and paragraph separators). The same pattern
# is valid in Java regular expressions and in RE2.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_outer_whitespace(col: Column | str) -> Column:
    """Removes leading and trailing Unicode white space; inner white space stays."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, OUTER_WHITESPACE, "")


def normalize_key(col: Column | str) -> Column:
    """Lower-cased name without outer white space; null stays null."""
    return F.lower(strip_outer_whitespace(col))


def has_text(col: Column | str) -> Column:
    """True where ``normalize_key(col)`` would be neither null nor ''.

    Tests the raw name with one anchored match, so a filter on key presence does
    not evaluate the key's own regular expression a second time.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.rlike(f"^{WHITESPACE_CLASS}*$")


def present(col: Column | str) -> Column:
    """True where a key is neither null nor ''."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")
