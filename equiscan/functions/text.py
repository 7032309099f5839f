"""Text rules for tickers and symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory files end with a trailer row whose symbol starts with this text.
TRAILER_PREFIX = "File Creation Time"

# Characters that mark class shares, units, rights and preferreds.
SPECIAL_SYMBOL_CHARS = "[.$-]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove surrounding white space, including tabs and line breaks."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def normalize_ticker(col: Column | str) -> Column:
    """Ticker as matched against the master: trimmed and upper-cased."""
    return F.upper(trim_ws(col))


def normalize_symbol(col: Column | str) -> Column:
    """Dashed form of a class-share symbol: every '.' becomes '-'."""
    return F.translate(_c(col), ".", "-")


def has_special_symbol_chars(col: Column | str) -> Column:
    return _c(col).rlike(SPECIAL_SYMBOL_CHARS)


def counted_symbol(col: Column | str) -> Column:
    """True for a directory symbol the universe accepts.

    The trimmed symbol must be non-empty, must not be a trailer row and must
    not contain '.', '-' or '$'.  Case is kept.
    """
    s = trim_ws(col)
    return ((F.length(s) > 0)
            & ~s.startswith(TRAILER_PREFIX)
            & ~has_special_symbol_chars(s))
