"""Indicator bands, margins and pullback labels used by the screens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# RSI bands as (low, high, label), checked in this order; the first closed
# interval that holds the value wins, so a shared edge goes to the lower band.
# The "Overbrought" spelling is the established label text.
RSI_BANDS = (
    (0, 20, "Extremely Oversold"),
    (20, 30, "Oversold"),
    (30, 70, "Neutral"),
    (70, 80, "Overbrought"),
    (80, 100, "Extremely Overbrought"),
)
UNKNOWN = "Unknown"

# Pullback edges in percent below the 52-week high, with the label of the
# band above each edge; anything deeper than the last edge is the last label.
PULLBACK_EDGES = ((10, "Near High"), (20, "Pullback"), (40, "Correction"))
DEEPEST_PULLBACK = "Deep Pullback"


def rsi_level(rsi: Column | str, bands=RSI_BANDS) -> Column:
    """Band label of a (stored, rounded) RSI; NULL or out of range is Unknown."""
    value = _c(rsi)
    expr = None
    for low, high, label in bands:
        cond = value.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def margin_decimal(net_income: Column | str, revenue: Column | str) -> Column:
    """Net margin in percent as an exact decimal; NULL for zero or NULL input."""
    return F.try_multiply(F.try_divide(_c(net_income), _c(revenue)), F.lit(100))


def margin_double(net_income: Column | str, revenue: Column | str) -> Column:
    """Net margin in percent as a double."""
    return margin_decimal(net_income, revenue).cast("double")


def net_margin_label(net_income: Column | str, revenue: Column | str) -> Column:
    """Margin text such as '12.50%': rounded half away from zero to two places.

    A margin that rounds to zero reads '0.00%'; a NULL margin reads '%'.
    """
    rounded = F.round(margin_decimal(net_income, revenue), 2)
    return F.concat_ws("", rounded.cast("string"), F.lit("%"))


def profitability(net_income: Column | str, revenue: Column | str) -> Column:
    """'Not Profitable' for a negative unrounded margin, else 'Profitable'.

    Zero and NULL margins count as profitable.
    """
    m = margin_decimal(net_income, revenue)
    return F.when(m < 0, F.lit("Not Profitable")).otherwise(F.lit("Profitable"))


def dip(close: Column | str, high: Column | str) -> Column:
    """Pullback in price units; negative below the high."""
    return _c(close) - _c(high)


def dip_pct(close: Column | str, high: Column | str) -> Column:
    """Pullback in percent of the high; NULL if the high is NULL or zero."""
    return F.try_multiply(F.try_divide(dip(close, high), _c(high)), F.lit(100)).cast("double")


def pullback_category(pct: Column | str, edges=PULLBACK_EDGES,
                      deepest: str = DEEPEST_PULLBACK) -> Column:
    """Bucket a pullback percent: Near High, Pullback, Correction, Deep Pullback."""
    value = _c(pct)
    expr = F.when(value.isNull(), F.lit(UNKNOWN))
    for edge, label in edges:
        expr = expr.when(value > F.lit(-float(edge)), F.lit(label))
    return expr.otherwise(F.lit(deepest))
