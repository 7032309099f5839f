"""Per-stock series indicators: price delta, EWM mean, RSI and 52-week high.

Every indicator is a window over one stock's bars in date order
(``partitionBy(stock_id).orderBy(price_date)``), so the whole set costs one
hash exchange on ``stock_id`` plus sorts inside each partition.  A series is
one stock's deduplicated daily bars, so its length is bounded by the number
of trading days, however many stocks or landed copies there are.

Exponentially weighted sums
---------------------------
RSI and the EWM mean need ``S_i = sum_{k<=i} r^(i-k) * v_k``.  Written as
``r^i * sum_k r^(-k) v_k`` this overflows a double after a few thousand bars,
so positions are cut into blocks of ``B`` bars with ``r^(-B)`` around
``e^300``.  Within block ``b`` (offset ``j``) the scaled running sum restarts,
and the two previous block totals carry the older history::

    S_i = r^j * (R_i + r^B * T_(b-1) + r^(2B) * T_(b-2))

where ``R_i`` is the running sum of ``v_k * r^(-offset_k)`` inside the block and
``T`` a whole block's sum of the same terms.  Older blocks weigh below
``r^(2B)``, about 1e-260 of the current bar, and vanish in double precision.

Both indicators are ratios of two such sums, and a bar that adds nothing to
either sum leaves the ratio as it was.  So the ratio is taken where a bar adds
something and carried over the bars after it, however many there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = "stock_id"
SERIES_ORDER = "price_date"
RSI_PERIOD = 14
HIGH_WINDOW = 252

_UNBOUNDED = Window.unboundedPreceding
_CURRENT = Window.currentRow


def series_window(key: str = SERIES_KEY, order: str = SERIES_ORDER):
    return Window.partitionBy(key).orderBy(order)


def decay_block(r: float) -> int:
    """Block length that keeps ``r^(-B)`` near ``e^300``."""
    if not 0.0 < r < 1.0:
        raise ValueError("decay factor must lie strictly between 0 and 1")
    return max(1, int(300.0 / -math.log(r)))


def with_positions(df: DataFrame, key: str = SERIES_KEY, order: str = SERIES_ORDER,
                   out: str = "_pos") -> DataFrame:
    """0-based position of each bar within its series; missing bars count too."""
    return df.withColumn(out, F.row_number().over(series_window(key, order)) - 1)


def with_decayed_sums(df: DataFrame, values: dict[str, Column], r: float,
                      key: str = SERIES_KEY, order: str = SERIES_ORDER,
                      pos: str = "_pos", block: int | None = None) -> DataFrame:
    """Add ``sum_{k<=i} r^(i-k) * v_k`` for each named value (NULL terms skipped).

    ``df`` must carry the series position column ``pos``.
    """
    size = block or decay_block(r)
    log_r = math.log(r)
    if 2 * size * log_r > math.log(1e-200):
        # Only the two previous blocks are carried; older ones must be negligible.
        raise ValueError(f"block of {size} bars is too short for decay factor {r}")
    blk, off = "_dblk", "_doff"
    df = df.withColumns({blk: F.floor(F.col(pos) / F.lit(size)),
                         off: F.col(pos) % F.lit(size)})
    up = F.exp(F.lit(-log_r) * F.col(off))
    scaled = {f"_ds_{name}": F.coalesce(v.cast("double"), F.lit(0.0)) * up
              for name, v in values.items()}
    df = df.withColumns(scaled)
    inside = Window.partitionBy(key, blk).orderBy(order).rowsBetween(_UNBOUNDED, _CURRENT)
    by_block = Window.partitionBy(key).orderBy(blk)
    prev1, prev2 = by_block.rangeBetween(-1, -1), by_block.rangeBetween(-2, -2)
    carry1, carry2 = math.exp(log_r * size), math.exp(2 * log_r * size)
    down = F.exp(F.lit(log_r) * F.col(off))
    sums = {}
    for name in values:
        s = F.col(f"_ds_{name}")
        sums[name] = down * (F.sum(s).over(inside)
                             + F.lit(carry1) * F.coalesce(F.sum(s).over(prev1), F.lit(0.0))
                             + F.lit(carry2) * F.coalesce(F.sum(s).over(prev2), F.lit(0.0)))
    return df.withColumns(sums).drop(blk, off, *scaled)


def with_price_delta(df: DataFrame, close: str = "price_close", out: str = "delta",
                     key: str = SERIES_KEY, order: str = SERIES_ORDER) -> DataFrame:
    """Close minus the previous bar's close; NULL on the first bar or a missing close."""
    return df.withColumn(out, F.col(close) - F.lag(close).over(series_window(key, order)))


def with_ewm_mean(df: DataFrame, value: str = "price_close", period: int = RSI_PERIOD,
                  out: str = "ewm_close", key: str = SERIES_KEY,
                  order: str = SERIES_ORDER) -> DataFrame:
    """Exponentially weighted mean with normalised weights, ``r = 1 - 1/period``.

    NULL until ``period`` non-NULL values have been seen; a NULL value keeps
    the history and the mean of earlier values with decayed weights.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    r = 1.0 - 1.0 / period
    x = F.col(value)
    df = with_positions(df, key, order, "_pos")
    df = df.withColumn("_seen", F.count(x).over(
        series_window(key, order).rowsBetween(_UNBOUNDED, _CURRENT)))
    df = with_decayed_sums(df, {"_num": x, "_den": F.when(x.isNotNull(), F.lit(1.0))},
                           r, key, order)
    mean = F.when(F.col("_seen") >= period,
                  carried(F.when(x.isNotNull(), F.col("_num") / F.col("_den")), key, order))
    return df.withColumn(out, mean).drop("_pos", "_seen", "_num", "_den")


def carried(value: Column, key: str = SERIES_KEY, order: str = SERIES_ORDER) -> Column:
    """The latest non-NULL ``value`` up to each bar."""
    return F.last(value, ignorenulls=True).over(
        series_window(key, order).rowsBetween(_UNBOUNDED, _CURRENT))


def gain(delta: Column) -> Column:
    """Positive part of a change; a missing change stays missing."""
    return F.when(delta.isNotNull(), F.greatest(delta, F.lit(0.0)))


def with_rsi_components(df: DataFrame, close: str = "price_close",
                        period: int = RSI_PERIOD, key: str = SERIES_KEY,
                        order: str = SERIES_ORDER) -> DataFrame:
    """Add ``delta``, ``gain_sum`` (G), ``abs_sum`` (A) and ``deltas`` per bar.

    ``G_i = sum r^(i-k) max(d_k, 0)`` and ``A_i = sum r^(i-k) |d_k|`` over the
    non-NULL deltas up to bar ``i``, with ``r = 1 - 1/period``.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    r = 1.0 - 1.0 / period
    df = with_price_delta(df, close, "delta", key, order)
    df = with_positions(df, key, order, "_pos")
    d = F.col("delta")
    df = df.withColumn("deltas", F.count(d).over(
        series_window(key, order).rowsBetween(_UNBOUNDED, _CURRENT)))
    df = with_decayed_sums(df, {"gain_sum": gain(d), "abs_sum": F.abs(d)}, r, key, order)
    return df.drop("_pos")


def with_rsi(df: DataFrame, close: str = "price_close", period: int = RSI_PERIOD,
             out: str = "rsi", key: str = SERIES_KEY, order: str = SERIES_ORDER,
             keep_components: bool = False) -> DataFrame:
    """Relative strength index of ``close`` with exponentially weighted averages.

    There is no simple-average seed: the first value can fall on bar
    ``period + 1``.  Only gains give 100, only losses 0, a flat series NULL.
    A missing close voids two deltas and the value carries forward while the
    old weights keep decaying.
    """
    df = with_rsi_components(df, close, period, key, order)
    moved = F.when(F.col("delta") != 0, F.lit(100.0) * F.col("gain_sum") / F.col("abs_sum"))
    value = F.when(F.col("deltas") >= period, carried(moved, key, order))
    # Clamp rounding noise into [0, 100]; NULL stays NULL.
    df = df.withColumn(out, F.when(value.isNotNull(),
                                   F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))))
    if not keep_components:
        df = df.drop("delta", "gain_sum", "abs_sum", "deltas")
    return df


def with_rolling_high(df: DataFrame, high: str = "price_high", window: int = HIGH_WINDOW,
                      out: str = "week_52_high", key: str = SERIES_KEY,
                      order: str = SERIES_ORDER, method: str = "blocked") -> DataFrame:
    """Largest non-NULL ``high`` over this bar and the ``window - 1`` bars before it.

    ``method="sliding"`` uses a row frame, which re-scans up to ``window``
    rows per bar.  ``method="blocked"`` (default) cuts positions into blocks of
    ``window`` bars and combines a running maximum from the block start with a
    running maximum to the block end taken ``window - 1`` bars back, so each
    bar costs a constant amount of work.
    """
    w = series_window(key, order)
    if method == "sliding":
        return df.withColumn(out, F.max(high).over(w.rowsBetween(-(window - 1), 0)))
    if method != "blocked":
        raise ValueError(f"unknown method {method!r}")
    df = with_positions(df, key, order, "_hpos")
    df = df.withColumn("_hblk", F.floor(F.col("_hpos") / F.lit(window)))
    in_block = Window.partitionBy(key, "_hblk")
    df = df.withColumns({
        "_hpre": F.max(high).over(in_block.orderBy(order).rowsBetween(_UNBOUNDED, _CURRENT)),
        "_hsuf": F.max(high).over(in_block.orderBy(F.col(order).desc())
                                  .rowsBetween(_UNBOUNDED, _CURRENT)),
    })
    df = df.withColumn(out, F.greatest(F.col("_hpre"),
                                       F.lag("_hsuf", window - 1).over(w)))
    return df.drop("_hpos", "_hblk", "_hpre", "_hsuf")
