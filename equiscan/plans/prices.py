"""Daily price ingestion: landed bars to the stored ``stock_data`` table.

Plan: scan (date filter and column pruning pushed into Parquet) -> ticker
normalisation and NaN cleaning -> broadcast join to the master's keys ->
dedupe per (stock_id, price_date) -> exchange on stock_id, over as many tasks
as the landed rows need -> sorted windows for delta, RSI and the 52-week high
-> rounding to storage types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.operators.dedupe import BAR_VALUES, spread_latest_bar
from equiscan.operators.indicators import (
    HIGH_WINDOW, RSI_PERIOD, gain, with_price_delta, with_rolling_high, with_rsi,
    with_ewm_mean)
from equiscan.operators.quality import PRICE_LIMIT, too_large
from equiscan.operators.spreading import tasks_for
from equiscan.schemas import STOCK_DATA
from equiscan.sources.landed import (
    PRICE_START, clean_prices, master_keys, read_landed, read_master)
from equiscan.store import DUP_FLAG, TableStore
from equiscan.session import job_dir


def price_series(raw_bars: DataFrame, master: DataFrame,
                 start: dt.date = PRICE_START) -> DataFrame:
    """The bars the indicators run on: one per (stock_id, price_date).

    Landed rows from ``start`` whose normalised ticker is a master ticker,
    resolved to the latest delivery.  Bars with all prices missing are kept:
    they occupy a position in the series.  Rows with a price too large to store
    count as not landed.
    """
    bars = clean_prices(raw_bars.where(F.col("price_date") >= F.lit(start))
                        .where(~too_large(PRICE_LIMIT, *BAR_VALUES))
                        .select("ticker", "price_date", "batch_id", "fetched_at", *BAR_VALUES))
    # One short row a stock: sent to every task, so that bars are not sorted by ticker.
    bars = bars.join(F.broadcast(master_keys(master)), "ticker", "inner")
    return spread_latest_bar(bars, ["stock_id", "price_date"], tasks_for(raw_bars))


def load_series(spark: SparkSession, tables_dir: str,
                master: DataFrame | None = None) -> DataFrame:
    master = read_master(spark, tables_dir) if master is None else master
    return price_series(read_landed(spark, tables_dir, "price_bars"), master)


def with_indicators(series: DataFrame, period: int = RSI_PERIOD,
                    high_window: int = HIGH_WINDOW) -> DataFrame:
    """Unrounded ``rsi`` and ``week_52_high`` on each bar of each series."""
    df = with_rsi(series, "price_close", period)
    return with_rolling_high(df, "price_high", high_window)


# Row order inside stored ``stock_data`` files: date first, so that one-day
# reads (screens, snapshots) skip the row groups of other dates.
FILE_ORDER = ["price_date", "stock_id"]


def to_stock_data(indicators: DataFrame, flag_duplicates: bool = False) -> DataFrame:
    """Round to the stored types (half away from zero): prices 4 places, RSI 2.

    With ``flag_duplicates`` a ``_dup_key`` column marks a bar whose key
    repeats the previous bar's; it is computed in the indicators' own window,
    so the store can check the key while writing without another shuffle.
    """
    cols = [
        F.col("stock_id").cast("bigint").alias("stock_id"),
        F.col("price_date"),
        *[F.round(c, 4).cast("decimal(18,4)").alias(c)
          for c in ("price_close", "price_high", "price_low")],
        F.round("rsi", 2).cast("decimal(6,2)").alias("rsi"),
        F.round("week_52_high", 4).cast("decimal(18,4)").alias("week_52_high"),
    ]
    if flag_duplicates:
        w = Window.partitionBy("stock_id").orderBy("price_date")
        cols.append(F.coalesce(F.lag("price_date").over(w) == F.col("price_date"),
                               F.lit(False)).alias(DUP_FLAG))
    return indicators.select(*cols)


def compute_stock_data(spark: SparkSession, tables_dir: str,
                       master: DataFrame | None = None,
                       raw_bars: DataFrame | None = None,
                       flag_duplicates: bool = False) -> DataFrame:
    """``stock_data`` rows computed from the landed bars (not written).

    ``flag_duplicates`` adds the key flag the store checks while writing.
    """
    master = read_master(spark, tables_dir) if master is None else master
    raw = read_landed(spark, tables_dir, "price_bars") if raw_bars is None else raw_bars
    return to_stock_data(with_indicators(price_series(raw, master)), flag_duplicates)


# ---------------------------------------------------------------- jobs


def price_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the price load and return the published ``stock_data``.

    ``stock_data`` is published together with ``price_series`` (the winning
    delivery per bar), which later incremental merges build on.
    """
    from equiscan.plans.incremental import publish_price_tables

    store = TableStore(spark, store_root or job_dir(spark, "price_load"))
    publish_price_tables(store, load_series(spark, tables_dir))
    return store.read("stock_data")


def price_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close change of each stock's series, the input of RSI."""
    return (with_price_delta(load_series(spark, tables_dir))
            .select(F.col("stock_id").cast("bigint"), "price_date", "delta"))


def gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of close split into its gain and its loss (both not negative).

    A missing change (first bar, or a missing close on either side) gives a
    missing gain and loss, not zero, so RSI skips that bar.
    """
    bars = with_price_delta(load_series(spark, tables_dir))
    d = F.col("delta")
    return bars.select(F.col("stock_id").cast("bigint"), "price_date", "delta",
                       gain(d).alias("gain"), gain(-d).alias("loss"))


def ewm_mean(spark: SparkSession, tables_dir: str, period: int = RSI_PERIOD) -> DataFrame:
    """Exponentially weighted mean of each stock's close (normalised weights)."""
    return (with_ewm_mean(load_series(spark, tables_dir), "price_close", period)
            .select(F.col("stock_id").cast("bigint"), "price_date", "ewm_close"))


def rsi_series(spark: SparkSession, tables_dir: str, period: int = RSI_PERIOD) -> DataFrame:
    """Unrounded RSI per stock and day."""
    return (with_rsi(load_series(spark, tables_dir), "price_close", period)
            .select(F.col("stock_id").cast("bigint"), "price_date", "rsi"))


def week_52_high(spark: SparkSession, tables_dir: str, window: int = HIGH_WINDOW) -> DataFrame:
    """Unrounded highest high over the current and previous 251 bars."""
    return (with_rolling_high(load_series(spark, tables_dir), "price_high", window)
            .select(F.col("stock_id").cast("bigint"), "price_date", "week_52_high"))


def rsi_state_rollforward(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """What each stock's RSI needs to go on from its last bar, as the price load stores it.

    Later loads extend it by their new bars (``equiscan.plans.incremental``).  A store that
    has no prices yet is filled first.
    """
    store = TableStore(spark, store_root or job_dir(spark, "rsi_state"))
    if not store.has("price_state"):
        price_load(spark, tables_dir, store.root)
    return store.read("price_state").select(
        "stock_id", "last_date", "last_close", "gain_sum", "abs_sum", "deltas", "rsi")


def dedupe_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed bar per normalised ticker and day; the latest fetch wins."""
    from equiscan.operators.dedupe import dedupe_price_bars as dedupe

    return dedupe(read_landed(spark, tables_dir, "price_bars"))


def read_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars of the known universe from the start date, NaN as NULL."""
    from equiscan.sources.landed import read_price_bars as read

    return read(spark, tables_dir)
