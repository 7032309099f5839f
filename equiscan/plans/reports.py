"""Per-bar and per-period reports over the loaded tables, for the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.functions import (
    dip, dip_pct, in_billions, margin_double, net_margin_label, profitability,
    pullback_category, rsi_level)
from equiscan.operators.quality import AS_OF, PERIOD_END, incomplete_income_periods
from equiscan.operators.quality import missing_high_stocks as missing_high
from equiscan.operators.universe import fill_missing_sector
from equiscan.plans.income import compute_income_data
from equiscan.plans.prices import compute_stock_data
from equiscan.sources.landed import read_master
from equiscan.store import TableStore

MAX_RSI = 30
QUANTILES = (0.1, 0.5, 0.9)
# Relative rank accuracy of the approximate percentiles (error about 1/10000 of n).
QUANTILE_ACCURACY = 10000


def price_snapshot(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stored bars on exactly ``as_of``; indicators come from the full history."""
    return (compute_stock_data(spark, tables_dir)
            .where(F.col("price_date") == F.lit(as_of))
            .select("stock_id", "price_date", "price_close", "rsi", "week_52_high"))


def stored_snapshot(store: TableStore, as_of: dt.date = AS_OF) -> DataFrame:
    """The same rows from the stored table; only the folder of the date's month is read."""
    return (store.read("stock_data", [as_of.strftime("%Y-%m")]).where(F.col("price_date") == F.lit(as_of))
            .select("stock_id", "price_date", "price_close", "rsi", "week_52_high"))


def exclude_penny_stocks(spark: SparkSession, tables_dir: str, min_price: float = 5,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Snapshot rows whose stored close is strictly above ``min_price``."""
    return (price_snapshot(spark, tables_dir, as_of)
            .where(F.col("price_close") > F.lit(min_price))
            .select("stock_id", "price_close"))


def fiscal_period_filter(spark: SparkSession, tables_dir: str, period_type: str = "annual",
                         period_end: dt.date = PERIOD_END) -> DataFrame:
    """Stored income rows of exactly one period type and period end."""
    return (compute_income_data(spark, tables_dir)
            .where((F.col("period_type") == F.lit(period_type))
                   & (F.col("period_end") == F.lit(period_end)))
            .select("stock_id", "period_type", "period_end", "revenue", "net_income"))


def missing_high_stocks(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stocks with a stored bar on ``as_of`` but no 52-week high."""
    return missing_high(compute_stock_data(spark, tables_dir), as_of)


def incomplete_income(spark: SparkSession, tables_dir: str,
                      period_end: dt.date = PERIOD_END) -> DataFrame:
    """Stored income rows at ``period_end`` with zero or missing amounts."""
    return incomplete_income_periods(compute_income_data(spark, tables_dir), period_end)


def rsi_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar's RSI with its band label."""
    return compute_stock_data(spark, tables_dir).select(
        "stock_id", "price_date", "rsi", rsi_level("rsi").alias("rsi_level"))


def growth_pct(now: Column, before: Column) -> Column:
    """Percent change from ``before`` to ``now`` relative to the size of ``before``.

    Dividing by the absolute earlier value keeps the sign meaningful when the
    earlier amount was a loss.  NULL when either is missing or ``before`` is 0.
    """
    return F.try_multiply(F.try_divide((now - before).cast("double"),
                                       F.abs(before).cast("double")), F.lit(100.0))


def income_growth(spark: SparkSession, tables_dir: str,
                  period_type: str = "annual") -> DataFrame:
    """Change of revenue and net income from each stock's previous statement.

    Statements of one ``period_type`` are ordered by period end per stock;
    each is compared with the one before it (annual: year over year).  A
    stock's first statement has no previous one and NULL growth.  One stock's
    statements are a handful of rows, so the window partition stays small.
    """
    w = Window.partitionBy("stock_id").orderBy("period_end")
    rev, ni = F.col("revenue"), F.col("net_income")
    rows = (compute_income_data(spark, tables_dir)
            .where(F.col("period_type") == F.lit(period_type))
            .withColumns({"previous_period_end": F.lag("period_end").over(w),
                          "previous_revenue": F.lag("revenue").over(w),
                          "previous_net_income": F.lag("net_income").over(w)}))
    return rows.select(
        "stock_id", "period_type", "period_end", "revenue", "net_income",
        "previous_period_end", "previous_revenue", "previous_net_income",
        growth_pct(rev, F.col("previous_revenue")).alias("revenue_growth_pct"),
        growth_pct(ni, F.col("previous_net_income")).alias("net_income_growth_pct"))


def master_price_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with its stock's ticker, name and (filled) sector.

    The master is one row per security, far smaller than the bars; the join
    is by key and adaptive execution broadcasts it only when its measured
    size is under the broadcast threshold.
    """
    master = read_master(spark, tables_dir)
    names = fill_missing_sector(master).select("stock_id", "ticker", "ticker_name",
                                               "ticker_sector")
    return compute_stock_data(spark, tables_dir, master).join(names, "stock_id", "inner").select(
        "stock_id", "ticker", "ticker_name", "ticker_sector", "price_date", "price_close",
        "rsi", "week_52_high")


def profitable_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored income rows whose net margin is not negative; a missing margin passes."""
    ni, rev = F.col("net_income"), F.col("revenue")
    return (compute_income_data(spark, tables_dir)
            .where(profitability(ni, rev) == F.lit("Profitable"))
            .select("stock_id", "period_type", "period_end", "revenue", "net_income",
                    net_margin_label(ni, rev).alias("net_margin")))


def income_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts in billions, margin (number and text) and profitability per income row."""
    ni, rev = F.col("net_income"), F.col("revenue")
    return compute_income_data(spark, tables_dir).select(
        "stock_id", "period_type", "period_end",
        in_billions(rev).alias("revenue_billions"), in_billions(ni).alias("net_income_billions"),
        margin_double(ni, rev).alias("margin"), net_margin_label(ni, rev).alias("net_margin"),
        profitability(ni, rev).alias("profitability"))


def pullback_rows(stock_data: DataFrame) -> DataFrame:
    pct = dip_pct("price_close", "week_52_high")
    return stock_data.select("stock_id", "price_date",
                             dip("price_close", "week_52_high").alias("dip"),
                             pct.alias("dip_pct"),
                             pullback_category(pct).alias("pullback_category"))


def pullback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pullback of each stored close from its 52-week high, with its category."""
    return pullback_rows(compute_stock_data(spark, tables_dir))


def oversold_entries(spark: SparkSession, tables_dir: str, max_rsi: float = MAX_RSI) -> DataFrame:
    """Bars where RSI falls to ``max_rsi`` or below from above it on the previous bar."""
    w = Window.partitionBy("stock_id").orderBy("price_date")
    bars = compute_stock_data(spark, tables_dir).withColumn("prev_rsi", F.lag("rsi").over(w))
    return (bars.where(F.col("rsi").isNotNull() & (F.col("rsi") <= F.lit(max_rsi))
                       & F.col("prev_rsi").isNotNull() & (F.col("prev_rsi") > F.lit(max_rsi)))
            .select("stock_id", "price_date", "rsi", "prev_rsi"))


def new_52_week_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that set a new 52-week high (the previous bar's high was lower or missing)."""
    w = Window.partitionBy("stock_id").orderBy("price_date")
    bars = compute_stock_data(spark, tables_dir).withColumns({
        "prev_high": F.lag("week_52_high").over(w),
        "_pos": F.row_number().over(w)})
    return (bars.where((F.col("_pos") > 1) & F.col("price_high").isNotNull()
                       & (F.col("price_high") == F.col("week_52_high"))
                       & (F.col("prev_high").isNull() | (F.col("prev_high") < F.col("week_52_high"))))
            .select("stock_id", "price_date", "price_high", "prev_high"))


def _sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_sector(read_master(spark, tables_dir)).select("stock_id", "ticker_sector")


def sector_rsi_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and sector, the number and share of stocks in each RSI band.

    Bars are counted per (day, sector, band) with a partial aggregate; the
    per-(day, sector) totals come from a window over those few counts.
    """
    bars = compute_stock_data(spark, tables_dir).join(_sectors(spark, tables_dir), "stock_id")
    counts = (bars.groupBy("price_date", "ticker_sector", rsi_level("rsi").alias("rsi_level"))
              .agg(F.count(F.lit(1)).alias("stocks")))
    total = F.sum("stocks").over(Window.partitionBy("price_date", "ticker_sector"))
    return counts.select("price_date", "ticker_sector", "rsi_level", "stocks",
                         (F.col("stocks") / total).alias("share"))


def _as_of_pullbacks(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    bars = compute_stock_data(spark, tables_dir).where(F.col("price_date") == F.lit(as_of))
    return pullback_rows(bars).join(_sectors(spark, tables_dir), "stock_id")


def pullback_distribution(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stocks per sector and pullback category on ``as_of``, with their mean pullback."""
    return (_as_of_pullbacks(spark, tables_dir, as_of)
            .groupBy("ticker_sector", "pullback_category")
            .agg(F.count(F.lit(1)).alias("stocks"), F.avg("dip_pct").alias("avg_dip_pct")))


def approx_pullback_quantiles(spark: SparkSession, tables_dir: str,
                              as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of pullback percent per sector.

    ``percentile_approx`` keeps a bounded sketch per sector (no sort, no
    collection of a sector's values) and returns observed values whose rank
    is within about n/10000 of the exact one.
    """
    rows = _as_of_pullbacks(spark, tables_dir, as_of).where(F.col("dip_pct").isNotNull())
    q = F.percentile_approx("dip_pct", list(QUANTILES), QUANTILE_ACCURACY)
    return (rows.groupBy("ticker_sector")
            .agg(F.count(F.lit(1)).alias("stocks"), q.alias("_q"))
            .select("ticker_sector", "stocks",
                    *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)]))


def rsi_band_spells(stock_data: DataFrame, master: DataFrame) -> DataFrame:
    """Runs of consecutive bars of one stock in the same RSI band.

    Bars without an RSI belong to no band and are skipped.  A run starts
    where the band differs from the stock's previous banded bar; a running
    sum of those starts numbers the runs, and one grouped pass per
    (stock, run) gives its first and last day and its length.  The window and
    the grouping both cluster on ``stock_id``, so they share one exchange.
    """
    w = Window.partitionBy("stock_id").orderBy("price_date")
    banded = stock_data.where(F.col("rsi").isNotNull()).select(
        "stock_id", "price_date", rsi_level("rsi").alias("rsi_level"))
    marked = banded.withColumns({
        "previous_level": F.lag("rsi_level").over(w),
        "_last": F.lead("rsi_level").over(w).isNull()})
    starts = (F.col("previous_level").isNull()
              | (F.col("previous_level") != F.col("rsi_level"))).cast("int")
    runs = marked.withColumn("_run", F.sum(starts).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spells = runs.groupBy("stock_id", "_run").agg(
        F.min_by("rsi_level", "price_date").alias("rsi_level"),
        F.min_by("previous_level", "price_date").alias("previous_level"),
        F.min("price_date").alias("entered_on"),
        F.max("price_date").alias("last_on"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
        F.max("_last").alias("still_in_band"))
    return spells.join(master.select("stock_id", "ticker"), "stock_id", "inner").select(
        "stock_id", "ticker", "rsi_level", "previous_level", "entered_on", "last_on",
        "trading_days", "still_in_band")


def rsi_band_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock, each run of days in one RSI band and the band it came from.

    A row with a ``previous_level`` is a transition: RSI moved into
    ``rsi_level`` on ``entered_on`` and stayed there ``trading_days`` bars, up
    to ``last_on``; ``still_in_band`` marks the run the stock is in now.  The
    dashboard uses the run lengths to tune alert bands.
    """
    master = read_master(spark, tables_dir)
    return rsi_band_spells(compute_stock_data(spark, tables_dir, master), master)
