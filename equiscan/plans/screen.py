"""Stock screens: profitable stocks above a price floor, ranked by RSI.

The screen joins one day of ``stock_data`` to one fiscal period of
``stock_income_data`` and to the master.  The date filter is applied after
the indicators were computed over the full history.  Ranking uses a
range-partitioned global rank, never a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.functions import (
    dip, dip_pct, in_billions, net_margin_label, profitability, pullback_category, rsi_level)
from equiscan.operators.quality import AS_OF, PERIOD_END, incomplete_period
from equiscan.operators.indicators import series_window, with_rolling_high
from equiscan.operators.ranking import with_global_rank
from equiscan.operators.spreading import spread, tasks_for
from equiscan.plans.tables import StoredTables, drop_missing_highs, loaded_tables, screen_tables
from equiscan.sources.html import current_members
from equiscan.sources.landed import read_landed
from equiscan.operators.universe import fill_missing_sector, refresh_index_flag
from equiscan.store import TableStore

PERIOD_TYPE = "annual"
MIN_PRICE = 5
MAX_RSI = 30
MIN_DIP = 20

SCREEN_COLUMNS = ["ticker", "ticker_name", "ticker_sector", "price_date", "price_close",
                  "week_52_high", "rsi", "rsi_level", "period_type", "period_end", "revenue",
                  "net_income", "revenue_billions", "net_income_billions", "net_margin",
                  "profitability", "dip", "dip_pct"]


def screen_order() -> list[Column]:
    """Lowest RSI first (NULL first), then margin text, then ticker."""
    return [F.col("rsi").asc_nulls_first(), F.col("net_margin").asc(), F.col("ticker").asc()]


def passes_revenue(revenue: Column) -> Column:
    """Zero revenue is dropped explicitly (its margin is undefined); NULL passes."""
    return revenue.isNull() | (revenue != 0)


def screen_frame(bars: DataFrame, income: DataFrame, master: DataFrame,
                 min_price: float = MIN_PRICE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Screen columns for already-selected bars and income rows (unranked).

    ``carry`` names further bar columns kept after the screen columns.
    """
    names = master.select("stock_id", "ticker", "ticker_name", "ticker_sector")
    inc = income.where(passes_revenue(F.col("revenue"))).select(
        "stock_id", "period_type", "period_end", "revenue", "net_income")
    joined = (bars.where(F.col("price_close") > F.lit(min_price))
              .select("stock_id", "price_date", "price_close", "week_52_high", "rsi", *carry)
              .join(inc, "stock_id", "inner")
              .join(names, "stock_id", "inner"))
    ni, rev = F.col("net_income"), F.col("revenue")
    out = joined.select(
        "ticker", "ticker_name", "ticker_sector", "price_date", "price_close",
        "week_52_high", "rsi", rsi_level("rsi").alias("rsi_level"), "period_type",
        "period_end", "revenue", "net_income",
        in_billions(rev).alias("revenue_billions"), in_billions(ni).alias("net_income_billions"),
        net_margin_label(ni, rev).alias("net_margin"), profitability(ni, rev).alias("profitability"),
        dip("price_close", "week_52_high").alias("dip"),
        dip_pct("price_close", "week_52_high").alias("dip_pct"), *carry)
    return out.where(F.col("profitability") == "Profitable")


def screen_rows(tables: StoredTables, as_of: dt.date = AS_OF, period_type: str = PERIOD_TYPE,
                period_end: dt.date = PERIOD_END, min_price: float = MIN_PRICE) -> DataFrame:
    """The unranked screen for one as-of date and one fiscal period."""
    bars = tables.stock_data.where(F.col("price_date") == F.lit(as_of))
    income = tables.income.where((F.col("period_type") == F.lit(period_type))
                                 & (F.col("period_end") == F.lit(period_end)))
    return screen_frame(bars, income, tables.master, min_price)


def rank_screen(rows: DataFrame, out: str = "screen_rank") -> DataFrame:
    return with_global_rank(rows, screen_order(), out)


def screen(tables: StoredTables, as_of: dt.date = AS_OF, period_type: str = PERIOD_TYPE,
           period_end: dt.date = PERIOD_END, min_price: float = MIN_PRICE) -> DataFrame:
    """The ranked screen over stored tables."""
    rows = screen_rows(tables, as_of, period_type, period_end, min_price)
    return rank_screen(rows).select(*SCREEN_COLUMNS, "screen_rank")


def oversold(screened: DataFrame, max_rsi: float = MAX_RSI, min_dip: float = MIN_DIP) -> DataFrame:
    """Screened rows with RSI at most ``max_rsi`` and at least ``min_dip`` percent off the high."""
    return (screened.where(F.col("rsi").isNotNull() & (F.col("rsi") <= F.lit(max_rsi))
                           & (F.col("dip_pct") <= F.lit(-float(min_dip))))
            .select("ticker", "rsi", "rsi_level", "net_margin", "dip_pct",
                    pullback_category("dip_pct").alias("pullback_category"), "screen_rank"))


# ---------------------------------------------------------------- jobs


def stock_screen(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                 period_type: str = PERIOD_TYPE, period_end: dt.date = PERIOD_END,
                 min_price: float = MIN_PRICE) -> DataFrame:
    """Flagship screen over the purged tables with filled sectors."""
    return screen(screen_tables(spark, tables_dir, as_of, period_end),
                  as_of, period_type, period_end, min_price)


def stored_screen(store: TableStore, as_of: dt.date = AS_OF, period_type: str = PERIOD_TYPE,
                  period_end: dt.date = PERIOD_END, min_price: float = MIN_PRICE) -> DataFrame:
    """The same screen over the stored tables, purged or not.

    It reads one month of bars and one of fiscal period ends.  That is all the purge rules
    need for stocks that can be listed: a high on the day, and no incomplete statement.
    """
    bars = store.read("stock_data", [as_of.strftime("%Y-%m")]).where(
        (F.col("price_date") == F.lit(as_of)) & F.col("week_52_high").isNotNull())
    income = store.read("stock_income_data", [period_end.strftime("%Y-%m")])
    incomplete = income.where(incomplete_period(period_end)).select("stock_id")
    tables = StoredTables(fill_missing_sector(store.read("stock_master")), bars,
                          income.join(incomplete, "stock_id", "left_anti"))
    return screen(tables, as_of, period_type, period_end, min_price)


def oversold_candidates(spark: SparkSession, tables_dir: str, max_rsi: float = MAX_RSI,
                        min_dip: float = MIN_DIP) -> DataFrame:
    """Screened stocks that are oversold and well below their 52-week high."""
    return oversold(stock_screen(spark, tables_dir), max_rsi, min_dip)


def index_member_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screen limited to current index members, renumbered as ``member_rank``."""
    tables = screen_tables(spark, tables_dir)
    members = current_members(read_landed(spark, tables_dir, "index_pages"))
    flagged = refresh_index_flag(tables.master, members)
    ranked = screen(tables)
    member_ids = flagged.where(F.col("sp500_flag")).select("ticker")
    subset = ranked.join(member_ids, "ticker", "left_semi")
    return with_global_rank(subset, [F.col("screen_rank").asc()], "member_rank").select(
        "ticker", "rsi", "rsi_level", "net_margin", "dip_pct", "screen_rank", "member_rank")


def screen_latest_fiscal_year(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                              min_price: float = MIN_PRICE) -> DataFrame:
    """The screen with each stock's latest annual statement on or before ``as_of``."""
    tables = screen_tables(spark, tables_dir, as_of)
    annual = tables.income.where((F.col("period_type") == F.lit(PERIOD_TYPE))
                                 & (F.col("period_end") <= F.lit(as_of)))
    latest = (annual.groupBy("stock_id")
              .agg(F.max(F.struct("period_end", "period_type", "revenue", "net_income")).alias("_r"))
              .select("stock_id", "_r.period_type", "_r.period_end", "_r.revenue",
                      "_r.net_income"))
    bars = tables.stock_data.where(F.col("price_date") == F.lit(as_of))
    rows = screen_frame(bars, latest, tables.master, min_price)
    return with_global_rank(rows, screen_order(), "rank").select(
        "ticker", "period_end", "revenue", "net_income", "net_margin", "profitability",
        "rsi", "dip_pct", "rank")


def by_date(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Screen rows of many dates dealt by date, over as many tasks as the landed bars need."""
    return spread(rows, tasks_for(read_landed(spark, tables_dir, "price_bars")), "price_date")


def screen_history(spark: SparkSession, tables_dir: str, period_type: str = PERIOD_TYPE,
                   period_end: dt.date = PERIOD_END, min_price: float = MIN_PRICE) -> DataFrame:
    """The screen on every trading date, ranked within each date.

    The purge is computed once for the default as-of date.  Each date's
    candidates are ranked in their own window partition, so dates spread
    over tasks; a date holds at most one row per stock.
    """
    tables = screen_tables(spark, tables_dir)
    income = tables.income.where((F.col("period_type") == F.lit(period_type))
                                 & (F.col("period_end") == F.lit(period_end)))
    rows = screen_frame(tables.stock_data, income, tables.master, min_price)
    rows = by_date(spark, tables_dir, rows)
    w = Window.partitionBy("price_date").orderBy(*screen_order())
    return rows.select("price_date", "ticker", "rsi", "rsi_level", "dip_pct",
                       F.row_number().over(w).cast("int").alias("screen_rank"))


FORWARD_HORIZONS = (5, 20, 60)


def forward_return(close: str, horizon: int, window) -> Column:
    """Percent change from this row's close to the close ``horizon`` rows later.

    NULL when the series has fewer rows ahead, or either close is missing or zero.
    """
    now = F.col(close)
    later = F.lead(close, horizon).over(window)
    return F.try_multiply(F.try_divide((later - now).cast("double"), now.cast("double")),
                          F.lit(100.0))


def forward_candidates(spark: SparkSession, tables_dir: str,
                       horizons: tuple[int, ...] = FORWARD_HORIZONS,
                       period_type: str = PERIOD_TYPE, period_end: dt.date = PERIOD_END,
                       min_price: float = MIN_PRICE) -> DataFrame:
    """Screen rows of every date with ``return_<h>d`` columns, unranked.

    The returns are ``lead`` windows over the same per-stock series order as
    the indicators, computed before the screen's filters so that later rows
    count even when they are no longer candidates.
    """
    tables = screen_tables(spark, tables_dir)
    w = series_window()
    names = [f"return_{h}d" for h in horizons]
    bars = tables.stock_data.select(
        "*", *[forward_return("price_close", h, w).alias(n) for h, n in zip(horizons, names)])
    income = tables.income.where((F.col("period_type") == F.lit(period_type))
                                 & (F.col("period_end") == F.lit(period_end)))
    return screen_frame(bars, income, tables.master, min_price, carry=tuple(names))


def screen_forward_returns(spark: SparkSession, tables_dir: str,
                           horizons: tuple[int, ...] = FORWARD_HORIZONS,
                           period_type: str = PERIOD_TYPE, period_end: dt.date = PERIOD_END,
                           min_price: float = MIN_PRICE) -> DataFrame:
    """Each day's screen candidates with the stock's return over the next trading rows.

    This measures how well the screen picks stocks: a candidate listed on a
    date gets the percent change of its close ``h`` stored rows later, for
    each horizon ``h``, and its rank within that date's screen.
    """
    rows = by_date(spark, tables_dir, forward_candidates(
        spark, tables_dir, horizons, period_type, period_end, min_price))
    names = [f"return_{h}d" for h in horizons]
    w = Window.partitionBy("price_date").orderBy(*screen_order())
    return rows.select("price_date", "ticker",
                       F.row_number().over(w).cast("int").alias("screen_rank"),
                       "rsi", "rsi_level", "dip_pct", "price_close", *names)


def _by_horizon(rows: DataFrame, keys: list[str], horizons: tuple[int, ...]) -> DataFrame:
    """Candidates, mean return and share that rose per ``keys`` and horizon.

    The return columns are unpivoted to (horizon, return) rows and grouped
    with a partial aggregate, so a group holding most candidates is combined
    inside each task before the small shuffle.
    """
    names = [f"return_{h}d" for h in horizons]
    long = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon_days"), F.col(n).alias("ret"))
        for h, n in zip(horizons, names)])).alias("_h")).select(
        *keys, "_h.horizon_days", "_h.ret").where(F.col("ret").isNotNull())
    return long.groupBy(*keys, "horizon_days").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.avg("ret").alias("avg_return"),
        F.avg((F.col("ret") > 0).cast("double")).alias("hit_rate"))


def screen_backtest_by_sector(spark: SparkSession, tables_dir: str,
                              horizons: tuple[int, ...] = FORWARD_HORIZONS) -> DataFrame:
    """How the screen's picks did per sector and calendar month of the pick.

    For each (sector, month, horizon): candidates with a known return, their
    mean return and the share whose close rose, which shows where and when
    the screen works.  Sectors are the master's, with missing ones filled.
    """
    rows = forward_candidates(spark, tables_dir, horizons).withColumn(
        "pick_month", F.trunc("price_date", "month"))
    return _by_horizon(rows, ["ticker_sector", "pick_month"], horizons)


def screen_forward_summary(spark: SparkSession, tables_dir: str,
                           horizons: tuple[int, ...] = FORWARD_HORIZONS) -> DataFrame:
    """How the screen's picks did, per RSI band of the pick and per horizon.

    Over every day's candidates with a known return ``h`` rows later: how
    many there were, their mean return and the share whose close rose.
    """
    return _by_horizon(forward_candidates(spark, tables_dir, horizons), ["rsi_level"], horizons)


DRAWDOWN_HORIZONS = (20, 60)


def with_min_ahead(df: DataFrame, close: str, horizon: int, out: str) -> DataFrame:
    """Lowest non-NULL ``close`` over the ``horizon`` rows after each row.

    The blocked rolling maximum of the negated close over ``horizon`` rows,
    read ``horizon`` rows ahead, is minus the minimum of the next ``horizon``
    closes; each row costs a constant amount of work.  NULL when fewer than
    ``horizon`` rows follow.
    """
    neg = df.withColumn("_neg_close", -F.col(close))
    rolled = with_rolling_high(neg, "_neg_close", horizon, "_neg_max")
    return (rolled.withColumn(out, -F.lead("_neg_max", horizon).over(series_window()))
            .drop("_neg_close", "_neg_max"))


def screen_drawdown_after_pick(spark: SparkSession, tables_dir: str,
                               horizons: tuple[int, ...] = DRAWDOWN_HORIZONS,
                               period_type: str = PERIOD_TYPE, period_end: dt.date = PERIOD_END,
                               min_price: float = MIN_PRICE) -> DataFrame:
    """Each day's screen candidates with the deepest fall below their close afterwards.

    ``drawdown_<h>d`` is the percent from the pick's close to the lowest close
    of the next ``h`` stored rows, 0 when no later close is lower and NULL
    when fewer than ``h`` rows follow; it sits beside the forward returns to
    judge the risk of the screen's picks.
    """
    tables = screen_tables(spark, tables_dir)
    bars = tables.stock_data
    mins = [f"min_close_{h}d" for h in horizons]
    for h, m in zip(horizons, mins):
        bars = with_min_ahead(bars, "price_close", h, m)
    income = tables.income.where((F.col("period_type") == F.lit(period_type))
                                 & (F.col("period_end") == F.lit(period_end)))
    rows = by_date(spark, tables_dir, screen_frame(bars, income, tables.master, min_price, carry=tuple(mins)))
    w = Window.partitionBy("price_date").orderBy(*screen_order())
    now = F.col("price_close")
    drops = [F.when(F.col(m).isNotNull(), F.try_multiply(
                 F.try_divide((F.least(F.col(m), now) - now).cast("double"), now.cast("double")),
                 F.lit(100.0))).alias(f"drawdown_{h}d")
             for h, m in zip(horizons, mins)]
    return rows.select("price_date", "ticker",
                       F.row_number().over(w).cast("int").alias("screen_rank"),
                       "rsi_level", "price_close", *mins, *drops)


def candidate_flags(tables: StoredTables, as_of: dt.date = AS_OF, period_type: str = PERIOD_TYPE,
                    period_end: dt.date = PERIOD_END, min_price: float = MIN_PRICE) -> DataFrame:
    """Every bar of complete stocks with ``is_candidate``: whether the screen would list it.

    ``tables`` are the loaded ones.  What the income table decides, whether a
    stock is purged and whether its statement for the period is profitable
    with revenue that is not zero, becomes one row per stock.  The bars meet
    it in a single join on the key that their indicators are partitioned by.
    """
    ni, rev = F.col("net_income"), F.col("revenue")
    eligible = ((F.col("period_type") == F.lit(period_type)) & (F.col("period_end") == F.lit(period_end))
                & passes_revenue(rev) & (profitability(ni, rev) == F.lit("Profitable")))
    no = F.lit(False)
    stocks = tables.income.groupBy("stock_id").agg(
        F.max(F.coalesce(incomplete_period(period_end), no)).alias("_incomplete"),
        F.max(F.coalesce(eligible, no)).alias("_eligible"))
    return (drop_missing_highs(tables.stock_data, as_of).join(stocks, "stock_id", "left")
            .where(~F.coalesce("_incomplete", no))
            .select("stock_id", "price_date",
                    F.coalesce((F.col("price_close") > F.lit(min_price)) & F.col("_eligible"),
                               no).alias("is_candidate")))


def _count_true(cond: Column) -> Column:
    return F.sum(cond.cast("int")).cast("long")


def screen_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date, how many candidates stayed, how many are new and how many left.

    A stock's previous trading date is its previous stored bar.  ``stayed``
    counts candidates that were candidates on their previous bar, ``new`` the
    other candidates, and ``dropped`` stocks that were candidates on their
    previous bar but are not now.  The previous flag is a ``lag`` in each
    stock's series; the per-date counts are a partial aggregate.
    """
    flags = candidate_flags(loaded_tables(spark, tables_dir))
    now = F.col("is_candidate")
    before = F.coalesce(F.lag("is_candidate").over(series_window()), F.lit(False))
    marked = flags.select("price_date", now.alias("now"), before.alias("before"))
    return marked.groupBy("price_date").agg(
        _count_true(F.col("now")).alias("candidates"),
        _count_true(F.col("now") & F.col("before")).alias("stayed"),
        _count_true(F.col("now") & ~F.col("before")).alias("new"),
        _count_true(~F.col("now") & F.col("before")).alias("dropped"))


def ticker_detail(spark: SparkSession, tables_dir: str, tickers: list[str] | None = None,
                  period_type: str = PERIOD_TYPE, period_end: dt.date = PERIOD_END) -> DataFrame:
    """Full daily history of chosen tickers with RSI band, pullback and fiscal results.

    ``tickers`` are matched after trimming and upper-casing; by default every
    master ticker is chosen.  No price, profit or date filter applies.
    """
    from equiscan.functions import normalize_ticker

    tables = loaded_tables(spark, tables_dir)
    master = tables.master.select("stock_id", "ticker")
    if tickers is not None:
        chosen = spark.createDataFrame([(t,) for t in tickers], "ticker string").select(
            normalize_ticker("ticker").alias("ticker"))
        master = master.join(chosen, "ticker", "left_semi")
    income = tables.income.where((F.col("period_type") == F.lit(period_type))
                                 & (F.col("period_end") == F.lit(period_end))).select(
        "stock_id", "revenue", "net_income")
    bars = tables.stock_data.join(master, "stock_id", "inner").join(income, "stock_id", "left")
    pct = dip_pct("price_close", "week_52_high")
    return bars.select("ticker", "price_date", "price_close", "week_52_high", "rsi",
                       rsi_level("rsi").alias("rsi_level"),
                       dip("price_close", "week_52_high").alias("dip"), pct.alias("dip_pct"),
                       pullback_category(pct).alias("pullback_category"),
                       "revenue", "net_income")
