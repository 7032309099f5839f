"""The strategy behind the screen, played through the whole price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.functions import dip_pct
from equiscan.plans.screen import MAX_RSI, MIN_DIP, MIN_PRICE
from equiscan.plans.tables import loaded_tables

SELL_RSI = 70
#: Days after a period's end until its statement counts as known.
REPORTING_DAYS = 90


def profit_periods(income: DataFrame) -> DataFrame:
    """Each stock's annual results as one short list: known ``since``, and whether profitable."""
    margin = F.signum("revenue") * F.signum("net_income") > 0
    period = F.struct(F.date_add("period_end", REPORTING_DAYS).alias("since"),
                      F.coalesce(margin, F.lit(False)).alias("profitable"))
    return (income.where("period_type = 'annual' AND period_end IS NOT NULL").groupBy("stock_id")
            .agg(F.array_sort(F.collect_list(period)).alias("periods")))


def signal() -> Column:
    """``buy``, ``sell`` or NULL for a bar, from what was known on its day."""
    known = F.filter("periods", lambda p: p["since"] <= F.col("price_date"))
    profitable = F.try_element_at(known, F.lit(-1))["profitable"]
    buy = ((F.col("rsi") <= MAX_RSI) & (F.col("price_close") > MIN_PRICE)
           & (dip_pct("price_close", "week_52_high") <= -MIN_DIP) & profitable)
    return F.when(buy, "buy").when(F.col("rsi") > SELL_RSI, "sell")


def trades(bars: DataFrame) -> DataFrame:
    """The trades that follow from ``signal`` on each bar, carried out at the stock's next bar.

    Only the first of several equal signals in a row acts.  So the latest signal before a
    bar tells whether the stock is held on it, and no bar belongs to two trades.
    """
    series = Window.partitionBy("stock_id").orderBy("price_date")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last("signal", ignorenulls=True)
    exits = (F.lag("signal").over(series) == "sell") & (F.col("before") == "buy")
    held = (bars.withColumn("latest", latest.over(earlier))
            .withColumn("before", latest.over(series.rowsBetween(Window.unboundedPreceding, -2)))
            .withColumn("opens", ((F.col("signal") == "buy") & ~F.col("latest").eqNullSafe("buy")).cast("int"))
            .withColumn("trade", F.sum("opens").over(earlier))
            .withColumn("exits", F.coalesce(exits, F.lit(False)))
            .where("exits OR latest = 'buy'"))
    bar = F.struct("price_date", "price_close")
    ended = held.groupBy("stock_id", "trade").agg(
        F.min(bar).alias("entry"), F.max(bar).alias("last"), F.min("price_close").alias("worst"),
        F.max("exits").alias("closed"), (F.count("*") - 1).cast("int").alias("bars_held"))

    def percent(price: str) -> Column:
        return (F.try_divide(F.col(price).cast("double"), F.col("entry.price_close").cast("double")) - 1) * 100

    return ended.select("stock_id", F.col("entry.price_date").alias("entry_date"),
                        F.col("entry.price_close").alias("entry_price"),
                        F.when(F.col("closed"), F.col("last.price_date")).alias("exit_date"),
                        F.when(F.col("closed"), F.col("last.price_close")).alias("exit_price"), "bars_held",
                        percent("last.price_close").alias("return_pct"), percent("worst").alias("worst_pct"))


def backtest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy profitable, oversold stocks far below their high, and sell once overbought."""
    tables = loaded_tables(spark, tables_dir)
    bars = tables.stock_data.where("price_close IS NOT NULL").join(profit_periods(tables.income), "stock_id", "left")
    return trades(bars.select("stock_id", "price_date", "price_close", signal().alias("signal")))
