"""What to download again: holes in the daily series of each stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.operators.quality import AS_OF
from equiscan.plans.prices import load_series
from equiscan.plans.tables import freeze


def trading_calendar(series: DataFrame) -> DataFrame:
    """One row per date with bars: ``is_trading``, and ``day_no``, the trading days up to it.

    A trading day has bars of at least half of the stocks whose series span it, so single
    bars on a holiday make none.  ``last_no`` is the number of all trading days.
    """
    per_stock = Window.partitionBy("stock_id").orderBy("price_date")
    ends = series.select("price_date", F.lag("price_date").over(per_stock).isNull().cast("long").alias("begins"),
                         F.lead("price_date").over(per_stock).isNull().cast("long").alias("stops"))
    daily = ends.groupBy("price_date").agg(F.count("*").alias("bars"), F.sum("begins").alias("begins"),
                                           F.sum("stops").alias("stops"))
    # From here on there is one row for each calendar date, whatever the number of stocks.
    dates = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spanning = F.sum("begins").over(dates) - F.sum("stops").over(dates) + F.col("stops")
    return (daily.select("price_date", (F.col("bars") * 2 >= spanning).alias("is_trading"))
            .withColumn("day_no", F.sum(F.col("is_trading").cast("int")).over(dates))
            .withColumn("last_no", F.max("day_no").over(Window.partitionBy())))


def series_gaps(series: DataFrame) -> DataFrame:
    """Runs of trading days on which a stock has no bar with all three prices.

    A stock's days count from its first bar to the last trading day of all stocks.  The gaps
    lie between its good bars, so absent days are never listed one by one.
    """
    calendar = freeze(trading_calendar(series))
    per_stock = Window.partitionBy("stock_id").orderBy("price_date")
    good = F.col("is_trading") & F.col("price_close").isNotNull() & F.col("price_high").isNotNull() \
        & F.col("price_low").isNotNull()
    spans = (series.join(F.broadcast(calendar), "price_date").withColumn("good", good)
             .withColumn("span", F.sum(F.col("good").cast("int")).over(per_stock))
             .groupBy("stock_id", "span")
             # Each span begins with a good day; the first one begins before the first bar's day.
             .agg(F.coalesce(F.min(F.when(F.col("good"), F.col("day_no"))),
                             F.min(F.col("day_no") - F.col("is_trading").cast("int"))).alias("after"),
                  F.sum((F.col("is_trading") & ~F.col("good")).cast("int")).alias("incomplete"),
                  F.max("last_no").alias("last_no"))
             .withColumn("before", F.coalesce(F.lead("after").over(Window.partitionBy("stock_id").orderBy("span")),
                                              F.col("last_no") + 1))
             .withColumn("days", F.col("before") - F.col("after") - 1).where("days > 0"))
    days = calendar.where("is_trading")
    first = days.select((F.col("day_no") - 1).alias("after"), F.col("price_date").alias("from_date"))
    last = days.select((F.col("day_no") + 1).alias("before"), F.col("price_date").alias("to_date"))
    return (spans.join(F.broadcast(first), "after").join(F.broadcast(last), "before")
            .select("stock_id", "from_date", "to_date", F.col("days").cast("int"),
                    (F.col("days") - F.col("incomplete")).cast("int").alias("absent_days"),
                    (F.col("before") > F.col("last_no")).alias("open_ended")))


def refetch_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The date ranges to download again for each stock, instead of purging it."""
    return series_gaps(load_series(spark, tables_dir).where(F.col("price_date") <= F.lit(as_of)))
