"""Reports that set a stock's quarters beside each other and beside its fiscal year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.operators.quality import AS_OF
from equiscan.plans.income import compute_income_data
from equiscan.plans.reports import growth_pct

#: Days by which the same quarter of the year before can have ended earlier.
YEAR_EARLIER = (350, 380)
#: Days between the ends of the first and last of four quarters without a gap.
THREE_QUARTERS = (260, 290)


def quarterly_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored quarter beside the same quarter a year earlier, with percent growth.

    Fiscal quarters may end on a weekday near the month's end, so the match is
    the quarter that ended nearest to 365 days before, within ``YEAR_EARLIER``.
    """
    day = F.unix_date("period_end")
    least, most = YEAR_EARLIER
    around = Window.partitionBy("stock_id").orderBy(day).rangeBetween(-most, -least)
    candidates = F.collect_list(F.struct("period_end", "revenue", "net_income")).over(around)
    # The smallest of (distance from 365 days, newest first); a stock has few quarters in reach.
    match = F.array_min(F.transform("candidates", lambda c: F.struct(
        F.abs(F.datediff("period_end", c["period_end"]) - 365).alias("off"),
        (-F.unix_date(c["period_end"])).alias("newest"), c.alias("prior"))))
    rows = (compute_income_data(spark, tables_dir).where("period_type = 'quarterly'")
            .withColumn("candidates", candidates).withColumn("prior", match["prior"]))
    return rows.select(
        "stock_id", "period_end", "revenue", "net_income",
        F.col("prior.period_end").alias("prior_period_end"),
        F.col("prior.revenue").alias("prior_revenue"),
        F.col("prior.net_income").alias("prior_net_income"),
        growth_pct(F.col("revenue"), F.col("prior.revenue")).alias("revenue_growth_pct"),
        growth_pct(F.col("net_income"), F.col("prior.net_income")).alias("net_income_growth_pct"))


def _margin(net_income: str, revenue: str) -> Column:
    """Net income in percent of revenue; null if either is null or revenue is 0."""
    return F.try_divide(F.lit(100.0) * F.col(net_income).cast("double"), F.col(revenue).cast("double"))


def trailing_year_income(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Totals of each stock's latest four quarters beside its last fiscal year.

    The totals are null when a quarter or one of its amounts is missing.
    """
    income = compute_income_data(spark, tables_dir).where(F.col("period_end") <= F.lit(as_of))
    newest = Window.partitionBy("stock_id").orderBy(F.col("period_end").desc())
    span = F.datediff(F.max("period_end"), F.min("period_end"))
    complete = (F.count(F.lit(1)) == 4) & span.between(*THREE_QUARTERS)
    total = lambda c: F.when(complete & (F.count(c) == 4), F.sum(c)).cast("decimal(22,2)").alias(c)
    quarters = (income.where("period_type = 'quarterly'")
                .withColumn("place", F.row_number().over(newest)).where("place <= 4")
                .groupBy("stock_id")
                .agg(F.max("period_end").alias("period_end"), total("revenue"), total("net_income")))
    annual = (income.where("period_type = 'annual'").groupBy("stock_id")
              .agg(F.max(F.struct("period_end", "revenue", "net_income")).alias("annual")))
    return (quarters.join(annual, "stock_id", "left")
            .select("stock_id", "period_end", "revenue", "net_income",
                    F.col("annual.period_end").alias("annual_period_end"),
                    F.col("annual.revenue").alias("annual_revenue"),
                    F.col("annual.net_income").alias("annual_net_income"))
            .select("stock_id", "period_end", "revenue", "net_income",
                    _margin("net_income", "revenue").alias("margin"),
                    "annual_period_end", "annual_revenue", "annual_net_income",
                    _margin("annual_net_income", "annual_revenue").alias("annual_margin")))
