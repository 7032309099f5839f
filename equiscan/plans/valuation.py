"""Valuing stocks against their sector by earnings, sales and market value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.operators.quality import AS_OF
from equiscan.operators.reshape import line_item_value
from equiscan.plans.tables import screen_tables
from equiscan.sources.landed import read_income_statements

EPS_ITEM = "Diluted EPS"
SHARES_ITEM = "Diluted Average Shares"


def positive(column: str) -> Column:
    """The column where it is above zero, else NULL."""
    return F.when(F.col(column) > 0, F.col(column).cast("double"))


def sector_valuation(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Price to earnings and to sales of each stock, beside its sector's median.

    Earnings and shares come from the statement column that the income load kept for the
    stock's latest annual row; that row's id is the column's ``source_seq``.
    """
    tables = screen_tables(spark, tables_dir, as_of)
    latest = (tables.income.where((F.col("period_type") == "annual") & (F.col("period_end") <= F.lit(as_of)))
              .groupBy("stock_id").agg(F.max(F.struct("period_end", "id", "revenue")).alias("_r"))
              .select("stock_id", "_r.period_end", F.col("_r.id").alias("source_seq"), "_r.revenue"))
    items = (read_income_statements(spark, tables_dir).rows.where(F.col("line_item").isin(EPS_ITEM, SHARES_ITEM))
             .groupBy("source_seq").agg(line_item_value(EPS_ITEM).alias("eps"),
                                        line_item_value(SHARES_ITEM).alias("shares")))
    close = F.col("price_close").cast("double")
    sector = Window.partitionBy("ticker_sector")
    return (tables.stock_data.where(F.col("price_date") == F.lit(as_of)).select("stock_id", "price_close")
            .join(latest, "stock_id").join(items, "source_seq", "left")
            .join(tables.master.select("stock_id", "ticker", "ticker_sector"), "stock_id")
            .withColumn("pe", close / positive("eps"))
            .withColumn("market_cap", close * positive("shares"))
            .withColumn("price_to_sales", F.col("market_cap") / positive("revenue"))
            .withColumn("sector_pe", F.median("pe").over(sector))
            .select("ticker", "ticker_sector", "price_close", "period_end", "eps", "shares", "pe", "market_cap",
                    "price_to_sales", "sector_pe", F.try_divide("pe", "sector_pe").alias("pe_to_sector"),
                    F.row_number().over(sector.orderBy(F.asc_nulls_last("pe"), "ticker")).alias("value_rank")))
