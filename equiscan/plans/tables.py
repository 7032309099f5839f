"""The stored tables as computed from a folder of landed tables.

Reporting jobs work on the loads' outputs.  ``loaded_tables`` computes them
lazily (nothing is written), ``screen_tables`` leaves out incomplete stocks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.operators.quality import (
    AS_OF, PERIOD_END, incomplete_period)
from equiscan.operators.universe import fill_missing_sector
from equiscan.plans.income import compute_income_data
from equiscan.plans.prices import compute_stock_data
from equiscan.session import shared_dir
from equiscan.sources.landed import read_master


@dataclass
class StoredTables:
    master: DataFrame
    stock_data: DataFrame
    income: DataFrame


def loaded_tables(spark: SparkSession, tables_dir: str) -> StoredTables:
    """Master as given, with ``stock_data`` and ``stock_income_data`` as loaded."""
    master = read_master(spark, tables_dir)
    return StoredTables(master, compute_stock_data(spark, tables_dir, master),
                        compute_income_data(spark, tables_dir, master))


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def drop_missing_highs(bars: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``stock_data`` without stocks whose ``as_of`` bar has no 52-week high.

    The rule is a window flag over one stock's rows, evaluated in the pass
    that already partitions the table by stock.
    """
    missing_high = (F.col("price_date") == F.lit(as_of)) & F.col("week_52_high").isNull()
    return (bars.withColumn("_purge", F.max(missing_high).over(Window.partitionBy("stock_id")))
            .where(~F.col("_purge")).drop("_purge"))


def screen_tables(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                  period_end: dt.date = PERIOD_END) -> StoredTables:
    """Purged tables for screens, which inner-join bars to income and master.

    Both purge rules become window flags over one stock's rows, evaluated in
    the pass that already partitions the table by stock: bars of a stock
    whose ``as_of`` bar has no 52-week high are dropped, and income rows of a
    stock with an incomplete period are dropped.  A stock removed by either
    rule then has no bars or no income rows, so the screens' inner joins drop
    it entirely; the master needs no purge of its own.  Sectors are filled.
    """
    master = read_master(spark, tables_dir)
    per_stock = Window.partitionBy("stock_id")
    bars = drop_missing_highs(compute_stock_data(spark, tables_dir, master), as_of)
    income = compute_income_data(spark, tables_dir, master)
    income = (income.withColumn("_purge", F.max(incomplete_period(period_end)).over(per_stock))
              .where(~F.col("_purge")).drop("_purge"))
    return StoredTables(fill_missing_sector(master), bars, income)
