"""The stored database as a whole: setting it up afresh and asking it about any stock."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.operators.quality import AS_OF, PERIOD_END, incomplete_period
from equiscan.plans.income import INCOME_KEY, compute_income_data
from equiscan.plans.prices import FILE_ORDER, compute_stock_data
from equiscan.plans.screen import MIN_PRICE
from equiscan.schemas import STOCKS_MASTER, STORED_TABLES, TABLE_KEYS, conform_to_schema
from equiscan.session import job_dir
from equiscan.sources.landed import read_master
from equiscan.store import TableStore, TableWrite

#: The column that identifies a row; the other declared keys are only unique.
PRIMARY_KEYS = {"stock_master": ["stock_id"], "stock_data": ["stock_id", "price_date"],
                "stock_income_data": ["id"]}
REFERENCES = {"stock_id": "stock_master"}
DICTIONARY = """table_name string, column_name string, position int, data_type string, required boolean,
                key_role string, refers_to string"""


def publish_database(store: TableStore, spark: SparkSession, tables_dir: str,
                     master: DataFrame) -> None:
    """Empty the three stored tables, then fill them, each in one published version.

    Repeated keys and facts without a master row refuse the whole load, which
    leaves the tables empty.
    """
    store.publish({name: spark.createDataFrame([], schema)
                   for name, schema in reversed(STORED_TABLES.items())})
    store.publish({
        "stock_master": TableWrite(conform_to_schema(master, STOCKS_MASTER), ["stock_id"]),
        "stock_data": TableWrite(compute_stock_data(spark, tables_dir, master, flag_duplicates=True),
                                 ["stock_id", "price_date"], "price_date", sort_by=FILE_ORDER,
                                 refers_to=REFERENCES),
        "stock_income_data": TableWrite(compute_income_data(spark, tables_dir, master), INCOME_KEY, "period_end",
                                        refers_to=REFERENCES)})


def rebuild_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Set the stored tables up afresh and describe each column with its completeness.

    The master comes without its index flags, which take their default until
    the next refresh from an index page.
    """
    store = TableStore(spark, store_root or job_dir(spark, "rebuild"))
    publish_database(store, spark, tables_dir, read_master(spark, tables_dir).drop("sp500_flag"))
    counts = reduce(DataFrame.unionByName, [column_counts(store.read(name), name) for name in STORED_TABLES])
    described = spark.createDataFrame(
        [row for name in STORED_TABLES for row in describe_columns(name)], DICTIONARY)
    return described.join(counts, ["table_name", "column_name"]).select(
        *described.columns, "row_count", "nulls", "zeros")


def describe_columns(name: str) -> list[tuple]:
    """The declared properties of each column of a stored table."""
    primary = PRIMARY_KEYS[name]
    unique = {column for key in TABLE_KEYS[name] for column in key} - set(primary)
    return [(name, field.name, position, field.dataType.simpleString(),
             not field.nullable or field.name in primary,
             "primary" if field.name in primary else "unique" if field.name in unique else None,
             REFERENCES.get(field.name) if name != "stock_master" else None)
            for position, field in enumerate(STORED_TABLES[name], 1)]


def column_counts(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and zeros (or false values) of every column, in one pass over the table."""

    def zeros(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.NumericType):
            return F.count_if(F.col(field.name) == 0)
        return F.count_if(~F.col(field.name)) if isinstance(field.dataType, T.BooleanType) else F.lit(0)

    counts = [F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                       F.count_if(F.col(f.name).isNull()).alias("nulls"),
                       zeros(f).cast("bigint").alias("zeros")) for f in table.schema]
    return (table.agg(F.array(*counts).alias("columns")).select(F.explode("columns").alias("c"))
            .select(F.lit(name).alias("table_name"), "c.*"))


def outcomes(store: TableStore, as_of: dt.date = AS_OF, period_end: dt.date = PERIOD_END,
             min_price: float = MIN_PRICE) -> DataFrame:
    """For every stored stock, the first rule that keeps it off the screen, or 'listed'."""
    bars = (store.read("stock_data").where(F.col("price_date") == F.lit(as_of))
            .select("stock_id", "price_close", "rsi", "week_52_high", F.lit(True).alias("has_bar")))
    annual = F.col("period_type") == "annual"
    income = (store.read("stock_income_data").where(F.col("period_end") == F.lit(period_end))
              .groupBy("stock_id")
              .agg(F.max(incomplete_period(period_end)).alias("incomplete"), F.max(annual).alias("has_year"),
                   F.max(F.when(annual, F.col("revenue"))).alias("revenue"),
                   F.max(F.when(annual, F.col("net_income"))).alias("net_income")))
    price, year = F.col("price_close"), F.coalesce("has_year", F.lit(False))
    outcome = (F.when(F.col("has_bar") & F.col("week_52_high").isNull(), "missing_high")
               .when(F.col("incomplete"), "missing_income")
               .when(F.col("has_bar").isNull(), "no_bar")
               .when(price.isNull() | (price <= F.lit(min_price)), "low_price")
               .when(~year, "no_statement")
               .when(F.signum("net_income") * F.signum("revenue") < 0, "not_profitable")
               .otherwise("listed"))
    return (store.read("stock_master").select("stock_id", "ticker")
            .join(bars, "stock_id", "left").join(income, "stock_id", "left")
            .select("stock_id", "ticker", outcome.alias("outcome"), "price_close", "rsi", "revenue",
                    "net_income"))


def screen_outcomes(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Why each stock is or isn't on the screen, from the stored tables.

    A store that has no tables yet is filled first.
    """
    store = TableStore(spark, store_root or job_dir(spark, "screen_outcomes"))
    if not store.has("stock_data"):
        publish_database(store, spark, tables_dir, read_master(spark, tables_dir))
    return outcomes(store)
