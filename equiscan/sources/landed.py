"""Readers for the landed tables: declared schemas, NaN cleaning, universe filter."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import schemas
from equiscan.functions import nan_to_null, normalize_ticker, trim_ws
from equiscan.session import table_path

LANDED_SCHEMAS = {
    "price_bars": schemas.PRICE_BARS,
    "income_statements": schemas.INCOME_STATEMENTS,
    "stock_master": schemas.STOCKS_MASTER,
    "security_listings": schemas.SECURITY_LISTINGS,
    "fetch_log": schemas.FETCH_LOG,
    "index_pages": schemas.INDEX_PAGES,
}

# First day of price history the loads keep.
PRICE_START = dt.date(2023, 1, 1)

PRICE_COLUMNS = ("price_open", "price_high", "price_low", "price_close")


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (never an inferred one)."""
    schema = LANDED_SCHEMAS[name]
    if name == "stock_master":
        # Stored NOT NULL columns arrive as nullable Parquet fields.
        schema = schemas.T.StructType([
            schemas.T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "stock_master")


def master_keys(master: DataFrame) -> DataFrame:
    """(ticker, stock_id) of the master, the join side of ticker resolution."""
    return master.select("ticker", "stock_id").where(F.col("ticker").isNotNull())


def clean_prices(bars: DataFrame) -> DataFrame:
    """Normalise tickers and turn NaN prices into NULL."""
    return bars.withColumns({
        "ticker": normalize_ticker("ticker"),
        **{c: nan_to_null(c) for c in PRICE_COLUMNS if c in bars.columns},
    })


def read_price_bars(spark: SparkSession, tables_dir: str, master: DataFrame | None = None,
                    start: dt.date = PRICE_START) -> DataFrame:
    """Landed bars of the known universe from ``start``, NaN as NULL, repeats kept.

    The date filter and the column selection reach the Parquet scan; the
    master join is planned as a broadcast when the master is small and as a
    sort-merge join otherwise.
    """
    master = read_master(spark, tables_dir) if master is None else master
    bars = read_landed(spark, tables_dir, "price_bars").where(F.col("price_date") >= F.lit(start))
    bars = clean_prices(bars)
    return (bars.join(master_keys(master), "ticker", "inner")
            .select("stock_id", "ticker", "price_date", "batch_id", "fetched_at",
                    *PRICE_COLUMNS, "volume"))


def parse_period_end(col) -> tuple:
    """(period_date, has_time) of a period-end text.

    The date is the first ten characters of the trimmed text read as
    YYYY-MM-DD (NULL if that is not a calendar date); a longer text carries a
    time of day, which never moves the date.
    """
    text = trim_ws(col)
    head = F.substring(text, 1, 10)
    date = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))
    return date, F.length(text) > 10


@dataclass
class StatementRead:
    """Result of reading landed statements: loadable rows and set-aside rows."""

    rows: DataFrame
    quarantine: DataFrame
    failed_tickers: DataFrame


def read_income_statements(spark: SparkSession, tables_dir: str,
                           master: DataFrame | None = None) -> StatementRead:
    """Statement line items of known tickers with parsed period ends.

    Rows whose period end does not parse go to ``quarantine``; rows of
    tickers unknown to the master are dropped.  ``failed_tickers`` lists the
    tickers whose latest statement fetch failed, from the fetch log.
    """
    from equiscan.operators.quality import failed_tickers

    master = read_master(spark, tables_dir) if master is None else master
    raw = read_landed(spark, tables_dir, "income_statements")
    date, _ = parse_period_end("period_end")
    known = (raw.withColumns({"ticker": normalize_ticker("ticker"),
                              "value": nan_to_null("value"),
                              "period_date": date})
             .join(F.broadcast(master_keys(master)), "ticker", "inner"))
    rows = (known.where(F.col("period_date").isNotNull())
            .select("stock_id", "ticker", "period_type",
                    F.col("period_date").alias("period_end"),
                    "line_item", "value", "source_seq", "batch_id"))
    quarantine = (known.where(F.col("period_date").isNull())
                  .withColumn("reason", F.lit("unparsable_period_end"))
                  .drop("period_date"))
    log = read_landed(spark, tables_dir, "fetch_log")
    failed = failed_tickers(log).where(F.col("feed") == "statements")
    return StatementRead(rows, quarantine, failed)
