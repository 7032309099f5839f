"""Declared schemas of the landed inputs and the stored tables.

Landed tables are always read with these schemas, never inferred ones, so a
provider that changes a column type fails the read instead of silently
changing results.  ``conform_to_schema`` fits a frame to a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------- landed input

PRICE_BARS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("price_open", T.DoubleType()),
    T.StructField("price_high", T.DoubleType()),
    T.StructField("price_low", T.DoubleType()),
    T.StructField("price_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

INCOME_STATEMENTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("period_end", T.StringType()),
    T.StructField("line_item", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source_seq", T.LongType()),
])

SECURITY_LISTINGS = T.StructType([
    T.StructField("listing_file", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("market_category", T.StringType()),
    T.StructField("test_issue", T.StringType()),
    T.StructField("etf", T.StringType()),
    T.StructField("round_lot_size", T.IntegerType()),
    T.StructField("financial_status", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

# Pipe-separated exchange directory files as published by the exchange.
NASDAQ_LISTED_FILE = T.StructType([
    T.StructField("Symbol", T.StringType()),
    T.StructField("Security Name", T.StringType()),
    T.StructField("Market Category", T.StringType()),
    T.StructField("Test Issue", T.StringType()),
    T.StructField("Financial Status", T.StringType()),
    T.StructField("Round Lot Size", T.IntegerType()),
    T.StructField("ETF", T.StringType()),
    T.StructField("NextShares", T.StringType()),
])

OTHER_LISTED_FILE = T.StructType([
    T.StructField("ACT Symbol", T.StringType()),
    T.StructField("Security Name", T.StringType()),
    T.StructField("Exchange", T.StringType()),
    T.StructField("CQS Symbol", T.StringType()),
    T.StructField("ETF", T.StringType()),
    T.StructField("Round Lot Size", T.IntegerType()),
    T.StructField("Test Issue", T.StringType()),
    T.StructField("NASDAQ Symbol", T.StringType()),
])

# ---------------------------------------------------------------- stored tables

STOCKS_MASTER = T.StructType([
    T.StructField("stock_id", T.LongType(), nullable=False),
    T.StructField("ticker", T.StringType(), nullable=False),
    T.StructField("ticker_name", T.StringType()),
    T.StructField("ticker_description", T.StringType()),
    T.StructField("ticker_sector", T.StringType()),
    T.StructField("sp500_flag", T.BooleanType(), nullable=False),
])

STOCK_DATA = T.StructType([
    T.StructField("stock_id", T.LongType(), nullable=False),
    T.StructField("price_date", T.DateType(), nullable=False),
    T.StructField("price_close", T.DecimalType(18, 4)),
    T.StructField("price_high", T.DecimalType(18, 4)),
    T.StructField("price_low", T.DecimalType(18, 4)),
    T.StructField("rsi", T.DecimalType(6, 2)),
    T.StructField("week_52_high", T.DecimalType(18, 4)),
])

# ``id`` is an identity column: it is filled when rows are written, so a frame
# being fitted to this table may lack it.
STOCK_INCOME_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("stock_id", T.LongType(), nullable=False),
    T.StructField("period_type", T.StringType(), nullable=False),
    T.StructField("period_end", T.DateType(), nullable=False),
    T.StructField("revenue", T.DecimalType(20, 2)),
    T.StructField("net_income", T.DecimalType(20, 2)),
])

STORED_TABLES = {
    "stock_master": STOCKS_MASTER,
    "stock_data": STOCK_DATA,
    "stock_income_data": STOCK_INCOME_DATA,
}

# Declared keys of the stored tables (primary and unique).
TABLE_KEYS = {
    "stock_master": [["stock_id"], ["ticker"]],
    "stock_data": [["stock_id", "price_date"]],
    "stock_income_data": [["stock_id", "period_type", "period_end"]],
}

# Values of columns that a load may leave out.
DEFAULTS = {"sp500_flag": False}

# Columns a load must carry; the income load refuses a frame lacking one.
REQUIRED_COLUMNS = {
    "stock_master": ["stock_id", "ticker"],
    "stock_data": ["stock_id", "price_date"],
    "stock_income_data": ["stock_id", "period_type", "period_end"],
}

# Declared text lengths of the master (NVARCHAR limits).
TEXT_LIMITS = {"ticker": 16, "ticker_name": 255, "ticker_sector": 128}


class MissingColumnsError(ValueError):
    """A frame lacks columns that the target table requires."""


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Raise ``MissingColumnsError`` naming every required column ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def _fit(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DecimalType) and not isinstance(source, T.DecimalType):
        # Round half away from zero first; the cast alone would not round a double.
        return F.round(col.cast("double"), target.scale).cast(target)
    return col.cast(target)


def conform_to_schema(df: DataFrame, target: T.StructType,
                      required: list[str] | None = None) -> DataFrame:
    """Fit ``df`` to ``target``: same columns, order and types.

    Extra columns are dropped, absent columns are added with their declared
    default or, when nullable, as NULL, and
    doubles are rounded half away from zero to a decimal target's scale.  A
    frame lacking a required column, or an absent non-nullable one, is refused.
    """
    require_columns(df, list(required or []))
    present = {f.name: f.dataType for f in df.schema.fields}
    absent_required = [f.name for f in target.fields
                       if f.name not in present and not f.nullable and f.name not in DEFAULTS]
    if absent_required:
        raise MissingColumnsError(
            f"missing required columns: {', '.join(absent_required)}")
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(_fit(F.col(field.name), present[field.name], field.dataType)
                        .alias(field.name))
        else:
            cols.append(F.lit(DEFAULTS.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
