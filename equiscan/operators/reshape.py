"""Reshaping: statement line items to periods, wide price frames to long bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.functions import nan_to_null

# Statement line items the income table keeps, by exact name.
REVENUE_ITEM = "Total Revenue"
NET_INCOME_ITEM = "Net Income"


def line_item_value(name: str, item: str = "line_item", value: str = "value"):
    """Largest non-NULL value of one line item in a group; NaN counts as missing."""
    return F.max(F.when(F.col(item) == F.lit(name), nan_to_null(value)))


def statement_transpose(items: DataFrame, keys: tuple[str, ...] = ("source_seq",),
                        carry: tuple[str, ...] = ("ticker", "period_type", "period_end")
                        ) -> DataFrame:
    """One row per statement column with its revenue and net income.

    A statement column is one ``source_seq``; the line items become the
    ``revenue`` and ``net_income`` columns.  A column holding neither item
    still gives a row, with two NULLs.  ``carry`` columns are constant within
    a column and are kept (their smallest value if a copy disagrees).
    """
    return (items.groupBy(*keys)
            .agg(*[F.min(c).alias(c) for c in carry],
                 line_item_value(REVENUE_ITEM).alias("revenue"),
                 line_item_value(NET_INCOME_ITEM).alias("net_income")))


def prices_wide_to_long(wide: DataFrame, date_col: str = "Date",
                        id_cols: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Unpivot a download frame with one ``struct<Close, High, Low>`` per ticker.

    Every struct column becomes rows of (ticker, price_date, close, high,
    low); a NULL struct gives a padding row with three NULL prices, which is
    kept.  NaN becomes NULL.  Columns are addressed by position, so tickers
    that differ only in case or surrounding spaces stay separate.
    """
    fields = wide.schema.fields
    ids = [*id_cols, date_col]
    safe = [f"_w{i}" for i in range(len(fields))]
    renamed = wide.toDF(*safe)
    by_name = {f.name: s for f, s in zip(fields, safe)}
    tickers = [(s, f.name) for f, s in zip(fields, safe)
               if isinstance(f.dataType, T.StructType) and f.name not in ids]
    id_safe = [by_name[c] for c in ids]
    if not tickers:
        schema = T.StructType([*(wide.schema[c] for c in ids),
                               T.StructField("ticker", T.StringType()),
                               T.StructField("price_date", T.DateType()),
                               *(T.StructField(c, T.DoubleType())
                                 for c in ("price_close", "price_high", "price_low"))])
        return wide.sparkSession.createDataFrame([], schema).drop(date_col)
    bars = renamed.select(*id_safe, *[F.struct(
        F.col(f"{s}.Close").cast("double").alias("Close"),
        F.col(f"{s}.High").cast("double").alias("High"),
        F.col(f"{s}.Low").cast("double").alias("Low")).alias(s) for s, _ in tickers])
    long = bars.unpivot(id_safe, [s for s, _ in tickers], "_col", "bar")
    names = F.create_map(*[x for s, t in tickers for x in (F.lit(s), F.lit(t))])
    return long.select(*[F.col(by_name[c]).alias(c) for c in id_cols],
                       names[F.col("_col")].alias("ticker"),
                       F.to_date(F.col(by_name[date_col])).alias("price_date"),
                       nan_to_null("bar.Close").alias("price_close"),
                       nan_to_null("bar.High").alias("price_high"),
                       nan_to_null("bar.Low").alias("price_low"))
