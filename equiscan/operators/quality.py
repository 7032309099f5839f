"""Data quality: incomplete stocks, key and column checks, fetch-log reports.

Every check is an aggregate or an anti-join: the result is computed where
the data lives and only the (small) list of offending keys comes back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions import nan_to_null, normalize_ticker
from equiscan.schemas import TEXT_LIMITS
from equiscan.sources.landed import PRICE_COLUMNS, PRICE_START, master_keys

AS_OF = dt.date(2026, 4, 20)
PERIOD_END = dt.date(2025, 12, 31)
INCOMPLETE_PERIOD_TYPES = ("annual", "quarterly")
# RSI at or below which a stock counts as oversold for alerts.
MAX_RSI_ALERT = 30
# Sizes from which prices and statement amounts do not fit their stored types.
PRICE_LIMIT = 1e14
AMOUNT_LIMIT = 1e18


# ---------------------------------------------------------------- incomplete data


def missing_high_stocks(stock_data: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Stocks with a stored bar on ``as_of`` whose 52-week high is NULL."""
    return (stock_data.where((F.col("price_date") == F.lit(as_of))
                             & F.col("week_52_high").isNull())
            .select("stock_id").distinct())


def _zero_or_null(c: Column) -> Column:
    return c.isNull() | (c == 0)


def too_large(limit: float, *columns: str) -> Column:
    """True where a column holds a number too large to store; infinity is, NaN is not."""
    hits = [F.coalesce(~F.isnan(c) & (F.abs(F.col(c)) >= F.lit(limit)), F.lit(False)) for c in columns]
    return reduce(or_, hits)


def incomplete_period(period_end: dt.date = PERIOD_END,
                      period_types: tuple[str, ...] = INCOMPLETE_PERIOD_TYPES) -> Column:
    """True for an income row at ``period_end`` with zero or missing amounts."""
    return ((F.col("period_end") == F.lit(period_end))
            & F.col("period_type").isin(*period_types)
            & (_zero_or_null(F.col("revenue")) | _zero_or_null(F.col("net_income"))))


def incomplete_income_periods(income: DataFrame, period_end: dt.date = PERIOD_END,
                              period_types: tuple[str, ...] = INCOMPLETE_PERIOD_TYPES
                              ) -> DataFrame:
    """Income rows at ``period_end`` with zero or missing revenue or net income."""
    return (income.where(incomplete_period(period_end, period_types))
            .select("stock_id", "period_type", "period_end", "revenue", "net_income"))


def incomplete_stocks(stock_data: DataFrame, income: DataFrame, as_of: dt.date = AS_OF,
                      period_end: dt.date = PERIOD_END) -> DataFrame:
    """Distinct stock ids failing either completeness rule.

    A stock with no bar on ``as_of`` is not caught by the price rule, and a
    bad quarter catches a stock even when its year is good.
    """
    by_price = missing_high_stocks(stock_data, as_of)
    by_income = incomplete_income_periods(income, period_end).select("stock_id")
    return by_price.union(by_income).distinct()


def purge(table: DataFrame, bad_keys: DataFrame, key: str = "stock_id") -> DataFrame:
    """Rows of ``table`` whose key is not in ``bad_keys`` (an anti-join)."""
    return table.join(bad_keys.select(key), key, "left_anti")


# ---------------------------------------------------------------- key checks


def _key_text(cols: list[str]) -> Column:
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if c.endswith("date") or c == "period_end"
             else F.col(c).cast("string") for c in cols]
    return F.concat_ws("|", *parts)


def duplicate_keys(df: DataFrame, table: str, key: list[str],
                   count_col: Column | None = None) -> DataFrame:
    """Key values held by more than one row (or ``count_col`` units)."""
    occurrences = (count_col if count_col is not None else F.count(F.lit(1))).alias("occurrences")
    return (df.groupBy(*key).agg(occurrences)
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                    _key_text(key).alias("key_value"),
                    F.col("occurrences").cast("bigint").alias("occurrences")))


def check_unique_keys(master: DataFrame, price_rows: DataFrame,
                      statement_rows: DataFrame) -> DataFrame:
    """Duplicates of every declared key in the rows the loads would write.

    ``price_rows`` are the landed bars of the universe (repeats kept) and
    ``statement_rows`` the landed line items; a statement key counts its
    distinct statement columns (``source_seq``).
    """
    return (duplicate_keys(master, "stock_master", ["stock_id"])
            .unionByName(duplicate_keys(master, "stock_master", ["ticker"]))
            .unionByName(duplicate_keys(price_rows, "stock_data", ["stock_id", "price_date"]))
            .unionByName(duplicate_keys(statement_rows, "stock_income_data",
                                        ["stock_id", "period_type", "period_end"],
                                        F.count_distinct("source_seq"))))


def unmatched_tickers(rows: DataFrame, master: DataFrame, table: str) -> DataFrame:
    """Normalised tickers of landed rows without a master row, with row counts."""
    norm = rows.select(normalize_ticker("ticker").alias("ticker"))
    return (norm.join(master_keys(master).select("ticker"), "ticker", "left_anti")
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "ticker", "rows"))


def check_foreign_keys(price_bars: DataFrame, statements: DataFrame,
                       master: DataFrame) -> DataFrame:
    """Landed price and statement rows whose ticker has no master row."""
    return (unmatched_tickers(price_bars, master, "price_bars")
            .unionByName(unmatched_tickers(statements, master, "income_statements")))


def _rules_to_rows(agg_row: DataFrame, rules: list[str]) -> DataFrame:
    return agg_row.unpivot([], rules, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations"))


def check_column_rules(master: DataFrame, price_bars: DataFrame) -> DataFrame:
    """One row per declared column rule with its number of offending rows."""
    master_rules = {
        "stock_id_null": F.col("stock_id").isNull(),
        "ticker_null": F.col("ticker").isNull(),
        "sp500_flag_null": F.col("sp500_flag").isNull(),
        **{f"{col}_too_long": F.length(col) > limit for col, limit in TEXT_LIMITS.items()},
    }
    m = master.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                     for name, cond in master_rules.items()])
    over = F.lit(False)
    for c in PRICE_COLUMNS:
        v = nan_to_null(c)
        over = over | F.coalesce(F.abs(v) >= F.lit(PRICE_LIMIT), F.lit(False))
    p = price_bars.agg(F.count_if(over).alias("price_overflow"))
    return (_rules_to_rows(m, list(master_rules))
            .unionByName(_rules_to_rows(p, ["price_overflow"])))


# ---------------------------------------------------------------- fetch log


def latest_attempts(log: DataFrame, order: str = "attempt") -> DataFrame:
    """The latest attempt per (feed, normalised ticker), with the attempt count.

    ``order="attempt"``: largest attempt, then latest ``started_at``.
    ``order="started_at"``: latest ``started_at``, then largest attempt.
    """
    keys = ((F.col("attempt"), F.col("started_at")) if order == "attempt"
            else (F.col("started_at"), F.col("attempt")))
    last = F.max(F.struct(keys[0].alias("k1"), keys[1].alias("k2"),
                          F.col("status").alias("status"),
                          F.col("error_message").alias("error_message"))).alias("_last")
    return (log.withColumn("ticker", normalize_ticker("ticker"))
            .groupBy("feed", "ticker")
            .agg(last, F.count(F.lit(1)).cast("int").alias("attempts"))
            .select("feed", "ticker", "attempts", F.col("_last.status").alias("status"),
                    F.col("_last.error_message").alias("error_message")))


def failed_tickers(log: DataFrame) -> DataFrame:
    """(feed, ticker) whose latest attempt failed, with the provider's error text."""
    return (latest_attempts(log).where(F.col("status") == "failed")
            .select("feed", "ticker", "attempts", "error_message"))


def tickers_to_resume(master: DataFrame, log: DataFrame, feed: str) -> DataFrame:
    """Master stocks without a finished ('ok' or 'empty') attempt for ``feed``.

    These are the never attempted, the failed on every attempt and those left
    in a stopped batch.  ``last_status`` is the status of the latest started
    attempt (ties by larger attempt), NULL if none or stopped.
    """
    feed_log = log.where(F.col("feed") == feed)
    done = (feed_log.where(F.col("status").isin("ok", "empty"))
            .select(normalize_ticker("ticker").alias("ticker")))
    last = latest_attempts(feed_log, order="started_at").select("ticker", "attempts", "status")
    return (master.select("stock_id", "ticker")
            .join(done, "ticker", "left_anti")
            .join(last, "ticker", "left")
            .select(F.col("stock_id").cast("bigint"), "ticker",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
                    F.col("status").alias("last_status")))


# ---------------------------------------------------------------- series coverage


def series_summary(series: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per stock: first and last bar date, bars, missing closes, bar on ``as_of``."""
    return series.groupBy("stock_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("price_close").isNull()).alias("missing_close"),
        F.max(F.col("price_date") == F.lit(as_of)).alias("has_as_of"))


def longest_missing_run(series: DataFrame) -> DataFrame:
    """Most consecutive bars with a NULL close per stock (gaps and islands)."""
    w = Window.partitionBy("stock_id").orderBy("price_date")
    missing = F.col("price_close").isNull()
    flagged = series.select("stock_id", "price_date", missing.alias("_miss"),
                            F.row_number().over(w).alias("_pos"))
    w_miss = Window.partitionBy("stock_id", "_miss").orderBy("price_date")
    runs = (flagged.withColumn("_run", F.col("_pos") - F.row_number().over(w_miss))
            .where(F.col("_miss"))
            .groupBy("stock_id", "_run").agg(F.count(F.lit(1)).alias("_len")))
    return runs.groupBy("stock_id").agg(F.max("_len").cast("int").alias("longest_gap"))


def bar_coverage(series: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    summary = series_summary(series, as_of)
    gaps = longest_missing_run(series)
    return (summary.join(gaps, "stock_id", "left")
            .select(F.col("stock_id").cast("bigint"), "first_date", "last_date",
                    F.col("bars").cast("bigint"), F.col("missing_close").cast("bigint"),
                    F.coalesce("longest_gap", F.lit(0)).cast("int").alias("longest_gap"),
                    "has_as_of"))


def stocks_without_bars(master: DataFrame, series: DataFrame,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Master stocks with no series bar on ``as_of``, with their bar count and last date."""
    summary = series_summary(series, as_of).select("stock_id", "bars", "last_date", "has_as_of")
    return (master.select("stock_id", "ticker").join(summary, "stock_id", "left")
            .where(~F.coalesce(F.col("has_as_of"), F.lit(False)))
            .select(F.col("stock_id").cast("bigint"), "ticker",
                    F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"), "last_date"))


# ---------------------------------------------------------------- landed bars


def duplicate_bar_report(raw_bars: DataFrame) -> DataFrame:
    """(batch_id, ticker as given, price_date) landed more than once in a batch.

    ``identical`` is true when every copy is equal in every column; NULL
    equals NULL and NaN equals NaN.
    """
    row = F.struct(*[F.col(c) for c in raw_bars.columns])
    return (raw_bars.groupBy("batch_id", "ticker", "price_date")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("batch_id", "ticker", "price_date", F.col("copies").cast("bigint"),
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


VALIDATION_RULES = ("unknown_ticker", "before_start", "after_as_of", "no_prices",
                    "high_below_low", "close_outside_range", "non_positive")


def validate_price_bars(raw_bars: DataFrame, master: DataFrame, start: dt.date = PRICE_START,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Every landed bar that breaks a rule, with the first broken rule as reason."""
    keys = master_keys(master).select("ticker", F.lit(True).alias("_known"))
    bars = (raw_bars.withColumn("_norm", normalize_ticker("ticker"))
            .join(keys.withColumnRenamed("ticker", "_norm"), "_norm", "left"))
    o, h, l, c = (nan_to_null(x) for x in PRICE_COLUMNS)
    reason = (F.when(F.col("_known").isNull(), "unknown_ticker")
              .when(F.col("price_date") < F.lit(start), "before_start")
              .when(F.col("price_date") > F.lit(as_of), "after_as_of")
              .when(c.isNull() & h.isNull() & l.isNull(), "no_prices")
              .when(h.isNotNull() & l.isNotNull() & (h < l), "high_below_low")
              .when(c.isNotNull() & h.isNotNull() & l.isNotNull() & ((c < l) | (c > h)),
                    "close_outside_range")
              .when(F.coalesce(o <= 0, F.lit(False)) | F.coalesce(h <= 0, F.lit(False))
                    | F.coalesce(l <= 0, F.lit(False)) | F.coalesce(c <= 0, F.lit(False)),
                    "non_positive"))
    return (bars.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch_id", "ticker", "price_date", "reason"))
