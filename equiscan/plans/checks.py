"""Purge and data-quality jobs over the landed and loaded tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.functions import normalize_ticker
from equiscan.operators import quality
from equiscan.operators.dedupe import bar_versions
from equiscan.plans.income import INCOME_KEY, compute_income_data
from equiscan.plans.incremental import months_in
from equiscan.plans.prices import FILE_ORDER, compute_stock_data, load_series
from equiscan.plans.tables import StoredTables, freeze, loaded_tables
from equiscan.session import job_dir
from equiscan.sources.landed import master_keys, read_landed, read_master, read_price_bars
from equiscan.sources.landed import read_income_statements
from equiscan.store import TableStore, TableWrite

AS_OF = quality.AS_OF
PERIOD_END = quality.PERIOD_END
PURGE_ORDER = ("stock_income_data", "stock_data", "stock_master")
STATE_TABLES = ("price_series", "price_state", "statement_columns")


def incomplete_stocks(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      period_end: dt.date = PERIOD_END) -> DataFrame:
    """Stocks to exclude, frozen once in the checkpoint folder."""
    tables = loaded_tables(spark, tables_dir)
    return freeze(quality.incomplete_stocks(tables.stock_data, tables.income, as_of, period_end))


def _as_dict(tables: StoredTables) -> dict[str, DataFrame]:
    return {"stock_income_data": tables.income, "stock_data": tables.stock_data,
            "stock_master": tables.master}


def _read(store: TableStore) -> StoredTables:
    return StoredTables(store.read("stock_master"), store.read("stock_data"),
                        store.read("stock_income_data"))


def purge_store(store: TableStore, as_of: dt.date = AS_OF, period_end: dt.date = PERIOD_END,
                marks: dict | None = None) -> list[tuple[str, int, int, int]]:
    """Remove incomplete stocks from the published tables, all in one version.

    The key set is frozen first, so every anti-join sees the same keys.  The
    tables that later loads build on are purged too.  Only months in which an
    incomplete stock has rows are written again.
    """
    before = _read(store)
    counts_before = {name: df.count() for name, df in _as_dict(before).items()}
    bad = freeze(quality.incomplete_stocks(before.stock_data, before.income, as_of, period_end))
    tables, writes = store.catalog()["tables"], {}
    for name in (*PURGE_ORDER, *STATE_TABLES):
        if name not in tables:
            continue
        by_month, months = tables[name].get("by_month"), None
        if by_month:
            # Months without an incomplete stock keep their files.
            months = months_in(store.read(name).join(bad, "stock_id", "left_semi"), by_month)
            if not months:
                continue
        # Removing rows cannot repeat a key, so the rewrite is not key-checked again.
        writes[name] = TableWrite(quality.purge(store.read(name, months), bad), None, by_month, months,
                                  sort_by=tables[name].get("sort_by"))
    store.publish(writes, marks=marks)
    now = _read(store)
    counts_after = {name: df.count() for name, df in _as_dict(now).items()}
    return [(name, counts_before[name], counts_before[name] - counts_after[name],
             counts_after[name]) for name in PURGE_ORDER]


def purge_incomplete_stocks(spark: SparkSession, tables_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Load the three tables, purge incomplete stocks together, report the counts."""
    store = TableStore(spark, store_root or job_dir(spark, "purge"))
    master = read_master(spark, tables_dir)
    store.publish({
        "stock_master": TableWrite(master, ["stock_id"]),
        "stock_data": TableWrite(compute_stock_data(spark, tables_dir, master, flag_duplicates=True),
                                 ["stock_id", "price_date"], "price_date", sort_by=FILE_ORDER),
        "stock_income_data": TableWrite(compute_income_data(spark, tables_dir, master), INCOME_KEY, "period_end")})
    rows = purge_store(store)
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates of the declared keys in the rows the loads would write."""
    master = read_master(spark, tables_dir)
    return quality.check_unique_keys(master, read_price_bars(spark, tables_dir, master),
                                     read_income_statements(spark, tables_dir, master).rows)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose ticker has no master row."""
    return quality.check_foreign_keys(read_landed(spark, tables_dir, "price_bars"),
                                      read_landed(spark, tables_dir, "income_statements"),
                                      read_master(spark, tables_dir))


def check_column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared column rules, one row per rule."""
    return quality.check_column_rules(read_master(spark, tables_dir),
                                      read_landed(spark, tables_dir, "price_bars"))


def failed_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose latest fetch attempt failed, per feed."""
    return quality.failed_tickers(read_landed(spark, tables_dir, "fetch_log"))


def stocks_without_bars(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Master stocks without a bar on ``as_of``, with their latest bar."""
    master = read_master(spark, tables_dir)
    return quality.stocks_without_bars(master, load_series(spark, tables_dir, master), as_of)


def bar_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Span, bar count and missing closes of each stock's series."""
    return quality.bar_coverage(load_series(spark, tables_dir), as_of)


def late_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered with different closes: first close seen and final close kept."""
    return (bar_versions(read_landed(spark, tables_dir, "price_bars"))
            .where(F.col("versions") >= 2))


def duplicate_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars landed more than once within a batch and whether the copies agree."""
    return quality.duplicate_bar_report(read_landed(spark, tables_dir, "price_bars"))


def validate_price_bars(spark: SparkSession, tables_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Flag landed bars that break a rule and write them to a quarantine table."""
    flagged = quality.validate_price_bars(read_landed(spark, tables_dir, "price_bars"),
                                          read_master(spark, tables_dir))
    store = TableStore(spark, store_root or job_dir(spark, "validate_price_bars"))
    store.publish({"price_bars_quarantine": flagged})
    return store.read("price_bars_quarantine")


def resolve_stock_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw ticker text in the landed bars with its master id and row count."""
    texts = (read_landed(spark, tables_dir, "price_bars")
             .groupBy(F.col("ticker").alias("raw_ticker"))
             .agg(F.count(F.lit(1)).alias("bars")))
    keys = master_keys(read_master(spark, tables_dir))
    return (texts.withColumn("ticker", normalize_ticker("raw_ticker"))
            .join(keys, "ticker", "left")
            .select("raw_ticker", F.col("stock_id").cast("bigint"), "bars"))


def audit(master: DataFrame, log: DataFrame, feed: str, table: DataFrame) -> DataFrame:
    """Load report of one feed: coverage of the universe, failures, never attempted."""
    loaded_ids = table.select("stock_id").distinct().withColumn("_loaded", F.lit(True))
    feed_log = log.where(F.col("feed") == feed)
    latest = quality.latest_attempts(feed_log).select("ticker", "status")
    attempted = (feed_log.select(normalize_ticker("ticker").alias("ticker")).distinct()
                 .withColumn("_attempted", F.lit(True)))
    per_stock = (master.select("stock_id", "ticker")
                 .join(loaded_ids, "stock_id", "left")
                 .join(latest, "ticker", "left")
                 .join(attempted, "ticker", "left"))
    stats = per_stock.agg(
        F.count(F.lit(1)).alias("universe"),
        F.count_if(F.col("_loaded").isNotNull()).alias("loaded"),
        F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("failed"),
        F.count_if(F.col("_attempted").isNull()).alias("never_attempted"))
    rows = table.agg(F.count(F.lit(1)).alias("rows_loaded"))
    return _audit_row(stats, rows, feed)


def _audit_row(stats: DataFrame, rows: DataFrame, feed: str) -> DataFrame:
    # Both sides are single-row aggregates; tag them with the feed and join on it.
    tagged_stats = stats.withColumn("feed", F.lit(feed))
    tagged_rows = rows.withColumn("feed", F.lit(feed))
    return tagged_stats.join(tagged_rows, "feed", "inner").select(
        "feed", F.col("universe").cast("bigint"), F.col("loaded").cast("bigint"),
        (F.lit(100.0) * F.col("loaded") / F.col("universe")).alias("pct_loaded"),
        F.col("rows_loaded").cast("bigint"), F.col("failed").cast("bigint"),
        F.col("never_attempted").cast("bigint"))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report per feed over the price and income loads."""
    master = read_master(spark, tables_dir)
    log = read_landed(spark, tables_dir, "fetch_log")
    prices = audit(master, log, "prices", compute_stock_data(spark, tables_dir, master))
    income = audit(master, log, "statements", compute_income_data(spark, tables_dir, master))
    return prices.unionByName(income)
