"""Income ingestion: landed statement line items to ``stock_income_data``.

Plan: scan -> ticker normalisation, NaN cleaning and period-end parsing ->
broadcast join to the master's keys -> conditional aggregate per
statement column (``source_seq``) with a map-side partial step -> first
column per (stock_id, period_type, period_end) -> rounding -> write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.operators.dedupe import dedupe_income as dedupe_transposed
from equiscan.operators.dedupe import first_statement
from equiscan.operators.quality import AMOUNT_LIMIT, too_large
from equiscan.operators.reshape import NET_INCOME_ITEM, REVENUE_ITEM
from equiscan.operators.reshape import statement_transpose as transpose
from equiscan.operators.spreading import spread, tasks_for
from equiscan.schemas import REQUIRED_COLUMNS, STOCK_INCOME_DATA, conform_to_schema
from equiscan.session import job_dir
from equiscan.sources.landed import (
    StatementRead, parse_period_end, read_income_statements, read_landed, read_master)
from equiscan.store import TableStore

INCOME_KEY = ["stock_id", "period_type", "period_end"]


def statement_columns(items: DataFrame) -> DataFrame:
    """One row per statement column of known stocks with revenue and net income.

    Revenue or net income too large to store counts as not landed.
    """
    set_aside = F.col("line_item").isin(REVENUE_ITEM, NET_INCOME_ITEM) & too_large(AMOUNT_LIMIT, "value")
    return transpose(items.where(~F.coalesce(set_aside, F.lit(False))), keys=("source_seq",), carry=("stock_id", "period_type", "period_end"))


def income_rows(columns: DataFrame) -> DataFrame:
    """``stock_income_data`` rows from statement columns.

    The column with the smallest ``source_seq`` wins per key, even when its
    amounts are NULL.  ``source_seq`` identifies the kept column uniquely and
    is positive, so it serves as the row id without a global numbering pass.
    """
    kept = first_statement(columns, INCOME_KEY).withColumn("id", F.col("source_seq"))
    return conform_to_schema(kept, STOCK_INCOME_DATA, REQUIRED_COLUMNS["stock_income_data"])


def compute_income_data(spark: SparkSession, tables_dir: str,
                        master: DataFrame | None = None,
                        raw_items: DataFrame | None = None) -> DataFrame:
    """``stock_income_data`` computed from the landed statements (not written)."""
    read = read_statements(spark, tables_dir, master, raw_items)
    tasks = tasks_for(read_landed(spark, tables_dir, "income_statements") if raw_items is None else raw_items)
    columns = statement_columns(spread(read.rows, tasks, "source_seq"))
    return income_rows(spread(columns, tasks, "stock_id"))


def read_statements(spark: SparkSession, tables_dir: str, master: DataFrame | None = None,
                    raw_items: DataFrame | None = None) -> StatementRead:
    if raw_items is None:
        return read_income_statements(spark, tables_dir, master)
    from equiscan.functions import nan_to_null, normalize_ticker
    from equiscan.sources.landed import master_keys

    master = read_master(spark, tables_dir) if master is None else master
    date, _ = parse_period_end("period_end")
    known = (raw_items.withColumns({"ticker": normalize_ticker("ticker"),
                                    "value": nan_to_null("value"), "_date": date})
             .join(F.broadcast(master_keys(master)), "ticker", "inner"))
    rows = (known.where(F.col("_date").isNotNull())
            .select("stock_id", "ticker", "period_type", F.col("_date").alias("period_end"),
                    "line_item", "value", "source_seq", "batch_id"))
    quarantine = known.where(F.col("_date").isNull()).drop("_date")
    empty = spark.createDataFrame([], "feed string, ticker string, attempts int, error_message string")
    return StatementRead(rows, quarantine, empty)


def publish_set_aside(store: TableStore, read: StatementRead) -> None:
    """Publish the failed tickers and the rows with unparsable period ends."""
    store.publish({"income_failed_tickers": read.failed_tickers, "income_quarantine": read.quarantine})


# ---------------------------------------------------------------- jobs


def income_load(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the income load and return the published ``stock_income_data``.

    The tickers whose statement fetch failed are published beside it as
    ``income_failed_tickers`` and rows with unparsable period ends as
    ``income_quarantine``; ``statement_columns`` keeps the state that later
    upserts build on.
    """
    from equiscan.plans.incremental import publish_income_tables

    store = TableStore(spark, store_root or job_dir(spark, "income_load"))
    read = read_income_statements(spark, tables_dir)
    publish_set_aside(store, read)
    publish_income_tables(store, statement_columns(read.rows))
    return store.read("stock_income_data")


def statement_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed line items as one row per statement column (no master, no dedupe)."""
    raw = read_landed(spark, tables_dir, "income_statements")
    return transpose(raw).select("source_seq", "ticker", "period_type", "period_end",
                                 "revenue", "net_income")


def dedupe_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First statement column per (ticker, period_type, period end date)."""
    raw = read_landed(spark, tables_dir, "income_statements")
    return dedupe_transposed(transpose(raw)).select(
        "ticker", "period_type", "period_end", "source_seq", "revenue", "net_income")


def parse_period_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct period-end text with its date and whether it carries a time."""
    from equiscan.sources.landed import parse_period_end as parse

    raw = read_landed(spark, tables_dir, "income_statements")
    date, has_time = parse("period_end")
    return (raw.select("period_end").distinct()
            .select("period_end", date.alias("period_date"), has_time.alias("has_time")))


def read_income_statements_job(spark: SparkSession, tables_dir: str,
                               store_root: str | None = None) -> DataFrame:
    """Loadable statement line items of known tickers with parsed period ends.

    What cannot load is published as in ``income_load``.
    """
    read = read_income_statements(spark, tables_dir)
    publish_set_aside(TableStore(spark, store_root or job_dir(spark, "read_income_statements")), read)
    return read.rows


def conform_to_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement columns fitted to ``stock_income_data`` (id assigned on write)."""
    read = read_income_statements(spark, tables_dir)
    cols = transpose(read.rows, keys=("source_seq",),
                     carry=("stock_id", "ticker", "period_type", "period_end"))
    return conform_to_schema(cols, STOCK_INCOME_DATA, REQUIRED_COLUMNS["stock_income_data"])
