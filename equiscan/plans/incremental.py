"""Incremental maintenance of the stored price and income tables.

Beside the published tables, the loads keep what an exact update needs:

- ``price_series``: the winning delivery per (stock_id, price_date), with its
  ``fetched_at`` and ``batch_id`` and the unrounded prices;
- ``price_state``: per stock, what its indicators need to go on from its last bar;
- ``statement_columns``: per statement column (``source_seq``) the partial
  maxima of revenue and net income seen so far.

A new bar extends its stock's indicators from the stored state.  Only a stock with a
corrected or late bar is replayed from its history, since such a bar changes every later
RSI.  Of the stored tables, only months with changed rows are written again.  The result
is exactly what a full reload over all rows gives, whatever the split.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators.dedupe import first_statement, latest_bar
from equiscan.operators.ranking import with_global_rank
from equiscan.operators.spreading import spread, tasks_for
from equiscan.operators.state import extend_series, state_after
from equiscan.plans.income import INCOME_KEY, read_statements, statement_columns
from equiscan.plans.prices import FILE_ORDER, price_series, to_stock_data
from equiscan.plans.tables import freeze
from equiscan.schemas import STOCK_INCOME_DATA, conform_to_schema
from equiscan.sources.landed import PRICE_START
from equiscan.store import TableStore, TableWrite, month_of

PRICE_KEY = ["stock_id", "price_date"]
PRICES = ["price_close", "price_high", "price_low"]
SERIES = [*PRICE_KEY, "batch_id", "fetched_at", *PRICES]
MAX_INCOME_ID = "max_income_id"


def months_in(rows: DataFrame, date: str) -> list[str]:
    """The months of a date column: a few a year, however many rows there are."""
    return sorted(r[0] for r in rows.where(F.col(date).isNotNull()).select(month_of(date)).distinct().collect())


# ---------------------------------------------------------------- prices


def publish_price_tables(store: TableStore, series: DataFrame, marks: dict | None = None) -> int:
    """Publish ``price_series``, ``stock_data`` and ``price_state`` computed from whole series."""
    extended = extend_series(series).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store.publish({
            "price_series": TableWrite(extended.select(*SERIES), by_month="price_date"),
            "stock_data": TableWrite(to_stock_data(extended, flag_duplicates=True), PRICE_KEY, "price_date",
                                     sort_by=FILE_ORDER),
            "price_state": state_after(extended)}, marks=marks)
    finally:
        extended.unpersist()


def _changed(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Bars that are new, or whose prices are no longer those stored."""
    old = stored.select(*PRICE_KEY, F.struct(*PRICES).alias("_old"))
    return (merged.join(old, PRICE_KEY, "left")
            .where(F.col("_old").isNull() | ~F.struct(*PRICES).eqNullSafe(F.col("_old"))).drop("_old"))


def price_merge_writes(store: TableStore, new_rows: DataFrame, master: DataFrame,
                       start: dt.date = PRICE_START) -> dict[str, TableWrite]:
    """The writes that merge newly landed bars; none if no bar is of a known stock."""
    incoming = freeze(price_series(new_rows, master, start).select(*SERIES))
    months = months_in(incoming, "price_date")
    if not months:
        return {}
    # Bars of stocks without new ones are copied as they are.  Lists of stocks are short: sent to every task.
    stocks = F.broadcast(freeze(incoming.select("stock_id").distinct()))
    stored = store.read("price_series", months)
    touched, others = (stored.join(stocks, "stock_id", how) for how in ("left_semi", "left_anti"))
    both = touched.unionByName(incoming)
    merged = latest_bar(spread(both, tasks_for(both), *PRICE_KEY), PRICE_KEY).select(*SERIES)
    writes = {"price_series": TableWrite(others.unionByName(merged), None, "price_date", months)}
    changed = freeze(_changed(touched, merged))
    since = freeze(changed.groupBy("stock_id").agg(F.min("price_date").alias("_since")))
    if since.isEmpty():
        return writes

    state, since = store.read("price_state"), F.broadcast(since)
    replayed = F.broadcast(freeze(replayed_stocks(state, since)))
    history = store.read("price_series").join(replayed, "stock_id", "left_semi")
    corrected = changed.join(replayed, "stock_id", "left_semi").select(*PRICE_KEY)
    unchanged = spread(history, tasks_for(history), *PRICE_KEY).join(corrected, PRICE_KEY, "left_anti")
    bars = spread(unchanged.unionByName(changed), tasks_for(history.unionByName(changed)), "stock_id")
    extended = freeze(extend_series(bars, state.join(replayed, "stock_id", "left_anti")))
    new = to_stock_data(extended.join(since, "stock_id").where("price_date >= _since"))
    months = months_in(new, "price_date")
    kept = (store.read("stock_data", months).join(since, "stock_id", "left")
            .where(F.col("_since").isNull() | (F.col("price_date") < F.col("_since"))).drop("_since"))
    return writes | {
        "stock_data": TableWrite(kept.unionByName(new), PRICE_KEY, "price_date", months, sort_by=FILE_ORDER),
        "price_state": TableWrite(state.join(since, "stock_id", "left_anti").unionByName(state_after(extended)))}


def replayed_stocks(state: DataFrame, since: DataFrame) -> DataFrame:
    """Stocks with a changed bar that isn't later than their last one."""
    return since.join(state, "stock_id").where("_since <= last_date").select("stock_id")


def merge_price_rows(store: TableStore, new_rows: DataFrame, master: DataFrame,
                     start: dt.date = PRICE_START, marks: dict | None = None) -> list[str]:
    """Merge newly landed bars into the published price tables.

    Returns the months of ``stock_data`` that were written again.
    """
    writes = price_merge_writes(store, new_rows, master, start)
    if writes or marks:
        store.publish(writes, marks=marks)
    return writes["stock_data"].months if "stock_data" in writes else []


# ---------------------------------------------------------------- income


def merge_columns(columns: DataFrame) -> DataFrame:
    """Combine partial statement columns: one row per ``source_seq``."""
    return (columns.groupBy("source_seq")
            .agg(F.min("stock_id").alias("stock_id"), F.min("period_type").alias("period_type"),
                 F.min("period_end").alias("period_end"), F.max("revenue").alias("revenue"),
                 F.max("net_income").alias("net_income")))


def income_writes(columns: DataFrame, income: DataFrame, months: list[str] | None = None) -> dict[str, TableWrite]:
    """Writes of the income tables, by the month that a fiscal period ends in."""
    return {"statement_columns": TableWrite(columns, None, "period_end", months),
            "stock_income_data": TableWrite(income, INCOME_KEY, "period_end", months)}


def publish_income_tables(store: TableStore, columns: DataFrame, marks: dict | None = None) -> int:
    """Publish ``statement_columns`` and ``stock_income_data`` (ids = source_seq)."""
    columns = columns.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = first_statement(columns, INCOME_KEY).withColumn("id", F.col("source_seq"))
        income = conform_to_schema(kept, STOCK_INCOME_DATA, INCOME_KEY)
        max_id = columns.agg(F.max("source_seq")).first()[0] or 0
        return store.publish(income_writes(columns, income), marks={MAX_INCOME_ID: int(max_id), **(marks or {})})
    finally:
        columns.unpersist()


def income_merge_writes(store: TableStore, new_items: DataFrame, master: DataFrame
                        ) -> tuple[dict[str, TableWrite], dict]:
    """The writes that upsert new statement line items, and the marks that go with them."""
    incoming = freeze(statement_columns(read_statements(store.spark, "", master, new_items).rows))
    months = months_in(incoming, "period_end")
    if not months:
        return {}, {}
    stored = store.read("statement_columns", months)
    columns = freeze(merge_columns(stored.unionByName(incoming.select(*stored.columns))))
    ids = store.read("stock_income_data", months).select(*INCOME_KEY, "id")
    with_ids = freeze(first_statement(columns, INCOME_KEY).join(ids, INCOME_KEY, "left"))
    new_keys = with_ids.where("id IS NULL").drop("id")
    base = int(store.mark(MAX_INCOME_ID, 0) or 0)
    ranked = with_global_rank(new_keys, [F.col(c).asc() for c in INCOME_KEY], "_rank", materialize=False)
    assigned = ranked.withColumn("id", F.lit(base) + F.col("_rank")).drop("_rank")
    income = conform_to_schema(
        with_ids.where("id IS NOT NULL").unionByName(assigned.select(*with_ids.columns)),
        STOCK_INCOME_DATA, INCOME_KEY)
    return income_writes(columns, income, months), {MAX_INCOME_ID: base + new_keys.count()}


def merge_income_rows(store: TableStore, new_items: DataFrame, master: DataFrame,
                      marks: dict | None = None) -> list[str]:
    """Upsert newly landed statement line items into the published income tables.

    Amounts follow the full-load rule over all rows seen; a stored key keeps
    its id and a new key gets an id above the largest id ever assigned.  Returns the
    months of fiscal period ends that were written again.
    """
    writes, id_marks = income_merge_writes(store, new_items, master)
    if writes or marks:
        store.publish(writes, marks={**id_marks, **(marks or {})})
    return writes["stock_income_data"].months if writes else []
