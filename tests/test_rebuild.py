"""The stored database set up afresh, its checks, and loads that set rows aside."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equiscan.plans.accounting import (
    recover_fetch_log, repaired_log, resume_income_load, resume_price_load)
from equiscan.plans.income import statement_columns
from equiscan.plans.prices import compute_stock_data
from equiscan.plans.rebuild import rebuild_tables, screen_outcomes
from equiscan.plans.screen import stock_screen
from equiscan.schemas import STORED_TABLES
from equiscan.sources.directories import IncompleteFileError, load_symbol_files
from equiscan.sources.landed import read_landed, read_master
from equiscan.store import PublishError, TableStore, TableWrite


def test_rebuild_replaces_everything_and_describes_it(spark, sf001, store_root):
    store = TableStore(spark, store_root)
    store.publish({"stock_data": spark.createDataFrame([(-1,)], "stock_id long")})
    rows = {(r.table_name, r.column_name): r for r in rebuild_tables(spark, sf001, store_root).collect()}
    assert len(rows) == sum(len(schema) for schema in STORED_TABLES.values())
    stocks = read_master(spark, sf001).count()
    flag = rows["stock_master", "sp500_flag"]
    assert (flag.row_count, flag.nulls, flag.zeros, flag.required) == (stocks, 0, stocks, True)
    day = rows["stock_data", "price_date"]
    assert (day.position, day.data_type, day.key_role, day.refers_to) == (2, "date", "primary", None)
    assert rows["stock_income_data", "stock_id"].refers_to == "stock_master"
    assert rows["stock_income_data", "stock_id"].key_role == "unique"
    highs = store.read("stock_data").where("week_52_high IS NULL").count()
    assert rows["stock_data", "week_52_high"].nulls == highs


def test_publish_refuses_repeated_keys_and_facts_without_a_master_row(spark, store_root):
    store = TableStore(spark, store_root)
    master = "stock_id long, ticker string"
    with pytest.raises(PublishError, match="ticker"):
        store.publish({"stock_master": TableWrite(
            spark.createDataFrame([(1, "A"), (2, "A")], master), ["stock_id"])})
    facts = TableWrite(spark.createDataFrame([(1,), (3,)], "stock_id long"), refers_to={"stock_id": "stock_master"})
    with pytest.raises(PublishError, match="stock_master"):
        store.publish({"stock_master": spark.createDataFrame([(1, "A")], master), "facts": facts})
    assert store.tables() == []


def test_listed_stocks_are_those_of_the_screen(spark, sf01):
    listed = {r.ticker for r in screen_outcomes(spark, sf01).where("outcome = 'listed'").collect()}
    assert listed == {r.ticker for r in stock_screen(spark, sf01).collect()}


def test_values_too_large_to_store_do_not_stop_a_load(spark, sf001):
    bars = read_landed(spark, sf001, "price_bars")
    master = read_master(spark, sf001)
    want = compute_stock_data(spark, sf001, master, bars)
    late = bars.limit(5).withColumns({"price_close": F.lit(1e15), "fetched_at": F.lit(dt.datetime(2030, 1, 1))})
    endless = late.withColumn("price_close", F.lit(float("inf")))
    got = compute_stock_data(spark, sf001, master, bars.unionByName(late).unionByName(endless))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    items = spark.createDataFrame(
        [(1, 7, "annual", dt.date(2025, 12, 31), "Total Revenue", 1e18),
         (1, 7, "annual", dt.date(2025, 12, 31), "Total Revenue", 5.0),
         (1, 7, "annual", dt.date(2025, 12, 31), "Net Income", float("nan"))],
        "source_seq long, stock_id long, period_type string, period_end date, line_item string, value double")
    assert [(r.revenue, r.net_income) for r in statement_columns(items).collect()] == [(5.0, None)]


def test_resumed_attempts_are_logged_once(spark, sf001, store_root):
    log = read_landed(spark, sf001, "fetch_log")
    first = resume_price_load(spark, sf001, store_root, batch_id=900).collect()
    again = resume_price_load(spark, sf001, store_root, batch_id=900).collect()
    stored = TableStore(spark, store_root).read("fetch_log")
    assert first and sorted(again) == sorted(first)
    assert stored.count() == log.count() + len(first)
    assert {r.ticker: r.attempt - 1 for r in stored.where("batch_id = 900").collect()} == {
        r.ticker: r.attempts for r in first}


@pytest.mark.parametrize("resume", [resume_price_load, resume_income_load])
def test_an_open_batch_is_taken_up_again(spark, sf001, store_root, resume):
    first = resume(spark, sf001, store_root).collect()
    logged = TableStore(spark, store_root).read("fetch_log").count()
    again = resume(spark, sf001, store_root).collect()
    assert first and sorted(again) == sorted(first)
    assert TableStore(spark, store_root).read("fetch_log").count() == logged


def test_a_repaired_log_needs_no_second_repair(spark, sf001, store_root):
    key = ["feed", "batch_id", "ticker", "attempt", "status"]
    first = recover_fetch_log(spark, sf001, store_root).select(*key).collect()
    again = recover_fetch_log(spark, sf001, store_root)
    assert sorted(again.select(*key).collect(), key=str) == sorted(first, key=str)
    assert {r.source for r in again.select("source").distinct().collect()} == {"logged"}


def test_stopped_attempts_take_the_status_of_what_landed(spark):
    day = dt.datetime(2026, 4, 20)
    log = spark.createDataFrame(
        [("prices", 1, " abc", 1, None, None, day, None), ("prices", 1, "GONE", 1, None, None, day, None)],
        "feed string, batch_id long, ticker string, attempt int, status string, error_message string,"
        "started_at timestamp, finished_at timestamp")
    landed = spark.createDataFrame(
        [("prices", 1, "ABC", "empty", day), ("prices", 3, "NEW", "ok", day), ("prices", 2, "NEW", "ok", day)],
        "feed string, batch_id long, ticker string, landed_status string, landed_at timestamp")
    got = {(r.ticker, r.batch_id): (r.attempt, r.status, r.source) for r in repaired_log(log, landed).collect()}
    assert got == {(" abc", 1): (1, "empty", "recovered"), ("GONE", 1): (1, "failed", "recovered"),
                   ("NEW", 2): (1, "ok", "added"), ("NEW", 3): (2, "ok", "added")}


def test_directory_files_load_whole_or_not_at_all(spark, tmp_path):
    # Made-up listings in the layout of the published file.
    head = "Symbol|Security Name|Market Category|Test Issue|Financial Status|Round Lot Size|ETF|NextShares\n"
    rows = 'AAA|"Quoted" \\ Inc. |Q|N|N|100|N|N\nAAA|"Quoted" \\ Inc. |Q|N|N|100|N|N\n||Q|N||x|N|N\n'
    whole, cut = tmp_path / "whole.txt", tmp_path / "cut.txt"
    whole.write_text(head + rows + "File Creation Time: 0420202617:02|||||||\n")
    cut.write_text(head + rows)
    store = TableStore(spark, str(tmp_path / "store"))
    got = load_symbol_files(spark, {"nasdaqlisted": str(whole)}, store)
    names = [(r.symbol, r.security_name, r.round_lot_size) for r in got.collect()]
    assert sorted(names, key=str) == [("AAA", '"Quoted" \\ Inc.', 100)] * 2 + [(None, None, None)]
    assert got.first().file_created == dt.datetime(2026, 4, 20, 17, 2)
    with pytest.raises(IncompleteFileError):
        load_symbol_files(spark, {"nasdaqlisted": str(cut)}, store)
    assert store.read("security_listings").count() == 3
