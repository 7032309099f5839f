"""Stored prices kept current by merges, and screens that read them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equiscan.plans.incremental import merge_price_rows, price_merge_writes, publish_price_tables, replayed_stocks
from equiscan.plans.prices import compute_stock_data, price_series
from equiscan.plans.rebuild import publish_database
from equiscan.plans.reports import price_snapshot, stored_snapshot
from equiscan.plans.screen import stock_screen, stored_screen
from equiscan.sources.landed import read_landed, read_master
from equiscan.store import TableStore
from frames import assert_same_rows

FIRST = dt.date(2025, 1, 1)


def bars(spark, rows):
    """Made-up landed bars from (ticker, day, close, batch)."""
    return spark.createDataFrame(
        [(batch, dt.datetime(2026, 1, 1) + dt.timedelta(hours=batch), ticker, FIRST + dt.timedelta(days=day),
          close, close + 1, close - 1) for ticker, day, close, batch in rows],
        "batch_id long, fetched_at timestamp, ticker string, price_date date, price_close double,"
        "price_high double, price_low double").withColumn("price_open", F.col("price_close"))


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([(i, f"T{i}") for i in range(4)], "stock_id long, ticker string")


def test_a_merge_replays_only_corrected_stocks(spark, master, store_root):
    old = bars(spark, [(f"T{i}", day, 50.0 + (day * (i + 3)) % 11, 1) for i in range(3) for day in range(70)])
    new = bars(spark, [("T0", 70, 51.0, 2), ("T0", 71, 58.0, 2),  # goes on
                       ("T1", 40, 99.0, 2), ("T1", 70, 52.0, 2),  # a corrected bar
                       ("T2", 69, 50.0 + (69 * 5) % 11, 2),       # sent again, unchanged
                       ("T3", 70, 9.0, 2), ("??", 70, 1.0, 2)])
    store = TableStore(spark, store_root)
    publish_price_tables(store, price_series(old, master))
    state = store.read("price_state")
    january = {r[0] for r in store.read("stock_data", ["2025-01"]).select(F.input_file_name()).distinct().collect()}
    since = spark.createDataFrame([(0, FIRST + dt.timedelta(days=70)), (1, FIRST + dt.timedelta(days=40))],
                                  "stock_id long, _since date")
    assert [r.stock_id for r in replayed_stocks(state, since).collect()] == [1]
    assert merge_price_rows(store, new, master) == ["2025-02", "2025-03"]
    assert january == {r[0] for r in store.read("stock_data", ["2025-01"]).select(
        F.input_file_name()).distinct().collect()}
    want = TableStore(spark, store_root + "-whole")
    publish_price_tables(want, price_series(old.unionByName(new), master))
    for table in ("stock_data", "price_series"):
        assert_same_rows(store.read(table).toPandas(), want.read(table).toPandas())
    got, whole = ({r.stock_id: r for r in s.read("price_state").collect()} for s in (store, want))
    assert {k: (r.last_date, r.deltas, r.bars, r.highs) for k, r in got.items()} == {
        k: (r.last_date, r.deltas, r.bars, r.highs) for k, r in whole.items()}


def test_a_merge_copies_bars_of_stocks_without_new_ones(spark, master, store_root):
    old = bars(spark, [(f"T{i}", day, 50.0 + day, 1) for i in range(3) for day in range(20)])
    store = TableStore(spark, store_root)
    publish_price_tables(store, price_series(old, master))
    rows = price_merge_writes(store, bars(spark, [("T0", 5, 9.0, 2), ("T3", 5, 8.0, 2)]), master)["price_series"].df
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Aggregate")  # only one side of the union is grouped
    got = {(r.stock_id, r.price_date): r.price_close for r in rows.collect()}
    assert len(got) == rows.count() == 61
    assert got[0, FIRST + dt.timedelta(days=5)] == 9.0 and got[1, FIRST + dt.timedelta(days=5)] == 55.0


def test_merges_equal_a_reload_for_several_cutoffs(spark, sf001, tmp_path):
    landed, master = read_landed(spark, sf001, "price_bars"), read_master(spark, sf001)
    want = compute_stock_data(spark, sf001).toPandas()
    store = TableStore(spark, str(tmp_path / "store"))
    cutoffs = [r[0] for r in landed.select("fetched_at").distinct().orderBy("fetched_at").collect()][2::4]
    publish_price_tables(store, price_series(landed.where(F.col("fetched_at") < F.lit(cutoffs[0])), master))
    for start, end in zip(cutoffs, [*cutoffs[1:], dt.datetime(2100, 1, 1)]):
        merge_price_rows(store, landed.where((F.col("fetched_at") >= F.lit(start))
                                             & (F.col("fetched_at") < F.lit(end))), master)
    assert_same_rows(store.read("stock_data").toPandas(), want)


def test_screens_over_stored_tables_read_one_month(spark, sf001, store_root):
    store = TableStore(spark, store_root)
    publish_database(store, spark, sf001, read_master(spark, sf001))
    listed = stored_screen(store)
    assert_same_rows(listed.toPandas(), stock_screen(spark, sf001).toPandas())
    day = stored_snapshot(store)
    assert_same_rows(day.toPandas(), price_snapshot(spark, sf001).toPandas())
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "month" in plan.split("PartitionFilters: ")[1].split("]")[0]
