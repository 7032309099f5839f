"""Long tables take more tasks than the session's shuffle partitions, with the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from equiscan.operators import spreading
from equiscan.operators.changes import table_changes
from equiscan.plans.income import compute_income_data
from equiscan.plans.incremental import merge_price_rows, publish_price_tables
from equiscan.plans.prices import compute_stock_data, price_series
from equiscan.plans.screen import screen_history
from equiscan.sources.landed import read_landed, read_master
from equiscan.store import TableStore
from frames import assert_same_rows


def test_statements_follow_their_rows(spark, sf001, monkeypatch):
    want = compute_income_data(spark, sf001).toPandas()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", read_landed(spark, sf001, "income_statements").count() // 20)
    got = compute_income_data(spark, sf001)
    assert got.rdd.getNumPartitions() >= 20
    assert_same_rows(got.toPandas(), want)


def test_tasks_follow_the_rows(spark, sf001, store_root, monkeypatch):
    bars, master = read_landed(spark, sf001, "price_bars"), read_master(spark, sf001)
    data, history = compute_stock_data(spark, sf001).toPandas(), screen_history(spark, sf001).toPandas()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", bars.count() // 20)
    spread = compute_stock_data(spark, sf001)
    assert spread.rdd.getNumPartitions() >= 20
    assert_same_rows(spread.toPandas(), data)
    assert screen_history(spark, sf001).rdd.getNumPartitions() >= 20
    assert_same_rows(screen_history(spark, sf001).toPandas(), history)
    store, part = TableStore(spark, store_root), F.pmod(F.xxhash64("ticker", "price_date"), F.lit(2))
    publish_price_tables(store, price_series(bars.where(part == 0), master))
    merge_price_rows(store, bars.where(part == 1), master)
    assert_same_rows(store.read("stock_data").toPandas(), data)


def test_changes_follow_the_rows(spark, monkeypatch):
    after = spark.range(200).select("id", (F.col("id") % 7).alias("value"))
    before = after.where("id < 190").withColumn("value", F.when(F.col("id") < 5, -1).otherwise(F.col("value")))
    want = table_changes(before, after, ["id"]).toPandas()
    assert want["change"].value_counts().to_dict() == {"insert": 10, "update": 5}
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    got = table_changes(before, after, ["id"])
    assert got.rdd.getNumPartitions() == 20
    assert_same_rows(got.toPandas(), want)
