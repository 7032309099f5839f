"""Stored tables: switching all readers at once, checks, months and appends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from equiscan.schemas import STOCK_DATA, STOCK_INCOME_DATA, MissingColumnsError, conform_to_schema
from equiscan.store import PublishError, TableStore, TableWrite


def frame(spark, n, start=0):
    return spark.range(start, start + n).select(F.col("id").alias("stock_id"),
                                                (F.col("id") * 2).alias("value"))


def test_publish_replaces_whole_table(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": frame(spark, 10)})
    old_reader = store.read("t")
    store.publish({"t": frame(spark, 3, 100)})
    assert sorted(r[0] for r in store.read("t").collect()) == [100, 101, 102]
    # A reader resolved before the switch keeps reading the old snapshot.
    assert old_reader.count() == 10


def test_failed_key_check_leaves_previous_version(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"a": frame(spark, 5), "b": frame(spark, 5)})
    dup = frame(spark, 5).unionByName(frame(spark, 1))
    with pytest.raises(PublishError):
        store.publish({"a": frame(spark, 7), "b": dup}, keys={"b": ["stock_id"]})
    assert store.read("a").count() == 5 and store.read("b").count() == 5


def test_duplicate_flag_checked_while_writing(spark, store_root):
    store = TableStore(spark, store_root)
    flagged = frame(spark, 4).withColumn("_dup_key", F.col("stock_id") == 2)
    with pytest.raises(PublishError):
        store.publish({"t": flagged})
    assert not store.has("t")
    store.publish({"t": frame(spark, 4).withColumn("_dup_key", F.lit(False))})
    assert store.read("t").columns == ["stock_id", "value"]


def days(spark, n, start="2024-01-15"):
    """A row every tenth day."""
    return spark.range(n).select(F.col("id").alias("stock_id"),
                                 F.date_add(F.lit(start).cast("date"), (F.col("id") * 10).cast("int")).alias("day"))


def files(store, name, **months):
    return {r[0] for r in store.read(name, **months).select(F.input_file_name()).distinct().collect()}


def test_only_replaced_months_are_written_again(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": TableWrite(days(spark, 20), ["stock_id"], "day", sort_by=["stock_id"])})
    assert store.read("t").columns == ["stock_id", "day"]
    others = files(store, "t") - files(store, "t", months=["2024-03"])
    march = store.read("t", ["2024-03"])
    store.publish({"t": TableWrite(march.limit(1), None, "day", ["2024-03"])})
    assert store.read("t", ["2024-03"]).count() == 1 and store.read("t").count() == 18
    assert files(store, "t") - files(store, "t", months=["2024-03"]) == others
    store.publish({"t": TableWrite(march.limit(0), None, "day", ["2024-03", "2024-04"])})
    assert store.read("t", since="2024-03").where("day < '2024-05-01'").isEmpty()
    assert files(store, "t", since="2024-05") < others


def test_months_are_pruned_by_spark(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": TableWrite(days(spark, 20), None, "day")})
    plan = store.read("t", ["2024-03"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_append_drops_extra_columns_and_ignores_empty(spark, store_root):
    store = TableStore(spark, store_root)
    store.create_empty("stock_data", STOCK_DATA)
    rows = spark.createDataFrame(
        [(1, "2024-01-02", 1.23456, None, None, 50.0, 2.0, "ABC")],
        "stock_id long, price_date string, price_close double, price_high double, "
        "price_low double, rsi double, week_52_high double, ticker string"
    ).withColumn("price_date", F.to_date("price_date"))
    v1 = store.append("stock_data", rows)
    assert store.append("stock_data", rows.limit(0)) == v1
    got = store.read("stock_data")
    assert got.columns == [f.name for f in STOCK_DATA.fields]
    assert str(got.first()["price_close"]) == "1.2346"


def test_conform_refuses_missing_keys(spark):
    df = spark.createDataFrame([(1, 2.0)], "stock_id long, revenue double")
    with pytest.raises(MissingColumnsError, match="period_type"):
        conform_to_schema(df, STOCK_INCOME_DATA,
                          ["stock_id", "period_type", "period_end"])


def test_marks_travel_with_versions(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": frame(spark, 1)}, marks={"stream": 3})
    store.publish({}, marks={"other": 1})
    assert store.mark("stream") == 3 and store.mark("other") == 1


def test_price_load_writes_date_major_files(spark, sf001, store_root):
    from equiscan.plans.prices import price_load

    price_load(spark, sf001, store_root=store_root)
    for path in files(TableStore(spark, store_root), "stock_data"):
        got = [(r.price_date, r.stock_id) for r in
               spark.read.parquet(path).select("price_date", "stock_id").collect()]
        assert got == sorted(got)


def test_half_written_catalog_is_not_seen(spark, store_root, tmp_path):
    store = TableStore(spark, store_root)
    store.publish({"t": frame(spark, 3)})
    # What a writer leaves behind that died before its rename.
    (tmp_path / "store" / "_versions" / ".dead").write_text("")
    assert store.read("t").count() == 3
    store.publish({"t": frame(spark, 4)})
    assert store.read("t").count() == 4


def test_appended_rows_stay_when_a_month_is_replaced(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": TableWrite(days(spark, 6), ["stock_id", "day"], "day")})
    store.append("t", days(spark, 6, "2024-01-16"))
    assert store.read("t").count() == 12
    with pytest.raises(PublishError):
        store.append("t", days(spark, 1))
    store.publish({"t": TableWrite(store.read("t", ["2024-02"]), None, "day", ["2024-02"])})
    assert store.read("t").distinct().count() == 12


def test_append_refuses_stored_and_repeated_keys(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": frame(spark, 5)}, keys={"t": ["stock_id"]})
    with pytest.raises(PublishError):
        store.append("t", frame(spark, 3, 4))
    with pytest.raises(PublishError):
        store.append("t", frame(spark, 2, 9).union(frame(spark, 1, 9)))
    assert store.append("t", frame(spark, 0)) == 1
    assert store.read("t").count() == 5


def test_superseded_parts_are_removed_after_their_time(spark, store_root):
    store = TableStore(spark, store_root)
    store.publish({"t": frame(spark, 5)})
    store.publish({"t": frame(spark, 6)})
    assert store.drop_superseded(min_age=3600) == []
    assert len(store.drop_superseded(min_age=0)) == 1
    assert store.read("t").count() == 6
