"""Band labels, margins, pullback, ticker and symbol rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from equiscan import functions as fn
from equiscan.operators.universe import fill_missing_sector


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_rsi_band_edges(spark):
    values = [Decimal(x) if x is not None else None for x in
              ["0.00", "20.00", "20.01", "30.00", "30.01", "70.00", "80.00", "80.01",
               "100.00", "100.01", None]]
    got = [r[0] for r in one_column(spark, values, "decimal(6,2)")
           .select(fn.rsi_level("v")).collect()]
    assert got == ["Extremely Oversold", "Extremely Oversold", "Oversold", "Oversold",
                   "Neutral", "Neutral", "Overbrought", "Extremely Overbrought",
                   "Extremely Overbrought", "Unknown", "Unknown"]


def test_rounded_rsi_decides_band(spark):
    df = spark.createDataFrame([(30.004,)], "rsi double")
    stored = df.select(F.round("rsi", 2).cast("decimal(6,2)").alias("rsi"))
    assert stored.select(fn.rsi_level("rsi")).first()[0] == "Oversold"


def test_margin_labels(spark):
    rows = [(Decimal("200"), Decimal("25")), (Decimal("200"), Decimal("-25")),
            (Decimal("-200"), Decimal("-25")), (None, Decimal("5")), (Decimal("0"), Decimal("5")),
            (Decimal("100000"), Decimal("-0.01")), (Decimal("3"), Decimal("1"))]
    df = spark.createDataFrame(rows, "revenue decimal(20,2), net_income decimal(20,2)")
    got = df.select(fn.net_margin_label("net_income", "revenue"),
                    fn.profitability("net_income", "revenue"),
                    fn.margin_double("net_income", "revenue")).collect()
    assert [tuple(r)[:2] for r in got] == [
        ("12.50%", "Profitable"), ("-12.50%", "Not Profitable"), ("12.50%", "Profitable"),
        ("%", "Profitable"), ("%", "Profitable"), ("0.00%", "Not Profitable"),
        ("33.33%", "Profitable")]
    assert got[0][2] == 12.5 and got[3][2] is None and got[4][2] is None


def test_margin_text_sorts_as_text(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("9")), (Decimal("100"), Decimal("10"))],
                               "revenue decimal(20,2), net_income decimal(20,2)")
    labels = [r[0] for r in df.select(fn.net_margin_label("net_income", "revenue").alias("m"))
              .orderBy("m").collect()]
    assert labels == ["10.00%", "9.00%"]


def test_dip_and_pullback(spark):
    df = spark.createDataFrame([(Decimal("75"), Decimal("100")), (Decimal("95"), Decimal("100")),
                                (Decimal("85"), Decimal("100")), (Decimal("50"), Decimal("100")),
                                (Decimal("110"), Decimal("100")), (Decimal("5"), Decimal("0")),
                                (Decimal("5"), None)],
                               "c decimal(18,4), h decimal(18,4)")
    got = df.select(fn.dip("c", "h").alias("d"), fn.dip_pct("c", "h").alias("p"),
                    fn.pullback_category(fn.dip_pct("c", "h"))).collect()
    assert got[0][0] == Decimal("-25.0000") and got[0][1] == -25.0
    assert [r[2] for r in got] == ["Correction", "Near High", "Pullback", "Deep Pullback",
                                   "Near High", "Unknown", "Unknown"]
    assert got[5][1] is None and got[6][1] is None


def test_price_floor_is_strict(spark):
    df = one_column(spark, [Decimal("5.0000"), Decimal("5.0001"), None], "decimal(18,4)")
    assert [r[0] for r in df.where(F.col("v") > 5).collect()] == [Decimal("5.0001")]


def test_ticker_normalisation_and_symbols(spark):
    df = one_column(spark, ["  abc\t", "AB.C", "AB-C", "AB$C", "ABC", "File Creation Time: 1",
                            " ", "ab.c.d"], "string")
    got = df.select(fn.normalize_ticker("v"), fn.counted_symbol("v"),
                    fn.normalize_symbol("v")).collect()
    assert got[0][0] == "ABC"
    assert [r[1] for r in got] == [True, False, False, False, True, False, False, False]
    assert got[1][2] == "AB-C" and got[7][2] == "ab-c-d"


def test_fill_missing_sector(spark):
    rows = [(1, None), (2, ""), (3, "  "), (4, "Energy"), (5, "\t"), (6, "  Energy")]
    df = spark.createDataFrame(rows, "stock_id long, ticker_sector string")
    once = fill_missing_sector(df)
    got = [r[0] for r in once.orderBy("stock_id").select("ticker_sector").collect()]
    assert got == ["Uncategorized", "Uncategorized", "Uncategorized", "Energy", "\t", "  Energy"]
    assert fill_missing_sector(once).orderBy("stock_id").collect() == once.orderBy("stock_id").collect()


def test_nan_becomes_null(spark):
    df = one_column(spark, [float("nan"), 1.0, None], "double")
    assert [r[0] for r in df.select(fn.nan_to_null("v")).collect()] == [None, 1.0, None]
