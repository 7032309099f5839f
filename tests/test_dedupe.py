"""Resolution of repeated deliveries and statement columns."""

from __future__ import annotations

import datetime as dt

from equiscan.operators.dedupe import bar_versions, dedupe_price_bars, first_statement
from equiscan.operators.reshape import statement_transpose

D = dt.date(2024, 3, 1)
T1 = dt.datetime(2024, 3, 1, 20, 0)
T2 = dt.datetime(2024, 3, 2, 9, 0)
BARS = ("batch_id long, fetched_at timestamp, ticker string, price_date date, price_open double, "
        "price_high double, price_low double, price_close double, volume long")


def bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_latest_fetch_wins_and_ties_break(spark):
    rows = [
        (1, T1, "abc ", D, 1.0, 11.0, 9.0, 10.0, 5),
        (1, T1, "ABC", D, 1.0, 11.0, 9.0, 10.0, 5),          # exact repeat
        (2, T2, "ABC", D, 1.0, 12.0, 9.0, 10.5, 5),          # later correction wins
        (3, T1, "XYZ", D, 1.0, 5.0, 4.0, None, None),        # larger batch, missing close
        (2, T1, "XYZ", D, 1.0, 5.0, 4.0, 4.5, 1),
        (2, T1, "XYZ", D, 1.0, 5.0, 4.0, float("nan"), 1),
        (9, T2, "OLD", dt.date(2022, 12, 30), 1.0, 1.0, 1.0, 1.0, 1),   # before start
    ]
    out = {r["ticker"]: r for r in dedupe_price_bars(bars(spark, rows)).collect()}
    assert set(out) == {"ABC", "XYZ"}
    assert out["ABC"]["price_close"] == 10.5 and out["ABC"]["batch_id"] == 2
    # Batch 3 is later in batch order and wins although its close is missing.
    assert out["XYZ"]["batch_id"] == 3 and out["XYZ"]["price_close"] is None


def test_present_close_beats_missing_in_same_delivery(spark):
    rows = [(1, T1, "ABC", D, 1.0, 11.0, 9.0, None, 5), (1, T1, "ABC", D, 1.0, 11.0, 9.0, 10.0, 5),
            (1, T1, "ABC", D, 1.0, 11.0, 9.0, 9.0, 5)]
    out = dedupe_price_bars(bars(spark, rows)).collect()
    assert len(out) == 1 and out[0]["price_close"] == 10.0


def test_bar_versions(spark):
    rows = [(1, T1, "ABC", D, 1.0, 11.0, 9.0, 10.0, 5), (2, T2, "ABC", D, 1.0, 11.0, 9.0, 10.5, 5),
            (2, T2, "ABC", D, 1.0, 11.0, 9.0, None, 5)]
    got = bar_versions(bars(spark, rows)).collect()[0]
    assert (got["first_close"], got["final_close"], got["versions"], got["deliveries"]) == \
        (10.0, 10.5, 3, 2)


def test_statement_transpose_and_first_column(spark):
    items = spark.createDataFrame([
        (1, "ABC", "annual", "2025-12-31", "Total Revenue", 200.0),
        (1, "ABC", "annual", "2025-12-31", "Net Income", 25.0),
        (1, "ABC", "annual", "2025-12-31", "Net Income", float("nan")),
        (2, "ABC", "annual", "2025-12-31 05:00:00", "Total Revenue", None),
        (2, "ABC", "annual", "2025-12-31 05:00:00", "Net Income", 30.0),
        (2, "ABC", "annual", "2025-12-31 05:00:00", "Net Income", 31.0),
        (3, "ABC", "quarterly", "2025-12-31", "Gross Profit", 1.0),
    ], "source_seq long, ticker string, period_type string, period_end string, "
       "line_item string, value double")
    cols = {r["source_seq"]: r for r in statement_transpose(items).collect()}
    assert (cols[1]["revenue"], cols[1]["net_income"]) == (200.0, 25.0)
    assert (cols[2]["revenue"], cols[2]["net_income"]) == (None, 31.0)
    assert (cols[3]["revenue"], cols[3]["net_income"]) == (None, None)
    # Column 2 lost to column 1 even though it arrived with values.
    cols_df = statement_transpose(items)
    firsts = first_statement(cols_df.where("source_seq >= 2")
                             .withColumn("period_end", cols_df.period_end.substr(1, 10)),
                             ["ticker", "period_type", "period_end"]).collect()
    assert {(r["period_type"], r["source_seq"]) for r in firsts} == {("annual", 2), ("quarterly", 3)}
