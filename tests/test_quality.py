"""Completeness rules, purge, key and column checks, landed-bar validation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from equiscan.operators import quality

AS_OF = dt.date(2026, 4, 20)
END = dt.date(2025, 12, 31)
DATA = ("stock_id long, price_date date, price_close decimal(18,4), price_high decimal(18,4), "
        "price_low decimal(18,4), rsi decimal(6,2), week_52_high decimal(18,4)")
INCOME = ("id long, stock_id long, period_type string, period_end date, revenue decimal(20,2), "
          "net_income decimal(20,2)")


def bar(stock, day, high):
    h = None if high is None else Decimal(high)
    return (stock, day, Decimal("10"), h, Decimal("9"), Decimal("50"), h)


def test_incomplete_rules(spark):
    data = spark.createDataFrame([
        bar(1, AS_OF, "11"),            # complete
        bar(2, AS_OF, None),            # no high on the as-of date
        bar(3, AS_OF - dt.timedelta(days=1), None),   # no bar on the as-of date: not caught
        bar(4, AS_OF, "11"), bar(5, AS_OF, "11"),
    ], DATA)
    income = spark.createDataFrame([
        (1, 1, "annual", END, Decimal("100"), Decimal("10")),
        (2, 4, "annual", END, Decimal("100"), Decimal("10")),
        (3, 4, "quarterly", END, Decimal("0"), Decimal("1")),     # bad quarter, good year
        (4, 5, "annual", END, Decimal("100"), None),
        (5, 1, "annual", dt.date(2025, 9, 30), None, None),        # other period end
    ], INCOME)
    bad = sorted(r.stock_id for r in quality.incomplete_stocks(data, income, AS_OF, END).collect())
    assert bad == [2, 4, 5]
    kept = quality.purge(data, quality.incomplete_stocks(data, income, AS_OF, END))
    assert sorted(r.stock_id for r in kept.collect()) == [1, 3]


def test_duplicate_bar_report(spark):
    rows = [(1, dt.datetime(2026, 4, 20), "ABC", AS_OF, 1.0, 2.0, 1.0, float("nan"), None),
            (1, dt.datetime(2026, 4, 20), "ABC", AS_OF, 1.0, 2.0, 1.0, float("nan"), None),
            (1, dt.datetime(2026, 4, 20), "XYZ", AS_OF, 1.0, 2.0, 1.0, 1.5, 7),
            (1, dt.datetime(2026, 4, 20), "XYZ", AS_OF, 1.0, 2.0, 1.0, 1.6, 7),
            (2, dt.datetime(2026, 4, 20), "XYZ", AS_OF, 1.0, 2.0, 1.0, 1.6, 7)]
    df = spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, ticker string, "
                                     "price_date date, price_open double, price_high double, "
                                     "price_low double, price_close double, volume long")
    got = {(r.batch_id, r.ticker): (r.copies, r.identical)
           for r in quality.duplicate_bar_report(df).collect()}
    assert got == {(1, "ABC"): (2, True), (1, "XYZ"): (2, False)}


def test_validation_reasons_in_order(spark):
    master = spark.createDataFrame([(1, "ABC")], "stock_id long, ticker string")
    base = (1, dt.datetime(2026, 4, 20))
    rows = [
        (*base, "zzz", AS_OF, 1.0, 2.0, 1.0, 1.5, 1),                  # unknown ticker
        (*base, "abc", dt.date(2022, 12, 1), 1.0, 2.0, 1.0, 1.5, 1),   # before start
        (*base, "ABC", dt.date(2026, 4, 21), 1.0, 2.0, 1.0, 1.5, 1),   # after as-of
        (*base, "ABC", AS_OF, 1.0, None, float("nan"), None, None),    # no prices
        (*base, "ABC", AS_OF, 1.0, 1.0, 2.0, 1.5, 1),                  # high below low
        (*base, "ABC", AS_OF, 1.0, 2.0, 1.0, 2.5, 1),                  # close outside range
        (*base, "ABC", AS_OF, 0.0, 2.0, 1.0, 1.5, 1),                  # non-positive open
        (*base, "ABC", AS_OF, 1.0, 2.0, 1.0, 1.5, 1),                  # valid
    ]
    df = spark.createDataFrame(rows, "batch_id long, fetched_at timestamp, ticker string, "
                                     "price_date date, price_open double, price_high double, "
                                     "price_low double, price_close double, volume long")
    got = [r.reason for r in quality.validate_price_bars(df, master).collect()]
    assert sorted(got) == sorted(quality.VALIDATION_RULES)


def test_failed_and_resume(spark):
    t = dt.datetime(2026, 4, 20, 1)
    log = spark.createDataFrame([
        (1, "prices", "AAA", 1, "failed", "timeout", t, t),
        (1, "prices", "AAA", 2, "ok", None, t, t),
        (1, "prices", " bbb", 1, "failed", "404", t, t),
        (2, "prices", "CCC", 1, None, None, t, None),
    ], "batch_id long, feed string, ticker string, attempt int, status string, "
       "error_message string, started_at timestamp, finished_at timestamp")
    failed = [(r.ticker, r.attempts, r.error_message) for r in quality.failed_tickers(log).collect()]
    assert failed == [("BBB", 1, "404")]
    master = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD")],
                                   "stock_id long, ticker string")
    todo = {r.ticker: (r.attempts, r.last_status)
            for r in quality.tickers_to_resume(master, log, "prices").collect()}
    assert todo == {"BBB": (1, "failed"), "CCC": (1, None), "DDD": (0, None)}


def test_column_rules_always_listed(spark):
    master = spark.createDataFrame([(1, "A" * 17, "n", None, "s", True), (None, "B", None, None, None, None)],
                                   "stock_id long, ticker string, ticker_name string, "
                                   "ticker_description string, ticker_sector string, sp500_flag boolean")
    bars = spark.createDataFrame([(1e15, 1.0, 1.0, float("nan")), (1.0, 1.0, 1.0, 1.0)],
                                 "price_open double, price_high double, price_low double, "
                                 "price_close double")
    got = {r.rule: r.violations for r in quality.check_column_rules(master, bars).collect()}
    assert got == {"stock_id_null": 1, "ticker_null": 0, "sp500_flag_null": 1,
                   "ticker_too_long": 1, "ticker_name_too_long": 0,
                   "ticker_sector_too_long": 0, "price_overflow": 1}
