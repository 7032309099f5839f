"""Master building, surrogate keys, index pages and flags."""

from __future__ import annotations

import pytest

from equiscan.operators import universe

MASTER = ("stock_id long, ticker string, ticker_name string, ticker_description string, "
          "ticker_sector string, sp500_flag boolean")
LISTINGS = ("listing_file string, symbol string, security_name string, exchange string, "
            "market_category string, test_issue string, etf string, round_lot_size int, "
            "financial_status string")

# Made-up index page for the test: a members table, then a changes table.
PAGE = """<html><body><table class="wikitable"><tbody>
<tr><th>Security</th><th> Symbol </th></tr>
<tr><td>Alpha &amp; Co</td><td><a href="x">
  AAA </a></td></tr>
<tr><td>Beta</td><td>BB.B</td></tr>
<tr><td>Empty</td><td>  </td></tr>
<tr><td>Gamma</td><td>&#67;CC</td></tr>
</tbody></table>
<table><tr><th>Date</th><th>Symbol</th></tr><tr><td>2026-01-01</td><td>ZZZ</td></tr></table>
</body></html>"""


def master(spark, rows):
    return spark.createDataFrame(rows, MASTER)


def listings(spark, symbols):
    return spark.createDataFrame([("nasdaqlisted", s, n, None, "Q", "N", "N", 100, "N")
                                  for s, n in symbols], LISTINGS)


def pages(spark, htmls):
    import datetime as dt
    return spark.createDataFrame([(i + 1, f"https://example.test/{i}", dt.datetime(2026, 1, i + 1), h)
                                  for i, h in enumerate(htmls)],
                                 "page_id long, url string, fetched_at timestamp, html string")


def test_refresh_flag_and_empty_list(spark):
    m = master(spark, [(1, "AAA", None, None, None, False), (2, "OLD", None, None, None, True),
                       (3, "BB.B", None, None, None, False)])
    members = spark.createDataFrame([("AAA",), ("BB-B",), ("NEW",)], "symbol string")
    flags = {r.ticker: r.sp500_flag for r in universe.refresh_index_flag(m, members).collect()}
    assert flags == {"AAA": True, "OLD": False, "BB.B": False}
    with pytest.raises(universe.EmptyMemberListError):
        universe.refresh_index_flag(m, members.limit(0))


def test_surrogate_keys_and_build(spark):
    m = master(spark, [(5, "AAA", "A", None, "  ", False), (9, "GONE", "G", None, "Energy", True)])
    lst = listings(spark, [("AAA", "Alpha"), ("ZED ", "Zed Corp  "), ("BEE", "Bee B"),
                           ("BEE", "Bee A"), ("CC.U", "unit"), ("X$Y", "pref"),
                           ("File Creation Time: 0420", None), ("bee", "lower")])
    keys = {r.ticker: r.stock_id for r in universe.assign_surrogate_keys(m, lst).collect()}
    assert keys == {"BEE": 10, "ZED": 11, "bee": 12}
    members = spark.createDataFrame([("BEE",)], "symbol string")
    built = {r.ticker: r for r in universe.build_master(m, lst, members).collect()}
    assert built["BEE"].ticker_name == "Bee A" and built["BEE"].is_new and built["BEE"].sp500_flag
    assert built["ZED"].ticker_name == "Zed Corp" and built["ZED"].ticker_sector == "Uncategorized"
    assert built["AAA"].stock_id == 5 and built["AAA"].ticker_sector == "Uncategorized"
    assert built["GONE"].stock_id == 9 and not built["GONE"].sp500_flag
    # Once stored, a second run assigns nothing.
    stored = built_master = universe.build_master(m, lst, members).drop("is_new")
    assert universe.assign_surrogate_keys(stored, lst).count() == 0
    del built_master


def test_listing_changes(spark):
    m = master(spark, [(1, "AAA", None, None, None, False), (2, "GONE", None, None, None, False)])
    lst = listings(spark, [("AAA", "a"), ("NEW", "n")])
    got = {r.ticker: (r.change, r.stock_id) for r in universe.master_listing_changes(m, lst).collect()}
    assert got == {"AAA": ("kept", 1), "GONE": ("gone", 2), "NEW": ("new", None)}
