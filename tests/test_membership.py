"""Page tables and index membership; the pages and tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from equiscan.operators.universe import fill_missing_sector
from equiscan.plans import checks, reports, screen
from equiscan.sources.landed import LANDED_SCHEMAS, read_landed, read_master

PAGE = """<p>&nbsp;<TABLE><tr><th>Symbol&nbsp;<th ColSpan="2">Name &amp; Place</tr>
<tr><td rowspan=2> A.B\n<td>x<table><tr><td>inner</table>y<td>1</td></tr>
<tr><td rowspan="99" colspan="0">2<td>3</tr><tr><td>&#160;<td>C</table> text
<table><tr><td>Symbol<tr><td>LATER</table>"""


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The small tables with another member list, and bar tickers written in other ways."""
    folder = tmp_path_factory.mktemp("landed")
    listed = sorted(r.ticker for r in screen.stock_screen(spark, sf001).collect())
    members = [listed[0], "ZZ.Z", "nope"]
    html = "<table><tr><th>Symbol</tr>" + "".join(f"<tr><td>{m}</tr>" for m in members) + "</table>"
    pages = read_landed(spark, sf001, "index_pages").limit(1).withColumns(
        {"html": F.lit(html), "fetched_at": F.lit(dt.datetime(2026, 5, 1))})
    for name in LANDED_SCHEMAS:
        rows = pages if name == "index_pages" else read_landed(spark, sf001, name)
        if name == "price_bars":
            odd = (F.col("ticker") == listed[0]) & (F.dayofmonth("price_date") == 1)
            rows = rows.withColumn("ticker", F.when(odd, F.concat(F.lit(" "), F.lower("ticker")))
                                   .otherwise(F.col("ticker")))
        rows.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), listed


def test_member_screen_keeps_the_rank_of_the_whole_screen(spark, landed):
    folder, listed = landed
    ranks = {r.ticker: r.screen_rank for r in screen.stock_screen(spark, folder).collect()}
    assert len(listed) > 1
    assert [(r.ticker, r.screen_rank, r.member_rank) for r in screen.index_member_screen(spark, folder).collect()] == [
        (listed[0], ranks[listed[0]], 1)]


def test_ticker_texts_find_their_stock(spark, landed):
    folder, listed = landed
    found = {r.raw_ticker: r for r in checks.resolve_stock_id(spark, folder).collect()}
    ids = {r.ticker: r.stock_id for r in read_landed(spark, folder, "stock_master").collect()}
    own, other = found[listed[0]], found[f" {listed[0].lower()}"]
    assert own.stock_id == other.stock_id == ids[listed[0]] and other.bars > 0
    assert all(r.stock_id == ids.get(raw.strip().upper()) for raw, r in found.items())
    assert sum(r.bars for r in found.values()) == read_landed(spark, folder, "price_bars").count()


def test_pullback_percentiles_are_near_the_exact_ones(spark, sf01):
    stocks = fill_missing_sector(read_master(spark, sf01)).select("stock_id", "ticker_sector")
    day = (reports.price_snapshot(spark, sf01).where("week_52_high <> 0 AND price_close IS NOT NULL")
           .join(stocks, "stock_id").collect())
    values = {}
    for r in day:
        dip = float(r.price_close - r.week_52_high) / float(r.week_52_high) * 100
        values.setdefault(r.ticker_sector, []).append(dip)
    rows = {r.ticker_sector: r for r in reports.approx_pullback_quantiles(spark, sf01).collect()}
    assert {sector: r.stocks for sector, r in rows.items()} == {s: len(own) for s, own in values.items()}
    for sector, own in values.items():
        own.sort()
        slack = max(1, math.ceil(0.01 * len(own)))
        for part, got in ((0.1, rows[sector].q10), (0.5, rows[sector].q50), (0.9, rows[sector].q90)):
            rank = min(range(len(own)), key=lambda i, got=got: abs(own[i] - got)) + 1
            assert own[rank - 1] == pytest.approx(got) and abs(rank - math.ceil(part * len(own))) <= slack
