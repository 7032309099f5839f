"""Raw provider responses: statuses, flattened bars and line items."""

from __future__ import annotations

import datetime as dt
import json
import math

from equiscan.sources.payloads import read_provider_payloads

DAY = 86400


def chart(symbol, days, closes):
    return json.dumps({"chart": {"result": [{
        "meta": {"symbol": symbol},
        "timestamp": [_epoch(d) for d in days],
        "indicators": {"quote": [{"open": closes, "high": closes, "low": closes,
                                  "close": closes, "volume": [100] * len(days)}]}}],
        "error": None}}, allow_nan=True)


def _epoch(day: str) -> int:
    # Provider timestamps fall during the trading day, not at midnight.
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * DAY + 14 * 3600 + 1800


def response(feed, batch, ticker, body, period_type=None):
    return json.dumps({"feed": feed, "batch_id": batch, "ticker": ticker,
                       "period_type": period_type, "fetched_at": "2026-04-21T00:00:00",
                       "body": body})


def test_statuses_and_rows(spark, tmp_path):
    # Responses made up for the test: good, empty, provider error and broken ones.
    statement = json.dumps({"statement": {"result": [{
        "meta": {"symbol": "AAA", "period_type": "annual"},
        "period_end": ["2025-12-31", "2024-12-31"],
        "line_items": [{"name": "Total Revenue", "values": [10.0, 9.0]},
                       {"name": "Net Income", "values": [1.0, None]}]}], "error": None}})
    lines = [
        response("prices", 1, "AAA", chart("AAA", ["2026-04-17", "2026-04-20"], [5.0, math.nan])),
        response("prices", 1, "BBB", json.dumps({"chart": {"result": [], "error": None}})),
        response("prices", 1, "CCC", json.dumps({"chart": {"result": None, "error": {
            "code": "Not Found", "description": "No data found"}}})),
        response("prices", 1, "DDD", "{not json"),
        '{"feed": "prices", "batch_id": ',
        response("statements", 2, "AAA", statement, "annual"),
        response("statements", 2, "EEE", json.dumps({"chart": {"result": None, "error": {
            "code": "Not Found", "description": "delisted"}}}), "annual"),
    ]
    path = tmp_path / "responses"
    path.mkdir()
    (path / "part-0.json").write_text("\n".join(lines) + "\n")

    read = read_provider_payloads(spark, str(path))
    statuses = {(r.feed, r.ticker): (r.status, r.rows, r.error)
                for r in read.responses.collect()}
    assert statuses[("prices", "AAA")] == ("ok", 2, None)
    assert statuses[("prices", "BBB")] == ("empty", 0, None)
    assert statuses[("prices", "CCC")] == ("error", 0, "Not Found: No data found")
    assert statuses[("prices", "DDD")][0] == "malformed"
    assert statuses[(None, None)][0] == "malformed"
    assert statuses[("statements", "AAA")] == ("ok", 4, None)
    assert statuses[("statements", "EEE")] == ("error", 0, "Not Found: delisted")

    bars = sorted(read.price_bars.collect(), key=lambda r: r.price_date)
    assert [(r.ticker, r.price_date) for r in bars] == [
        ("AAA", dt.date(2026, 4, 17)), ("AAA", dt.date(2026, 4, 20))]
    assert bars[0].price_close == 5.0 and math.isnan(bars[1].price_close)

    items = {(r.period_end, r.line_item): (r.value, r.source_seq)
             for r in read.statement_items.collect()}
    assert items == {("2025-12-31", "Total Revenue"): (10.0, 1),
                     ("2025-12-31", "Net Income"): (1.0, 1),
                     ("2024-12-31", "Total Revenue"): (9.0, 2),
                     ("2024-12-31", "Net Income"): (None, 2)}
