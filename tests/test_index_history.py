"""Index membership over time, on a few member lists made up for the test."""

from __future__ import annotations

import datetime as dt

from equiscan.operators.universe import membership_history


def test_membership_ends_with_the_next_counted_page_and_can_return(spark):
    day = {n: dt.datetime(2026, 1, n) for n in range(1, 8)}
    # Page 9 is an error page without members; of pages 4 and 5, fetched together, page 5 counts.
    fetched = [(3, day[1]), (1, day[2]), (9, day[3]), (4, day[4]), (5, day[4]), (2, day[6])]
    lists = {3: ["A", "B-B", "A"], 1: ["A"], 4: ["Z"], 5: ["A", "B-B"], 2: ["B-B", "C"]}
    pages = spark.createDataFrame(fetched, "page_id long, fetched_at timestamp")
    members = spark.createDataFrame([(p, s) for p, own in lists.items() for s in own], "page_id long, symbol string")
    master = spark.createDataFrame([(7, "A"), (8, "b-b"), (9, None)], "stock_id int, ticker string")
    rows = list(map(tuple, membership_history(members, pages, master).collect()))
    assert sorted(rows, key=str) == sorted([
        ("A", day[1], day[6], 7), ("B-B", day[1], day[2], None), ("B-B", day[4], None, None),
        ("C", day[6], None, None)], key=str)
    for page, when in [(3, day[1]), (1, day[2]), (5, day[4]), (2, day[6])]:
        assert {s for s, start, end, _ in rows if start <= when and (end is None or end > when)} == set(lists[page])
