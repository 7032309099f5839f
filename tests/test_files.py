"""Loads of new files, and changes between two states of a table."""

from __future__ import annotations

import pytest

from equiscan.operators.changes import apply_changes, table_changes
from frames import assert_same_rows


@pytest.fixture(scope="module")
def states(spark):
    layout = "k long, a string, b double"
    return (spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "y", 2.0), (4, "z", None)], layout),
            spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, None, 2.0), (5, "n", 0.0)], layout))


def test_changes_lead_from_one_state_to_the_other(states):
    before, after = states
    changes = table_changes(before, after, ["k"])
    assert {(r.k, r.change, r.a) for r in changes.collect()} == {
        (3, "update", None), (4, "delete", None), (5, "insert", "n")}
    once = apply_changes(before, changes, ["k"])
    for got in (once, apply_changes(once, changes, ["k"])):
        assert_same_rows(got.toPandas(), after.toPandas())
    assert table_changes(after, after, ["k"]).isEmpty()
