"""RSI band runs and forward returns against direct per-series computations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from equiscan.plans.reports import rsi_band_spells
from equiscan.plans.screen import forward_return

DAY0 = dt.date(2024, 3, 1)


def bars(spark, series):
    """``series`` maps stock_id to a list of RSI values (None for no RSI)."""
    rows = [(sid, DAY0 + dt.timedelta(days=i), None if v is None else float(v))
            for sid, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "stock_id long, price_date date, rsi double")


def master(spark, ids):
    return spark.createDataFrame([(i, f"T{i}") for i in ids], "stock_id long, ticker string")


def expected_runs(values):
    """Runs of equal bands over the non-null values, by a plain loop."""
    def band(v):
        for low, high, label in ((0, 20, "Extremely Oversold"), (20, 30, "Oversold"),
                                 (30, 70, "Neutral"), (70, 80, "Overbrought"),
                                 (80, 100, "Extremely Overbrought")):
            if low <= v <= high:
                return label
        return "Unknown"

    runs = []
    for i, v in enumerate(values):
        if v is None:
            continue
        day, b = DAY0 + dt.timedelta(days=i), band(v)
        if runs and runs[-1][0] == b:
            runs[-1][3] = day
            runs[-1][4] += 1
        else:
            runs.append([b, runs[-1][0] if runs else None, day, day, 1])
    return [tuple(r) + (k == len(runs) - 1,) for k, r in enumerate(runs)]


def test_band_runs_match_a_loop(spark):
    series = {
        1: [None, 50, 55, 25, 25, None, 28, 75, 85, 90, 50],  # null inside a run
        2: [15],                                              # a single bar
        3: [None, None],                                      # no RSI at all
        4: [40, 40, 40, 40],                                  # never leaves its band
        5: [20, 30, 70, 80, 100, 0],                          # band edges
    }
    got = (rsi_band_spells(bars(spark, series), master(spark, series))
           .orderBy("stock_id", "entered_on").collect())
    want = [(sid,) + r for sid, values in series.items() for r in expected_runs(values)]
    assert [(r.stock_id, r.rsi_level, r.previous_level, r.entered_on, r.last_on,
             r.trading_days, r.still_in_band) for r in got] == want


def test_band_runs_drop_stocks_outside_master(spark):
    got = rsi_band_spells(bars(spark, {1: [50], 9: [50]}), master(spark, [1])).collect()
    assert [r.ticker for r in got] == ["T1"]


def test_forward_return_by_position(spark):
    closes = {1: [10.0, 11.0, None, 12.0, 0.0, 15.0], 2: [5.0, 6.0]}
    rows = [(sid, DAY0 + dt.timedelta(days=i), c)
            for sid, cs in closes.items() for i, c in enumerate(cs)]
    df = spark.createDataFrame(rows, "stock_id long, price_date date, price_close double")
    w = Window.partitionBy("stock_id").orderBy("price_date")
    got = (df.select("stock_id", "price_date", forward_return("price_close", 2, w).alias("r"))
           .orderBy("stock_id", "price_date").collect())
    for sid, cs in closes.items():
        mine = [r.r for r in got if r.stock_id == sid]
        for i, c in enumerate(cs):
            later = cs[i + 2] if i + 2 < len(cs) else None
            want = None if later is None or not c else 100.0 * (later - c) / c
            assert (mine[i] is None and want is None) or abs(mine[i] - want) < 1e-9


def test_growth_relative_to_previous_size(spark):
    from equiscan.plans.reports import growth_pct

    pairs = [(110.0, 100.0), (-50.0, -100.0), (-150.0, -100.0), (5.0, 0.0), (None, 3.0),
             (3.0, None)]
    df = spark.createDataFrame(pairs, "now double, before double")
    got = [r[0] for r in df.select(growth_pct(F.col("now"), F.col("before"))).collect()]
    want = [10.0, 50.0, -50.0, None, None, None]
    assert all((g is None and w is None) or abs(g - w) < 1e-9 for g, w in zip(got, want))


def test_min_ahead_matches_a_loop(spark):
    from equiscan.plans.screen import with_min_ahead

    closes = {1: [10.0, 9.0, None, 12.0, 8.0, 11.0, None, None, 7.0, 13.0, 12.5],
              2: [5.0, 4.0], 3: [None, None, None, None]}
    rows = [(sid, DAY0 + dt.timedelta(days=i), c)
            for sid, cs in closes.items() for i, c in enumerate(cs)]
    df = spark.createDataFrame(rows, "stock_id long, price_date date, price_close double")
    for h in (1, 3, 4):
        got = (with_min_ahead(df, "price_close", h, "m").orderBy("stock_id", "price_date")
               .collect())
        for sid, cs in closes.items():
            mine = [r.m for r in got if r.stock_id == sid]
            for i in range(len(cs)):
                later = [c for c in cs[i + 1:i + 1 + h] if c is not None]
                want = None if i + h >= len(cs) or not later else min(later)
                assert mine[i] == want, (sid, h, i)


def test_turnover_counts_agree_with_screen_history(spark, sf001):
    from equiscan.plans.screen import screen_history, screen_turnover

    per_day = {r.price_date: r.n for r in
               screen_history(spark, sf001).groupBy("price_date").agg(F.count("*").alias("n"))
               .collect()}
    turnover = screen_turnover(spark, sf001).collect()
    assert per_day and {r.price_date: r.candidates for r in turnover if r.candidates} == per_day
    assert all(r.stayed + r.new == r.candidates for r in turnover)


def test_random_series_match_the_loops(spark):
    import random

    from equiscan.plans.screen import with_min_ahead

    rng = random.Random(7)
    series = {sid: [None if rng.random() < 0.1 else round(rng.uniform(0, 100), 2)
                    for _ in range(rng.randint(1, 150))] for sid in range(1, 9)}
    got = (rsi_band_spells(bars(spark, series), master(spark, series))
           .orderBy("stock_id", "entered_on").collect())
    want = [(sid,) + r for sid, values in series.items() for r in expected_runs(values)]
    assert [(r.stock_id, r.rsi_level, r.previous_level, r.entered_on, r.last_on,
             r.trading_days, r.still_in_band) for r in got] == want

    df = bars(spark, series).withColumnRenamed("rsi", "price_close")
    for h in (5, 20):
        rows = with_min_ahead(df, "price_close", h, "m").orderBy("stock_id", "price_date").collect()
        for sid, cs in series.items():
            mine = [r.m for r in rows if r.stock_id == sid]
            for i in range(len(cs)):
                later = [c for c in cs[i + 1:i + 1 + h] if c is not None]
                want_min = None if i + h >= len(cs) or not later else min(later)
                assert mine[i] == want_min, (sid, h, i)
