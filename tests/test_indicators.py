"""RSI, EWM mean, price delta and 52-week high against their definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from equiscan.operators import indicators as ind

ZIGZAG = [10, 11, 10.5, 11.5, 12, 11, 11.5, 12.5, 12, 13, 12.5, 13.5, 14, 13, 13.5, 12, 12.5, 14]
ZIGZAG_RSI = [65.059158, 52.414054, 55.517650, 63.259392]
DAY0 = dt.date(2023, 1, 2)


def series_df(spark, closes, stock_id=1, highs=None):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs is not None else c
        rows.append((stock_id, DAY0 + dt.timedelta(days=i),
                     None if c is None else float(c), None if h is None else float(h)))
    return spark.createDataFrame(rows, "stock_id long, price_date date, price_close double, "
                                       "price_high double")


def rsi_values(spark, closes, **kw):
    out = ind.with_rsi(series_df(spark, closes), **kw).orderBy("price_date").select("rsi")
    return [r[0] for r in out.collect()]


def recursive_rsi(closes, period=14):
    """The definition by recursion: G_i = r*G_(i-1) + gain_i over all positions."""
    r = 1 - 1 / period
    g = a = 0.0
    n = 0
    prev = None
    out = []
    for c in closes:
        d = None if (c is None or prev is None) else c - prev
        g, a = g * r, a * r
        if d is not None:
            g += max(d, 0.0)
            a += abs(d)
            n += 1
        out.append(100 * g / a if n >= period and a > 0 else None)
        prev = c
    return out


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_zigzag_golden(spark):
    got = rsi_values(spark, ZIGZAG)
    assert got[:14] == [None] * 14
    assert [round(v, 6) for v in got[14:]] == ZIGZAG_RSI


def test_missing_close_carries_value(spark):
    closes = list(ZIGZAG)
    closes[15] = None
    got = rsi_values(spark, closes)
    assert [round(v, 6) for v in got[14:17]] == [65.059158] * 3
    assert round(got[17], 6) == 72.698150


def test_leading_nulls_shift_values(spark):
    got = rsi_values(spark, [None, None, None] + ZIGZAG)
    assert got[:17] == [None] * 17
    assert [round(v, 6) for v in got[17:]] == ZIGZAG_RSI


def test_monotone_and_flat_series(spark):
    assert rsi_values(spark, list(range(1, 17)))[14:] == [100.0, 100.0]
    assert rsi_values(spark, list(range(16, 0, -1)))[14:] == [0.0, 0.0]
    assert rsi_values(spark, [5] * 16) == [None] * 16
    assert rsi_values(spark, ZIGZAG[:14]) == [None] * 14


def test_long_random_walk_matches_definition(spark):
    rnd = random.Random(7)
    closes, price = [], 100.0
    for i in range(12000):
        price = max(1.0, price + rnd.gauss(0, 1))
        closes.append(None if i % 997 == 5 else round(price, 4))
    got = rsi_values(spark, closes)
    want = recursive_rsi(closes)
    assert all(close_to(a, b, 1e-9) for a, b in zip(got, want))
    assert all(0 <= v <= 100 for v in got if v is not None)


def test_many_blocks_match_definition(spark):
    # Period 2 decays fast, so its blocks are short and 3,000 bars span several.
    rnd = random.Random(5)
    closes = [50 + rnd.uniform(-5, 5) for _ in range(3000)]
    closes[1000] = None
    assert ind.decay_block(0.5) < 500
    got = rsi_values(spark, closes, period=2)
    want = recursive_rsi(closes, period=2)
    assert all(close_to(a, b, 1e-9) for a, b in zip(got, want))


def test_too_short_block_is_refused(spark):
    df = ind.with_positions(series_df(spark, [1, 2, 3]))
    with pytest.raises(ValueError):
        ind.with_decayed_sums(df, {"x": F.col("price_close")}, 13 / 14, block=7)


def test_result_independent_of_partitioning(spark):
    frames = [series_df(spark, [10 + (i * 7 % 11) for i in range(60)], stock_id=s)
              for s in range(1, 6)]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    a = ind.with_rsi(df.repartition(1)).orderBy("stock_id", "price_date").collect()
    b = ind.with_rsi(df.repartition(7, "price_date")).orderBy("stock_id", "price_date").collect()
    assert a == b


def test_ewm_mean_matches_pandas(spark):
    closes = [float(x) for x in ZIGZAG * 3]
    closes[20] = None
    closes[21] = None
    got = ind.with_ewm_mean(series_df(spark, closes)).orderBy("price_date").select("ewm_close")
    got = [r[0] for r in got.collect()]
    want = pd.Series(closes, dtype="float64").ewm(alpha=1 / 14, min_periods=14).mean().tolist()
    for a, b in zip(got, want):
        assert (a is None and math.isnan(b)) or close_to(a, b, 1e-9)


def test_price_delta_nulls(spark):
    df = ind.with_price_delta(series_df(spark, [1, None, 3, 4]))
    assert [r[0] for r in df.orderBy("price_date").select("delta").collect()] == [None, None, None, 1.0]


@pytest.mark.parametrize("method", ["blocked", "sliding"])
def test_rolling_high_window(spark, method):
    highs = [100.0] + [10.0] * 300
    df = series_df(spark, highs, highs=highs)
    got = [r[0] for r in ind.with_rolling_high(df, method=method)
           .orderBy("price_date").select("week_52_high").collect()]
    assert got[:252] == [100.0] * 252
    assert got[252:] == [10.0] * (len(highs) - 252)


@pytest.mark.parametrize("method", ["blocked", "sliding"])
def test_rolling_high_skips_missing(spark, method):
    df = series_df(spark, [1, 2, 3], highs=[None, 7, None])
    got = [r[0] for r in ind.with_rolling_high(df, method=method)
           .orderBy("price_date").select("week_52_high").collect()]
    assert got == [None, 7.0, 7.0]


def test_rolling_high_blocked_equals_sliding(spark):
    rnd = random.Random(3)
    highs = [None if rnd.random() < 0.05 else rnd.uniform(1, 100) for _ in range(1300)]
    df = series_df(spark, highs, highs=highs)
    a = ind.with_rolling_high(df).orderBy("price_date").collect()
    b = ind.with_rolling_high(df, method="sliding").orderBy("price_date").collect()
    assert a == b
