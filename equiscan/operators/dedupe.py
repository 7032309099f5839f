"""Resolve repeated, late and corrected deliveries to one row per key.

Both rules are a grouped ``max``/``min`` of a struct whose leading fields are
the tie-break keys.  Unlike a ``row_number`` window this is a hash or sort
aggregate with a map-side partial step, so a heavily re-fetched key (one
ticker fetched many times on one day) is combined inside each input task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.sources.landed import PRICE_START, clean_prices, parse_period_end
from equiscan.functions import normalize_ticker
from equiscan.operators.spreading import is_long

BAR_VALUES = ("price_close", "price_high", "price_low")
DELIVERY_PARTS = 16


def latest_bar(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One bar per key: the latest fetch wins.

    Order: latest ``fetched_at``, then largest ``batch_id``, then a present
    close before a missing one, then the largest close, high and low in turn
    (missing lowest).  All output values come from the chosen row.
    """
    pick = F.max(F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("batch_id").alias("batch_id"),
        F.col("price_close").isNotNull().alias("has_close"),
        *[F.col(c).alias(c) for c in BAR_VALUES],
    )).alias("_bar")
    return (bars.groupBy(*keys).agg(pick)
            .select(*keys, "_bar.batch_id", "_bar.fetched_at", *[f"_bar.{c}" for c in BAR_VALUES]))


def spread_latest_bar(bars: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """``latest_bar`` over ``tasks`` tasks, its result dealt by the first key.

    Each key's deliveries are first reduced in up to ``DELIVERY_PARTS`` places, so a key that
    was fetched very often does not land whole in one task.
    """
    if not is_long(bars, tasks):
        return latest_bar(bars, keys)
    part = F.pmod(F.xxhash64("fetched_at", "batch_id"), F.lit(DELIVERY_PARTS))
    dealt = bars.withColumn("_part", part).repartition(tasks, *keys, "_part")
    return latest_bar(latest_bar(dealt, [*keys, "_part"]).repartition(tasks, keys[0]), keys)


def dedupe_price_bars(raw_bars: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """One bar per (normalised ticker, price_date) from ``start``, NaN as NULL."""
    bars = clean_prices(raw_bars.where(F.col("price_date") >= F.lit(start)))
    return latest_bar(bars, ["ticker", "price_date"])


def bar_versions(raw_bars: DataFrame, start: dt.date = PRICE_START) -> DataFrame:
    """First and final close per (ticker, price_date), with version counts.

    ``final_close`` follows ``latest_bar``; ``first_close`` uses the same rule
    with the earliest fetch and smallest batch first.  ``versions`` counts
    distinct closes (NULL included) and ``deliveries`` distinct
    (batch_id, fetched_at).
    """
    bars = clean_prices(raw_bars.where(F.col("price_date") >= F.lit(start)))
    close, high, low = (F.col(c) for c in BAR_VALUES)
    final = F.max(F.struct(F.col("fetched_at"), F.col("batch_id"), close.isNotNull(),
                           close, high, low)).alias("_last")
    first = F.min(F.struct(F.col("fetched_at"), F.col("batch_id"), close.isNull(),
                           -close, high.isNull(), -high, low.isNull(), -low,
                           close.alias("close"))).alias("_first")
    versions = (F.count_distinct(close)
                + F.max(close.isNull().cast("int"))).cast("int").alias("versions")
    deliveries = F.count_distinct(F.col("batch_id"), F.col("fetched_at")).cast("int")
    return (bars.groupBy("ticker", "price_date")
            .agg(final, first, versions, deliveries.alias("deliveries"))
            .select("ticker", "price_date",
                    F.col("_first.close").alias("first_close"),
                    F.col("_last.price_close").alias("final_close"),
                    "versions", "deliveries"))


def first_statement(columns: DataFrame, keys: list[str]) -> DataFrame:
    """One statement column per key: the smallest ``source_seq`` wins, NULLs kept."""
    pick = F.min(F.struct(F.col("source_seq").alias("source_seq"),
                          F.col("revenue").alias("revenue"),
                          F.col("net_income").alias("net_income"))).alias("_first")
    return (columns.groupBy(*keys).agg(pick)
            .select(*keys, "_first.source_seq", "_first.revenue", "_first.net_income"))


def dedupe_income(transposed: DataFrame) -> DataFrame:
    """One statement per (ticker, period_type, period_end date).

    The period end is cut to its date before comparing, so a copy sent with a
    time of day is the same period.  Texts that are not dates are dropped.
    """
    date, _ = parse_period_end("period_end")
    cols = (transposed.withColumns({"ticker": normalize_ticker("ticker"), "period_end": date})
            .where(F.col("period_end").isNotNull()))
    return first_statement(cols, ["ticker", "period_type", "period_end"])
