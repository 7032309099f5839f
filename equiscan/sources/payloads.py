"""Raw provider responses: parse, split good payloads from errors, flatten.

Each landed response is one JSON line::

    {"feed": "prices" | "statements", "batch_id": 7, "ticker": "ABC",
     "period_type": "annual",            # statements only
     "fetched_at": "2026-04-21T00:00:00", "body": "<response text>"}

``body`` is the provider's response text, kept verbatim.  A price history
body is a chart envelope with parallel arrays, one entry per trading day::

    {"chart": {"result": [{"meta": {"symbol": "ABC"},
                           "timestamp": [...epoch seconds...],
                           "indicators": {"quote": [{"open": [...], "high": [...],
                                                     "low": [...], "close": [...],
                                                     "volume": [...]}]}}],
               "error": null}}

A statement body is a matrix envelope: period-end columns in arrival order
and one row of values per line item::

    {"statement": {"result": [{"meta": {"symbol": "ABC", "period_type": "annual"},
                               "period_end": ["2025-12-31", ...],
                               "line_items": [{"name": "Total Revenue",
                                               "values": [...]}]}],
                   "error": null}}

Either feed may answer with the other envelope carrying only an ``error``
(``{"code": ..., "description": ...}``).  A response is ``ok`` when it parses
and holds rows, ``empty`` when it parses with no rows (no rows are added),
``error`` when the provider reports one and ``malformed`` when the line or
its body is not JSON of these layouts.  Everything is parsed with declared
schemas by ``from_json`` inside the scan's stage; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.operators.ranking import with_global_rank

RESPONSE = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

_ERROR = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
])

_QUOTE = T.StructType([
    T.StructField(name, T.ArrayType(T.DoubleType()))
    for name in ("open", "high", "low", "close")
] + [T.StructField("volume", T.ArrayType(T.LongType()))])

_CHART = T.StructType([
    T.StructField("result", T.ArrayType(T.StructType([
        T.StructField("meta", T.StructType([T.StructField("symbol", T.StringType())])),
        T.StructField("timestamp", T.ArrayType(T.LongType())),
        T.StructField("indicators", T.StructType([
            T.StructField("quote", T.ArrayType(_QUOTE))])),
    ]))),
    T.StructField("error", _ERROR),
])

_STATEMENT = T.StructType([
    T.StructField("result", T.ArrayType(T.StructType([
        T.StructField("meta", T.StructType([
            T.StructField("symbol", T.StringType()),
            T.StructField("period_type", T.StringType())])),
        T.StructField("period_end", T.ArrayType(T.StringType())),
        T.StructField("line_items", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("values", T.ArrayType(T.DoubleType()))]))),
    ]))),
    T.StructField("error", _ERROR),
])

BODY = T.StructType([
    T.StructField("chart", _CHART),
    T.StructField("statement", _STATEMENT),
])

PAYLOAD_STATUS = ("ok", "empty", "error", "malformed")


@dataclass
class PayloadRead:
    """Parsed responses: one status row per response, and the flattened rows."""

    responses: DataFrame
    price_bars: DataFrame
    statement_items: DataFrame


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed response lines with their parsed bodies and a status per response."""
    raw = (spark.read.schema(RESPONSE)
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record")
           .json(path))
    parsed = raw.withColumn("parsed", F.from_json("body", BODY, {"mode": "PERMISSIVE"}))
    error = F.coalesce(F.col("parsed.chart.error"), F.col("parsed.statement.error"))
    # Rows in the envelope of the response's own feed.
    own = F.when(F.col("feed") == "prices", _row_count("prices")) \
           .when(F.col("feed") == "statements", _row_count("statements"))
    unreadable = (F.col("_corrupt_record").isNotNull() | F.col("body").isNull()
                  | F.col("parsed").isNull()
                  | (F.col("parsed.chart").isNull() & F.col("parsed.statement").isNull()))
    status = (F.when(unreadable, "malformed")
              .when(error.isNotNull(), "error")
              .when(F.coalesce(own, F.lit(0)) <= 0, "empty")
              .otherwise("ok"))
    message = (F.when(unreadable, F.coalesce(F.col("_corrupt_record"), F.col("body")))
               .when(error.isNotNull(),
                     F.concat_ws(": ", error.getField("code"), error.getField("description"))))
    return parsed.select("feed", "batch_id", "ticker", "period_type", "fetched_at", "parsed",
                         status.alias("status"), message.alias("error"))


def _price_rows(responses: DataFrame) -> DataFrame:
    """Long bars in the landed layout from the ``ok`` price responses."""
    result = F.explode("parsed.chart.result").alias("r")
    quote = F.col("r.indicators.quote").getItem(0)
    days = (responses.where((F.col("feed") == "prices") & (F.col("status") == "ok"))
            .select("batch_id", "fetched_at", "ticker", result)
            .select("batch_id", "fetched_at",
                    F.coalesce(F.col("r.meta.symbol"), F.col("ticker")).alias("ticker"),
                    F.explode(F.arrays_zip(
                        F.col("r.timestamp").alias("ts"),
                        quote.getField("open").alias("open"),
                        quote.getField("high").alias("high"),
                        quote.getField("low").alias("low"),
                        quote.getField("close").alias("close"),
                        quote.getField("volume").alias("volume"))).alias("d")))
    return days.where(F.col("d.ts").isNotNull()).select(
        "batch_id", "fetched_at", "ticker",
        # The trading day in UTC, whatever the session time zone.
        F.date_from_unix_date(F.floor(F.col("d.ts") / 86400).cast("int")).alias("price_date"),
        F.col("d.open").alias("price_open"),
        F.col("d.high").alias("price_high"),
        F.col("d.low").alias("price_low"),
        F.col("d.close").alias("price_close"),
        F.col("d.volume").alias("volume"))


def _statement_rows(responses: DataFrame, number_columns: bool) -> DataFrame:
    """Long line items in the landed layout from the ``ok`` statement responses.

    Each period-end column is one statement column.  ``source_seq`` numbers
    the columns in arrival order (fetch time, then batch, ticker, period type
    and position in the response); the numbering is a distributed global
    rank, never a single-task window.
    """
    result = F.explode("parsed.statement.result").alias("r")
    columns = (responses.where((F.col("feed") == "statements") & (F.col("status") == "ok"))
               .select("batch_id", "fetched_at", "ticker", "period_type", result)
               .select("batch_id", "fetched_at",
                       F.coalesce(F.col("r.meta.symbol"), F.col("ticker")).alias("ticker"),
                       F.coalesce(F.col("r.meta.period_type"), F.col("period_type"))
                       .alias("period_type"),
                       F.col("r.line_items").alias("line_items"),
                       F.posexplode("r.period_end").alias("column_pos", "period_end")))
    if number_columns:
        columns = with_global_rank(
            columns, [F.col(c) for c in ("fetched_at", "batch_id", "ticker", "period_type",
                                         "column_pos")], out="source_seq")
        columns = columns.withColumn("source_seq", F.col("source_seq").cast("long"))
    else:
        columns = columns.withColumn("source_seq", F.lit(None).cast("long"))
    items = columns.select("batch_id", "fetched_at", "ticker", "period_type", "period_end",
                           "column_pos", "source_seq",
                           F.explode("line_items").alias("item"))
    return items.select("batch_id", "fetched_at", "ticker", "period_type", "period_end",
                        F.col("item.name").alias("line_item"),
                        F.element_at(F.col("item.values"), F.col("column_pos") + 1).alias("value"),
                        "source_seq")


def _row_count(feed: str) -> Column:
    """Rows a response yields: days for prices, line items x columns for statements."""
    if feed == "prices":
        return F.aggregate(F.col("parsed.chart.result"), F.lit(0),
                           lambda acc, r: acc + F.coalesce(F.size(r["timestamp"]), F.lit(0)))
    return F.aggregate(
        F.col("parsed.statement.result"), F.lit(0),
        lambda acc, r: acc + F.coalesce(F.size(r["period_end"]), F.lit(0))
        * F.coalesce(F.size(r["line_items"]), F.lit(0)))


def read_provider_payloads(spark: SparkSession, path: str,
                           number_columns: bool = True) -> PayloadRead:
    """Parse landed responses under ``path`` into statuses, bars and line items.

    Bad responses never stop the read: they get a status and their error
    text, and contribute no rows.  The flattened bars and line items have
    the landed ``price_bars`` and ``income_statements`` layouts, so the loads
    consume them unchanged.
    """
    responses = read_responses(spark, path)
    rows = F.when(F.col("status") != "ok", F.lit(0)) \
            .when(F.col("feed") == "prices", _row_count("prices")) \
            .when(F.col("feed") == "statements", _row_count("statements")) \
            .otherwise(F.lit(0))
    summary = responses.select("feed", "batch_id", "ticker", "period_type", "fetched_at",
                               "status", rows.cast("long").alias("rows"), "error")
    return PayloadRead(summary, _price_rows(responses), _statement_rows(responses, number_columns))
