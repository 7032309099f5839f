"""What became of the landed rows, and a fetch log that agrees with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiscan.functions import nan_to_null, normalize_ticker
from equiscan.operators.dedupe import BAR_VALUES
from equiscan.operators.quality import AMOUNT_LIMIT, PRICE_LIMIT, tickers_to_resume, too_large
from equiscan.operators.reshape import NET_INCOME_ITEM, REVENUE_ITEM
from equiscan.plans.income import income_load
from equiscan.plans.prices import price_load
from equiscan.plans.tables import freeze
from equiscan.schemas import FETCH_LOG
from equiscan.session import job_dir
from equiscan.sources.landed import PRICE_START, master_keys, parse_period_end, read_landed, read_master
from equiscan.store import TableStore

#: The landed table of each feed, and the columns of which one must be present in a delivery.
FEEDS = {"prices": ("price_bars", BAR_VALUES), "statements": ("income_statements", ("value",))}


# ---------------------------------------------------------------- landed rows


def with_reason(rows: DataFrame, master: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """``rows`` with ``reason``, the first rule that sets a row aside; null for rows that load."""
    known = master_keys(master).select(F.col("ticker").alias("_ticker"), F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown_ticker")
    for rule, name in rules:
        reason = reason.when(F.coalesce(rule, F.lit(True)), name)
    return (rows.withColumn("_ticker", normalize_ticker("ticker")).join(known, "_ticker", "left")
            .withColumn("reason", reason).drop("_ticker", "_known"))


def stored_items(items: DataFrame, income: DataFrame) -> DataFrame:
    """``batch_id`` of the landed row behind each line item of the stored statements.

    It is the one with the largest value, missing values last, and among equal
    rows the one of the smallest batch.
    """
    kept = items.join(income.select(F.col("id").alias("source_seq")), "source_seq", "left_semi")
    value = nan_to_null("value")
    best = F.max(F.struct(value.isNotNull(), value, (-F.col("batch_id")).alias("batch")))
    return (kept.groupBy("source_seq", "line_item").agg(best.alias("best"))
            .select((-F.col("best.batch")).alias("batch_id")))


def batch_outcomes(marked: DataFrame, stored: DataFrame, feed: str) -> DataFrame:
    """Rows of each batch by outcome; what neither was set aside nor is stored was superseded."""
    landed = (marked.groupBy("batch_id", F.coalesce("reason", F.lit("superseded")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("rows")))
    kept = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    rows = (landed.unionByName(kept.withColumn("outcome", F.lit("stored")))
            .unionByName(kept.select("batch_id", F.lit("superseded").alias("outcome"),
                                     (-F.col("rows")).alias("rows"))))
    return (rows.groupBy(F.lit(feed).alias("feed"), "batch_id", "outcome").agg(F.sum("rows").alias("rows"))
            .where("rows > 0"))


def account_for_landed_rows(spark: SparkSession, tables_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Load both feeds and tell, per batch, what became of every landed row.

    Rows that are set aside are published with their reason, as
    ``price_bars_set_aside`` and ``income_statements_set_aside``.
    """
    root = store_root or job_dir(spark, "accounting")
    store, master = TableStore(spark, root), read_master(spark, tables_dir)
    bars = with_reason(read_landed(spark, tables_dir, "price_bars"), master, [
        (F.col("price_date") < F.lit(PRICE_START), "before_start"),
        (too_large(PRICE_LIMIT, *BAR_VALUES), "too_large")])
    items = with_reason(read_landed(spark, tables_dir, "income_statements"), master, [
        (parse_period_end("period_end")[0].isNull(), "bad_period_end"),
        (~F.col("line_item").isin(REVENUE_ITEM, NET_INCOME_ITEM), "unused_item"),
        (too_large(AMOUNT_LIMIT, "value"), "too_large")])
    store.publish({"price_bars_set_aside": bars.where("reason IS NOT NULL"),
                   "income_statements_set_aside": items.where("reason IS NOT NULL")})
    price_load(spark, tables_dir, root)
    income = income_load(spark, tables_dir, root)
    return batch_outcomes(bars, store.read("price_series"), "prices").unionByName(
        batch_outcomes(items, stored_items(items.where("reason IS NULL"), income), "statements"))


# ---------------------------------------------------------------- fetch log


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feed landed per batch and ticker: 'ok' with any value, else 'empty'."""
    found = None
    for feed, (table, values) in FEEDS.items():
        present = F.coalesce(*[nan_to_null(c) for c in values]).isNotNull()
        rows = (read_landed(spark, tables_dir, table)
                .groupBy(F.lit(feed).alias("feed"), "batch_id", normalize_ticker("ticker").alias("ticker"))
                .agg(F.when(F.max(present), "ok").otherwise("empty").alias("landed_status"),
                     F.min("fetched_at").alias("landed_at")))
        found = rows if found is None else found.unionByName(rows)
    return found.where("ticker IS NOT NULL")


def repaired_log(log: DataFrame, landed: DataFrame) -> DataFrame:
    """``log`` with the outcome of stopped attempts, and attempts that only their rows tell of.

    ``source`` is 'logged' for rows as they were, 'recovered' for a status
    found from what landed and 'added' for attempts that were missing.
    """
    columns = ["feed", "batch_id", "ticker", "attempt", "status", "error_message", "started_at", "finished_at"]
    keyed = log.withColumn("_ticker", normalize_ticker("ticker"))
    status = landed.select("feed", "batch_id", F.col("ticker").alias("_ticker"), "landed_status")
    own = keyed.join(status, ["feed", "batch_id", "_ticker"], "left").select(
        *[c for c in columns[:4]],
        F.coalesce("status", "landed_status", F.lit("failed")).alias("status"), *columns[5:],
        F.when(F.col("status").isNull(), "recovered").otherwise("logged").alias("source"))
    order = Window.partitionBy("feed", "ticker").orderBy("landed_at", "batch_id")
    unlogged = landed.join(keyed.select("feed", F.col("_ticker").alias("ticker")), ["feed", "ticker"], "left_anti")
    added = unlogged.select(
        "feed", "batch_id", "ticker", F.row_number().over(order).alias("attempt"),
        F.col("landed_status").alias("status"), F.lit(None).cast("string").alias("error_message"),
        F.col("landed_at").alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit("added").alias("source"))
    return own.unionByName(added)


def recover_fetch_log(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Repair the fetch log from what landed and publish it in one step.

    A store that already has a ``fetch_log`` has that one repaired.
    """
    store = TableStore(spark, store_root or job_dir(spark, "fetch_log"))
    store.publish({"fetch_log": repaired_log(stored_log(store, tables_dir), deliveries(spark, tables_dir))})
    return store.read("fetch_log")


def stored_log(store: TableStore, tables_dir: str) -> DataFrame:
    """The fetch log of a store, or the landed one while the store has none."""
    return store.read("fetch_log") if store.has("fetch_log") else read_landed(store.spark, tables_dir, "fetch_log")


def resume_load(spark: SparkSession, tables_dir: str, feed: str, store_root: str | None = None,
                batch_id: int | None = None) -> DataFrame:
    """Tickers that a stopped run of ``feed`` still has to fetch, logged as attempts of a new batch.

    The attempts have no status until their rows land.  Starting a batch again, by its
    ``batch_id`` or by asking once more while it is open, returns the same tickers and logs
    nothing twice.
    """
    store = TableStore(spark, store_root or job_dir(spark, f"resume-{feed}"))
    log = stored_log(store, tables_dir).select(*FETCH_LOG.names)
    open_batch = f"open:{feed}"
    if batch_id is None:
        batch_id = store.mark(open_batch)
        own = log.where((F.col("feed") == feed) & F.col("batch_id").eqNullSafe(F.lit(batch_id)))
        if own.where("status IS NULL").isEmpty():
            batch_id = (log.agg(F.max("batch_id")).first()[0] or 0) + 1
    own = (F.col("feed") == feed) & F.col("batch_id").eqNullSafe(F.lit(batch_id))
    todo = freeze(tickers_to_resume(read_master(spark, tables_dir), log.where(~own), feed))
    attempts = todo.join(log.where(own).select("ticker"), "ticker", "left_anti").select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(feed).alias("feed"), "ticker",
        (F.col("attempts") + 1).alias("attempt"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("error_message"), F.current_timestamp().alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"))
    store.publish({"fetch_log": log.unionByName(attempts)}, marks={open_batch: batch_id})
    return todo


def resume_price_load(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      batch_id: int | None = None) -> DataFrame:
    """Master tickers the stopped price run still has to fetch."""
    return resume_load(spark, tables_dir, "prices", store_root, batch_id)


def resume_income_load(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                       batch_id: int | None = None) -> DataFrame:
    """Master tickers whose statements still have to be fetched."""
    return resume_load(spark, tables_dir, "statements", store_root, batch_id)
