"""The security master: directory symbols, surrogate keys, sectors, index flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions import TRAILER_PREFIX, counted_symbol, trim_ws
from equiscan.operators.ranking import with_global_rank

UNCATEGORIZED = "Uncategorized"


class EmptyMemberListError(ValueError):
    """The index page yielded no member; flags must not change."""


def symbol_directory(listings: DataFrame) -> DataFrame:
    """Directory rows without trailer rows; symbol and name trimmed, repeats kept."""
    return (listings.where(~F.coalesce(trim_ws("symbol").startswith(TRAILER_PREFIX), F.lit(False)))
            .select("listing_file", trim_ws("symbol").alias("symbol"),
                    trim_ws("security_name").alias("security_name"), "etf", "test_issue"))


def counted_listings(listings: DataFrame) -> DataFrame:
    """Directory rows whose trimmed symbol the universe accepts."""
    return (listings.where(counted_symbol("symbol"))
            .select(trim_ws("symbol").alias("symbol"),
                    trim_ws("security_name").alias("security_name")))


def exclude_special_symbols(listings: DataFrame) -> DataFrame:
    """Distinct accepted symbols: no dot, dash or dollar sign; case kept."""
    return counted_listings(listings).select("symbol").distinct()


def new_symbols(master: DataFrame, listings: DataFrame) -> DataFrame:
    """Accepted symbols equal to no master ticker, with their smallest name."""
    counted = (counted_listings(listings).groupBy("symbol")
               .agg(F.min("security_name").alias("security_name")))
    return counted.join(master.select(F.col("ticker").alias("symbol")), "symbol", "left_anti")


def max_stock_id(master: DataFrame) -> int:
    """Largest stock id in use (0 for an empty master): one aggregate value."""
    value = master.agg(F.max("stock_id")).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(master: DataFrame, listings: DataFrame) -> DataFrame:
    """Ids for new symbols: the current maximum plus their code-point rank.

    Existing ids never change; ids are contiguous above every existing id;
    once the symbols are stored a second run assigns nothing.
    """
    base = max_stock_id(master)
    ranked = with_global_rank(new_symbols(master, listings), [F.col("symbol").asc()], "_rank")
    return ranked.select(F.col("symbol").alias("ticker"),
                         (F.lit(base) + F.col("_rank")).cast("bigint").alias("stock_id"),
                         "security_name")


def fill_missing_sector(master: DataFrame) -> DataFrame:
    """Sectors that are NULL, empty or only spaces become 'Uncategorized'.

    The test is an equality with '' that ignores trailing spaces, so other
    white space (a tab) and text after leading spaces are kept exactly.
    """
    sector = F.col("ticker_sector")
    blank = sector.isNull() | (F.rtrim(sector) == F.lit(""))
    return master.withColumn("ticker_sector", F.when(blank, F.lit(UNCATEGORIZED)).otherwise(sector))


def refresh_index_flag(master: DataFrame, members: DataFrame) -> DataFrame:
    """Master rows with ``sp500_flag`` set exactly for member tickers.

    ``members`` holds dashed symbols in column ``symbol``.  An empty member
    list raises ``EmptyMemberListError`` before anything is computed, so the
    stored flags stay as they were.  Unknown members are ignored.
    """
    marks = members.select(F.col("symbol").alias("ticker")).distinct() \
        .withColumn("_member", F.lit(True))
    if marks.isEmpty():
        raise EmptyMemberListError("the index page yielded no member; flags left unchanged")
    return (master.join(marks, "ticker", "left")
            .withColumn("sp500_flag", F.col("_member").isNotNull())
            .drop("_member")
            .select(*master.columns))


def build_master(master: DataFrame, listings: DataFrame, members: DataFrame) -> DataFrame:
    """The master after a directory refresh: old rows kept, new symbols added.

    New symbols get ids above every existing id in code-point order, their
    trimmed security name and no description.  Sectors are filled and index
    flags set from ``members``; ``is_new`` marks the added rows.
    """
    added = assign_surrogate_keys(master, listings).select(
        "stock_id", "ticker", F.col("security_name").alias("ticker_name"),
        F.lit(None).cast("string").alias("ticker_description"),
        F.lit(None).cast("string").alias("ticker_sector"),
        F.lit(False).alias("sp500_flag"), F.lit(True).alias("is_new"))
    kept = master.select("stock_id", "ticker", "ticker_name", "ticker_description",
                         "ticker_sector", "sp500_flag", F.lit(False).alias("is_new"))
    combined = kept.unionByName(added)
    flagged = refresh_index_flag(fill_missing_sector(combined), members)
    return flagged.select(F.col("stock_id").cast("bigint"), "ticker", "ticker_name",
                          "ticker_description", "ticker_sector", "sp500_flag", "is_new")


def master_listing_changes(master: DataFrame, listings: DataFrame) -> DataFrame:
    """Each master ticker or accepted symbol as 'new', 'gone' or 'kept'."""
    counted = exclude_special_symbols(listings).select(
        F.col("symbol").alias("ticker"), F.lit(True).alias("_listed"))
    stored = master.select("ticker", "stock_id", F.lit(True).alias("_stored"))
    both = stored.join(counted, "ticker", "full_outer")
    change = (F.when(F.col("_stored").isNull(), "new")
              .when(F.col("_listed").isNull(), "gone").otherwise("kept"))
    return both.select("ticker", change.alias("change"), F.col("stock_id").cast("bigint"))


def index_members_in_master(master: DataFrame, members: DataFrame) -> DataFrame:
    """Master stocks whose ticker equals a current member (case-sensitive)."""
    return (master.select("stock_id", "ticker")
            .join(members.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")
            .select(F.col("stock_id").cast("bigint"), "ticker"))


def unmatched_index_members(master: DataFrame, members: DataFrame) -> DataFrame:
    """Dashed member symbols matching no master ticker, with their smallest raw text."""
    return (members.join(master.select(F.col("ticker").alias("symbol")), "symbol", "left_anti")
            .groupBy("symbol").agg(F.min("raw_symbol").alias("raw_symbol")))


def membership_history(members: DataFrame, pages: DataFrame, master: DataFrame) -> DataFrame:
    """When each symbol was an index member, from all saved pages of the member list.

    ``members`` has the ``page_id`` and dashed ``symbol`` of every page, ``pages`` when each was
    fetched.  Pages without members end no membership.  Of pages fetched at the same time the
    one with the largest id counts.  ``valid_to`` is when the first later page left the symbol
    out, NULL while it is listed.
    """
    listed = members.select("page_id", "symbol").distinct()
    dated = pages.where("fetched_at IS NOT NULL").join(listed, "page_id", "left_semi")
    counted = dated.groupBy("fetched_at").agg(F.max("page_id").alias("page_id"))
    numbered = with_global_rank(counted, [F.col("fetched_at").asc()], "page_no")
    run = F.col("page_no") - F.row_number().over(Window.partitionBy("symbol").orderBy("page_no"))
    runs = (listed.join(numbered, "page_id").withColumn("run", run).groupBy("symbol", "run")
            .agg(F.min("fetched_at").alias("valid_from"), (F.max("page_no") + 1).alias("page_no")))
    after = numbered.select("page_no", F.col("fetched_at").alias("valid_to"))
    stocks = master.select(F.col("ticker").alias("symbol"), F.col("stock_id").cast("bigint"))
    return (runs.join(after, "page_no", "left").join(stocks, "symbol", "left")
            .select("symbol", "valid_from", "valid_to", "stock_id"))


def ticker_universe(master: DataFrame) -> DataFrame:
    """Non-NULL master tickers with their 1-based alphabetical position."""
    tickers = master.where(F.col("ticker").isNotNull()).select("stock_id", "ticker")
    return with_global_rank(tickers, [F.col("ticker").asc()], "position").select(
        F.col("stock_id").cast("bigint"), "ticker", "position")
