"""Finding benchmark passages in training documents, with Spark functions only.

Both sides become lower-case words.  Every ``WINDOW`` consecutive words of a
benchmark item form a window; a shorter item is one window as a whole.  The set
of window hashes is broadcast, every run of words in the documents is looked up
in it, and the few hits are compared word by word.

Many items may share a window, and a document may hold it many times.  Windows
of the same items therefore form one set, and a document gets the places of its
windows and the items of their set apart from each other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.text import doc_key, settle

WINDOW = 13
#: Up to this many distinct windows are broadcast; a larger set is joined by shuffle.
MOST_BROADCAST = 4_000_000
#: A document is contaminated if hits cover at least one word in so many.
ONE_IN = 20
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of digits, Latin letters and anything beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, _BETWEEN), "")


def window_hashes(words: Column, width: int | Column) -> Column:
    """The hash of each run of ``width`` words, in order; null if there is none.

    Going through an array of one element evaluates ``words`` once, wherever the
    optimizer moves this expression, and not again for each run.
    """
    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(1), F.size(w) - width + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, width)))

    return F.element_at(F.transform(F.array(words), hashes), 1)


def occurrences(words: DataFrame, known: DataFrame, widths: list[int]) -> DataFrame:
    """Where runs of words begin whose hash is in ``known``: ``start`` from 0, and ``hash``.

    ``words`` has the words of each row as ``w``; its other columns are kept.  Each text
    is read and split once, whatever the number of ``widths``.
    """
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    rest = [c for c in words.columns if c != "w"]
    return (words.withColumn("width", F.explode(F.array(*map(F.lit, widths or [1]))))
            .select(*rest, F.posexplode(window_hashes(F.col("w"), F.col("width"))).alias("start", "hash"))
            .join(known, "hash"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``n_hit`` (words inside a window's occurrence), ``items``
    (sorted ids, as strings, of the items with an occurring window), ``hits``
    (the occurrences: first word from 0, and length) and ``contaminated``, and
    replaces columns of those names.  Null texts have no words; neither side
    loses rows with null ids, and a null item id reads ``null``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                             words_of(F.col("text")).alias("w")).where("size(w) > 0")
    width = F.least(F.size("w"), F.lit(window))
    sets = settle(
        items.select("item", "w", F.explode(F.sequence(F.lit(1), F.size("w") - width + 1)).alias("i"),
                     width.alias("width"))
        .groupBy(F.slice("w", F.col("i"), F.col("width")).alias("window"))
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
        .groupBy("items").agg(F.collect_list("window").alias("windows"))
        .withColumn("set", F.monotonically_increasing_id()))
    windows = sets.select("set", F.explode("windows").alias("window")).withColumn("hash", F.xxhash64("window"))
    widths = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # 1 to `window`

    added = ["n_words", "n_hit", "items", "hits", "contaminated"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added)).alias("row"),
                       doc_key().alias("doc"), F.xxhash64("text").alias("check"), "text")
    found = occurrences(rows.select("doc", "check", words_of(F.col("text")).alias("w")),
                        windows.select("hash").distinct(), widths)
    hits = (found.distinct().join(windows, "hash").groupBy("doc", "check", "set")
            .agg(F.collect_list(F.struct("start", "window")).alias("places"))
            .join(sets.select("set", "items"), "set").groupBy("doc", "check")
            .agg(F.collect_list(F.struct("places", "items")).alias("maybe")))

    def verified(m: Column) -> Column:
        same = F.filter(m["places"], lambda p: F.slice("w", p["start"] + 1, F.size(p["window"])) == p["window"])
        spans = F.transform(same, lambda p: F.struct(p["start"].alias("start"), F.size(p["window"]).alias("length")))
        return F.struct(spans.alias("spans"), m["items"].alias("items"))

    read = (rows.join(hits, ["doc", "check"], "left")
            .select("row", "maybe", words_of(F.col("text")).alias("w"))
            .select("row", F.size("w").cast("long").alias("n_words"),
                    F.coalesce(F.transform("maybe", verified), F.array()).alias("sure")))
    sure = F.filter("sure", lambda m: F.size(m["spans"]) > 0)
    covered = F.flatten(F.transform("hits", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (read.select("row", "n_words",
                        F.array_sort(F.array_distinct(F.flatten(F.transform(sure, lambda m: m["items"])))).alias("items"),
                        F.array_sort(F.array_distinct(F.flatten(F.transform(sure, lambda m: m["spans"])))).alias("hits"))
            .select("row.*", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items", "hits")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * ONE_IN >= F.col("n_words"))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, as they are."""
    return find_contamination(docs, benchmark).where("NOT contaminated").select(*docs.columns)
