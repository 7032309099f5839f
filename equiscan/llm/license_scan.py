"""Finding license texts inside documents, with Spark functions only.

Texts become lower-case words, and every ``SHINGLE`` consecutive words a hash.
Only shingles that occur in some template can tell it, so the documents keep
these alone, with their places.  They are gathered into overlapping windows,
more than twice as long as the templates they are to find, so that every
occurrence lies whole in a window, even with a quarter more words in between.
Equal MinHash values of a window and a template, one to a band, retrieve the
template; then the share of its shingles in the window decides.

A template is at least a fifth as long as its window.  With four fifths of its
shingles there the similarity is 0.15 or more, even where other templates fill
the rest, so that one of ``BANDS`` bands meets with a probability above 0.998.

A template shorter than a shingle is looked up as one whole sequence of words.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm.decontamination import occurrences, window_hashes, words_of
from equiscan.llm.text import settle

SHINGLE = 5
LEAST_CONTAINED = 0.8
BANDS = 40
#: The longest stretch that may hold a template, as a multiple of its length.
ROOM = 1.25


def license_templates(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of well-known license notices and of whole licenses."""
    here = Path(__file__).parent
    lines = (here / "license_notices.txt").read_text(encoding="utf-8").splitlines()
    rows = [line.split(": ", 1) for line in lines if line and line[0] != "#"]
    rows += [[file.stem, file.read_text(encoding="utf-8")] for file in sorted((here / "licenses").glob("*.txt"))]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """One row for each license found in each row of ``docs``; repeated rows count once.

    Adds ``license``, ``contained`` (the largest share of a template's shingles
    in one window) and ``first_word`` (where that window starts), and replaces
    columns of those names; ``text`` is left out.  A template shorter than
    ``SHINGLE`` words is found where all of its words follow each other, and
    ``first_word`` is the first of them.  Null texts hold no license.
    """
    whole = F.array(F.xxhash64("w"))
    length = F.greatest(F.size("w") - SHINGLE + 1, F.lit(1))
    known = settle(templates.where("license IS NOT NULL").select("license", words_of(F.col("text")).alias("w"))
                   .where("size(w) > 0").distinct()
                   .select("license", F.least(F.size("w"), F.lit(SHINGLE)).alias("run"),
                           F.pow(2, F.ceil(F.log2(length * ROOM)) + 1).cast("int").alias("width"),
                           F.array_distinct(F.coalesce(window_hashes(F.col("w"), SHINGLE), whole)).alias("own"),
                           F.monotonically_increasing_id().alias("template")))
    runs = sorted(r[0] for r in known.select("run").distinct().collect())  # 1 to `SHINGLE`

    added = ["license", "contained", "first_word", "text"]
    words = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added)).alias("row"),
                        F.xxhash64("text").alias("check"), words_of(F.col("text")).alias("w"))
    hits = settle(occurrences(words, known.select(F.explode("own").alias("hash")).distinct(), runs))
    short = known.where(F.col("run") < SHINGLE).select("license", F.col("own")[0].alias("hash"))
    found = (hits.join(short, "hash").select("row", "check", "license", F.lit(1.0).alias("contained"), "start")
             .union(_in_windows(hits, known.where(F.col("run") == SHINGLE))))
    best = F.max(F.struct("contained", (-F.col("start")).alias("start")))
    return (found.groupBy("row", "check", "license").agg(best.alias("best"))
            .select("row.*", "license", "best.contained", (-F.col("best.start")).alias("first_word")))


def _in_windows(hits: DataFrame, known: DataFrame) -> DataFrame:
    """``row``, ``check``, ``license``, ``contained`` and ``start`` of windows that hold a template."""
    fewest = known.groupBy("width").agg(F.min(F.size("own")).alias("fewest"))
    widths = known.select("width", F.explode("own").alias("hash")).distinct().join(fewest, "width")
    half = F.col("width") / 2
    last = F.floor(F.col("start") / half).cast("int")
    window = ["row", "check", "width", "at"]
    windows = (hits.join(widths, "hash").withColumn("at", F.explode(F.array(last, last - 1))).where("at >= 0")
               .groupBy(*window, "fewest").agg(F.collect_set("hash").alias("window"))
               .where(F.size("window") >= F.col("fewest") * LEAST_CONTAINED))
    index = known.select("template", "width", F.posexplode(_signature("own")).alias("band", "least"))
    return (windows.select(*window, "window", F.posexplode(_signature("window")).alias("band", "least"))
            .join(index, ["width", "band", "least"]).dropDuplicates([*window, "template"])
            .join(known.select("template", "license", "own"), "template")
            .withColumn("contained", F.size(F.array_intersect("own", "window")) / F.size("own"))
            .where(F.col("contained") >= LEAST_CONTAINED)
            .select("row", "check", "license", "contained", (F.col("at") * half).cast("int").alias("start")))


def _signature(shingles: str) -> Column:
    """The smallest hash of the shingles in each band, which has a hash function of its own."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    return F.array(*map(least, range(BANDS)))
