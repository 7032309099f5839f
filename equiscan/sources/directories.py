"""The two exchange directory files as downloaded: pipe-separated text with a trailer.

A file ends with ``File Creation Time: MMDDYYYYhhmm``.  One without that line was
cut short and is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.functions import TRAILER_PREFIX, trim_ws
from equiscan.schemas import NASDAQ_LISTED_FILE, OTHER_LISTED_FILE, SECURITY_LISTINGS
from equiscan.store import TableStore

#: The layout of each file, and where its symbol and the columns named otherwise are.
LAYOUTS = {"nasdaqlisted": (NASDAQ_LISTED_FILE, {"symbol": "Symbol"}),
           "otherlisted": (OTHER_LISTED_FILE, {"symbol": "ACT Symbol"})}


class IncompleteFileError(ValueError):
    """A directory file has no trailer line."""


def read_symbol_file(spark: SparkSession, path: str, listing_file: str) -> tuple[DataFrame, DataFrame]:
    """Rows of one file in the common layout, and its trailers' creation times as ``created``."""
    schema, renamed = LAYOUTS[listing_file]
    text = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
    lines = spark.read.schema(text).option("sep", "|").option("header", True).option("quote", "") \
        .option("escape", "").option("mode", "PERMISSIVE").csv(path)
    first = trim_ws(F.col(f"`{schema.names[0]}`"))
    trailer = F.coalesce(first.startswith(TRAILER_PREFIX), F.lit(False))
    digits = F.regexp_replace(first, "[^0-9]", "")
    created = lines.where(trailer).select(F.try_to_timestamp(digits, F.lit("MMddyyyyHHmm")).alias("created"))
    columns = []
    for field in SECURITY_LISTINGS.fields[1:]:
        source = renamed.get(field.name, field.name.replace("_", " "))
        found = next((name for name in schema.names if name.lower() == source.lower()), None)
        value = F.nullif(trim_ws(F.col(f"`{found}`")), F.lit("")) if found else F.lit(None)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return lines.where(~trailer).select(F.lit(listing_file).alias("listing_file"), *columns), created


def load_symbol_files(spark: SparkSession, paths: dict[str, str], store: TableStore) -> DataFrame:
    """Replace the stored ``security_listings`` by the files in ``paths``, all at once.

    ``paths`` maps 'nasdaqlisted' and 'otherlisted' to their files.  A file
    without a trailer fails the load, and the earlier table stays.
    """
    tables = []
    for listing_file, path in paths.items():
        rows, trailers = read_symbol_file(spark, path, listing_file)
        created = trailers.agg(F.max("created")).first()[0]
        if created is None:
            raise IncompleteFileError(f"{listing_file}: no line with the file's creation time; not loaded")
        tables.append(rows.withColumn("file_created", F.lit(created).cast("timestamp")))
    store.publish({"security_listings": tables[0].unionByName(tables[1]) if len(tables) > 1 else tables[0]})
    return store.read("security_listings")
