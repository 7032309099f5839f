"""A reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered from 0 in a fixed order.  A Feistel network permutes the
numbers: half of a number's bits is changed by a keyed hash of the other half,
in turns, which can be undone whatever the hash is.  The network works on
powers of two, so a number that leaves the table is sent through it again until
it comes back (cycle walking).  Place ``p`` of the shuffle is slot ``p // shards``
of shard ``p % shards``.

Nothing is drawn at random and no row is moved to find its place: ``shuffled``
gives the shard and slot of any row number, ``unshuffled`` the row at any slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.numbering import numbered
from equiscan.llm.text import mixed

SEED = 42
ROUNDS = 8


def _feistel(numbers: np.ndarray, bits: int, seed: int, back: bool) -> np.ndarray:
    low = bits // 2
    high = bits - low
    left, right = numbers >> np.uint64(low), numbers & np.uint64((1 << low) - 1)
    keys = mixed(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS))
    for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if turn % 2:
            right = right ^ (mixed(mixed(left ^ keys[turn])) >> np.uint64(64 - low))
        else:
            left = left ^ (mixed(mixed(right ^ keys[turn])) >> np.uint64(64 - high))
    return left << np.uint64(low) | right


def _walk(numbers: np.ndarray, total: int, seed: int, back: bool) -> np.ndarray:
    bits = max(2, (total - 1).bit_length())
    places = _feistel(np.asarray(numbers).astype(np.uint64), bits, seed, back)
    while (outside := places >= total).any():
        places[outside] = _feistel(places[outside], bits, seed, back)
    return places.astype(np.int64)


def shuffled(numbers: np.ndarray, total: int, seed: int = SEED) -> np.ndarray:
    """The place of each row number below ``total`` after the shuffle."""
    return _walk(numbers, total, seed, back=False)


def unshuffled(places: np.ndarray, total: int, seed: int = SEED) -> np.ndarray:
    """The row number at each place: undoes ``shuffled``."""
    return _walk(places, total, seed, back=True)


def assign_shards(rows: DataFrame, shards: int, order: list[str], seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    Shards differ by one row at most.  The same rows get the same places on every run
    and cluster; rows equal in the ``order`` columns (nulls come first) are taken as
    interchangeable.  Repeated rows each get a slot.  Columns of ``rows`` named ``shard``
    or ``slot`` are replaced.  Only the columns given are moved, once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    table, total = numbered(rows.drop("shard", "slot"), order)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffled(numbers.to_numpy(), total, seed))

    return (table.withColumn("_place", place("_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"),
                          "slot": F.floor(F.col("_place") / shards).cast("long")})
            .drop("_number", "_place"))


def write_shards(rows: DataFrame, path: str, shards: int, order: list[str], seed: int = SEED) -> None:
    """Write ``rows`` as one Parquet folder a shard, each file in the order of its slots."""
    (assign_shards(rows, shards, order, seed).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
