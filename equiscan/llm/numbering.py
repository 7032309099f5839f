"""Numbers for all rows of a table, in an order that does not depend on its partitions."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.text import settle

#: ``monotonically_increasing_id`` keeps the row's index below the partition's number.
INDEX_BITS = 33


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``_number`` from 0 in the order of some columns, and their count.

    Rows equal in these columns take their numbers in any order.  Their place in the
    input breaks the tie, so that many of them don't end up in one partition.
    """
    keys = [*order, "_tie"]
    placed = settle(rows.withColumn("_tie", F.monotonically_increasing_id())
                    .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
                    .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", INDEX_BITS)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row a partition
    starts = [0, *accumulate(r["count"] for r in sizes)]
    offsets = rows.sparkSession.createDataFrame(
        [(r.part, start) for r, start in zip(sizes, starts)], "_part long, _start long")
    out = (placed.join(F.broadcast(offsets), part == F.col("_part"))
           .withColumn("_number", F.col("_start") + F.col("_at").bitwiseAND((1 << INDEX_BITS) - 1)))
    return out.drop("_at", "_part", "_start"), starts[-1]
