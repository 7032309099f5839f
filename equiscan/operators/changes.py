"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators.spreading import spread, tasks_for


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows to insert, update and delete so that ``before`` becomes ``after``.

    Both have the same columns, and ``key`` is unique and never null.  ``change`` follows the
    key; the other columns hold the values of ``after``, null for a delete.  Two nulls are equal.
    """
    values = [c for c in after.columns if c not in key]
    tasks = max(tasks_for(before), tasks_for(after))
    old = spread(before, tasks, *key).select(*key, F.struct(*values).alias("_old"))
    new = spread(after, tasks, *key).select(*key, F.struct(*values).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "update"))
    return (old.join(new, key, "full_outer").withColumn("change", change).where("change IS NOT NULL")
            .select(*key, "change", *[F.col("_new")[c].alias(c) for c in values]))


def apply_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``table`` after ``changes``; applying them again does no harm."""
    return (table.join(changes.select(*key), key, "left_anti")
            .unionByName(changes.where("change <> 'delete'").drop("change")))
