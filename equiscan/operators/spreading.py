"""As many tasks as the rows need.

A session's number of shuffle partitions is fixed, so the rows that one task sorts grow with
the tables.  Jobs over long tables deal their rows by key over a number of tasks that follows
the row count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 200_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks for about ``ROWS_PER_TASK`` rows each.  Counting a Parquet table reads no columns."""
    return -(-rows.count() // ROWS_PER_TASK)


def is_long(df: DataFrame, tasks: int) -> bool:
    """Whether the session's own partitions would be larger than those of ``tasks`` tasks."""
    spark = df.sparkSession
    return tasks > min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over ``tasks`` tasks; as it is if Spark's own partitions are small enough.

    Windows, groupings and joins on these keys go on in the same tasks.
    """
    return df.repartition(tasks, *keys) if is_long(df, tasks) else df
