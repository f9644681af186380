"""Dealing large tables to tasks by their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a table that one task should get at most, or about so many. They take some 100 MB when sorted or hashed.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` with equal values of ``key`` together, in partitions of about ``ROWS_PER_TASK`` of ``rows`` rows.

    Left to itself, Spark merges shuffle partitions up to a number of compressed bytes. Narrow rows compress well, so
    a task then holds many millions of them in memory. Tables dealt with the same ``rows`` can be joined on ``key``
    without moving again. With fewer partitions than cores Spark's own division is finer and is kept.
    """
    parts = rows // ROWS_PER_TASK + 1
    return df.repartition(key) if parts <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(parts, key)
