"""Global ranks and n-tiles over large, possibly skewed data.

A window with ``orderBy`` but no ``partitionBy`` puts every row in one task. Ranking customers
that way does not scale, so the global position of each row is computed as Spark's range-partitioned
sort does it: sort into ordered partitions, number rows inside each partition, and add the sizes of
all earlier partitions. Ties are split by the caller's tie-break columns, so even a value shared by a
third of all rows spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches: it is computed once, and recovery
    after a lost executor re-reads it instead of recomputing its whole lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique column). The sorted, numbered rows are
    checkpointed to the session's shared checkpoint folder, so partition numbers stay fixed when
    the result is read twice or a lost executor's tasks are recomputed.
    """
    checkpoint_dir(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = numbered.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
               .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .select("_part", "_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)) + 1)
            .drop("_part", "_offset", "_row_id"))


def ntile_ends(rows: int, tiles: int) -> list[int]:
    """The last rank of every tile but the last, as SQL ``NTILE(tiles)`` divides ``rows``: larger tiles come first."""
    size, larger = divmod(rows, tiles)
    return [size * tile + min(tile, larger) for tile in range(1, tiles)]


def quantile_ends(rows: int, bins: int) -> list[int]:
    """The last rank of every bin but the last, with equal-width bins over the ranks 1 to ``rows``, both on an edge.

    This is how a quantile cut of distinct ranks assigns bins: an edge belongs to the lower bin.
    """
    return [tile * max(rows - 1, 0) // bins + 1 for tile in range(1, bins)]


def bin_by_rank(df: DataFrame, key: Column, ends: Sequence[int]) -> Column:
    """The bin (from 1) of each row by its place under ``key``, which no two rows share; ``ends`` are last places of bins.

    Only the keys are sorted, and only those at ``ends`` are kept. Rows are then compared with them where they are, so
    nothing is joined. The result is a column for ``df`` itself.
    """
    ranked = global_rank(df.select(key.alias("_key")), [F.col("_key").asc()])
    at = lambda end: ranked.where(F.col("rank") == end).select("_key").scalar()
    return sum(((key > at(end)).cast("int") for end in ends), F.lit(1))
