"""Versions of records that arrive again and again: what was known of each at any time.

A stored history holds one row per version with the time from which it held. It only grows: the end of a version is the
start of the next one and follows when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ["version", "valid_from"]


def new_versions(rows: DataFrame, key: str, loaded: str, sequence: str, known: DataFrame | None = None) -> DataFrame:
    """The versions that ``rows`` start, numbered per ``key`` in the order of ``loaded``, then ``sequence``.

    A row starts a version if it is the first of its key or differs from the row before it in any other column; NULL
    equals NULL. ``known`` holds versions found earlier: numbers go on from each key's last one, and a row equal to it
    starts nothing. All ``rows`` must have been loaded after those.
    """
    values = [c for c in rows.columns if c not in (key, loaded, sequence)]
    rows = rows.select(key, *values, F.col(loaded).alias("valid_from"), F.col(sequence).alias("_sequence"),
                       F.lit(None).cast("bigint").alias("version"))
    if known is not None:
        # Only versions of keys that arrive again are looked at, and of those the last.
        last = (known.join(rows.select(key).distinct(), key, "left_semi").groupBy(key)
                .agg(F.max_by(F.struct(*values, *VERSION), "version").alias("_last")))
        rows = rows.unionByName(last.select(key, "_last.*", F.lit(None).cast("bigint").alias("_sequence")))
    before = Window.partitionBy(key).orderBy(F.col("version").asc_nulls_last(), "valid_from", "_sequence")
    content = F.struct(*values)
    starts = rows.withColumn("_new", ~content.eqNullSafe(F.lag(content).over(before))).where("_new")
    number = F.coalesce(F.first("version").over(before), F.lit(1)) + F.row_number().over(before) - 1
    return (starts.withColumn("_number", number.cast("bigint")).where("version IS NULL")
            .select(key, F.col("_number").alias("version"), *values, "valid_from"))


def with_ends(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``: when the next version of the same key began, NULL for the latest."""
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")))
