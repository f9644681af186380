"""Reconciling two tables that should hold the same records: what is missing on either side, and which fields differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``key`` of either table: key, in_left, in_right and ``differences``.

    ``differences`` has field, left_value and right_value (as text) for each field that differs. NULL equals NULL and
    differs from any value. Keys must be unique on each side. The tables meet in one full outer join.
    """
    side = lambda df, name: df.select(F.col(key), F.lit(True).alias(f"in_{name}"), F.struct(*fields).alias(name))
    joined = side(left, "left").join(side(right, "right"), key, "full")
    both = F.col("in_left") & F.col("in_right")
    differs = lambda f: both & ~F.col(f"left.{f}").eqNullSafe(F.col(f"right.{f}"))
    each = F.array(*(F.when(differs(f), F.struct(F.lit(f).alias("field"), F.col(f"left.{f}").cast("string").alias("left_value"),
                                                 F.col(f"right.{f}").cast("string").alias("right_value"))) for f in fields))
    found = lambda name: F.coalesce(f"in_{name}", F.lit(False)).alias(f"in_{name}")
    return joined.select(key, found("left"), found("right"), F.array_compact(each).alias("differences"))


def comparison_summary(compared: DataFrame, fields: Sequence[str], left: str, right: str) -> DataFrame:
    """Rows compared and mismatches per check: missing on the ``right``, missing on the ``left``, then each field."""
    both = F.col("in_left") & F.col("in_right")
    counts = compared.agg(
        F.count_if("in_left").alias("_left"), F.count_if("in_right").alias("_right"), F.count_if(both).alias("_both"),
        F.count_if(~F.col("in_right")).alias("_not_right"), F.count_if(~F.col("in_left")).alias("_not_left"),
        *(F.count_if(F.array_contains("differences.field", f)).alias(f) for f in fields))
    row = lambda check, of, n: F.struct(F.lit(check).alias("check"), F.col(of).alias("compared"), F.col(n).alias("mismatches"))
    return counts.select(F.inline(F.array(row(f"missing_in_{right}", "_left", "_not_right"), row(f"missing_in_{left}", "_right", "_not_left"),
                                          *(row(f, "_both", f) for f in fields))))
