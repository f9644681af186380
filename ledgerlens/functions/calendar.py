"""Series without gaps: one row for every day or month, whether anything happened on it or not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import materialize

STEPS = {"day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH"}


def fill_calendar(series: DataFrame, date: str, values: Sequence[str], keys: Sequence[str] = (),
                  grain: str = "day") -> DataFrame:
    """``series`` with a row for each date from its first to its last, for every key; added ``values`` are 0.

    All keys get the same dates, those of the whole series. With ``grain='month'`` dates must be first days of months.
    Rows of one key and date are summed. The zero rows are put under the series and both are grouped, so a NULL key is
    a key like any other and one shuffle is enough. An empty series stays empty.
    """
    series = materialize(series.select(*keys, date, *values))  # read for its span, its keys and its values
    span = series.select(F.struct(F.min(date).alias("lo"), F.max(date).alias("hi"))).scalar()
    grid = (series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_span", span)
            .select(*keys, F.explode(F.sequence("_span.lo", "_span.hi", F.expr(STEPS[grain]))).alias(date),
                    *(F.lit(0).cast(series.schema[v].dataType).alias(v) for v in values)))
    return (grid.unionByName(series).groupBy(*keys, date)
            .agg(*(F.sum(v).cast(series.schema[v].dataType).alias(v) for v in values)))
