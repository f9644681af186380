"""Loading helpers shared by the job plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named landing tables from ``data_dir`` with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]
