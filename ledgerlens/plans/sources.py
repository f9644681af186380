"""Source and sink jobs: typed loading with SQL registration, profiles and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import output_path
from ledgerlens.sources.csv import multiset_comparison, read_csv, write_csv
from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.tables import load_tables, register_tables, table_profile as profile


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine landing tables with declared schemas, register them for SQL, report their shape."""
    loaded = load_tables(spark, data_dir)
    register_tables(loaded)
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"))
             for name, df in loaded.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date range of every landing table."""
    return profile(load_tables(spark, data_dir))


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every landing table as headed CSV under ``out_dir`` and prove the round trip.

    Each table is written (replacing earlier output), read back with its declared schema by column
    name, and compared with the source as a multiset of rows.
    """
    target = out_dir or output_path(spark, "csv-export")
    reports = []
    for name, df in load_tables(spark, data_dir).items():
        path = f"{target}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, TABLE_SCHEMAS[name])
        reports.append(multiset_comparison(df, back).select(F.lit(name).alias("table"), "rows_written",
                                                            "rows_read_back", "equal"))
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out
