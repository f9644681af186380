"""Reading the landing tables with declared schemas and exposing them to SQL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.csv import read_csv, write_csv
from ledgerlens.sources.schemas import DATE_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` under a folder of ``<table>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landing table with its declared schema.

    Parquet binds columns by name. CSV (a folder of headed files, as ``sources.csv.write_csv`` writes
    them under ``<data_dir>/<table>``) is read as text, and columns are selected by header name and
    cast, so a file whose columns come in another order still lands correctly; an empty field is NULL.
    """
    schema = TABLE_SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(data_dir, table))
    if fmt == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/{table}", schema)
    raise ValueError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, data_dir: str, table: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as landing table ``table`` under ``data_dir``, replacing earlier output.

    Parquet goes to ``<data_dir>/<table>.parquet`` (optionally partitioned, e.g. by month, so later
    reads prune by date); CSV goes to the ``<data_dir>/<table>`` folder that ``read_table`` reads.
    Returns the path written.
    """
    if fmt == "parquet":
        path = table_path(data_dir, table)
        # Static: a rerun replaces every partition, not just those that it writes.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
    if fmt == "csv":
        path = f"{data_dir.rstrip('/')}/{table}"
        write_csv(df, path)
        return path
    raise ValueError(f"unsupported format {fmt!r}")


def load_tables(spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read several landing tables (all nine by default) into a name -> DataFrame dict."""
    names = list(tables) if tables is not None else list(TABLE_SCHEMAS)
    return {name: read_table(spark, data_dir, name) for name in names}


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose each table to ``spark.sql`` under its own name, replacing earlier registrations."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and date range per table: one aggregation pass per table, then a union."""
    parts = []
    for name, df in tables.items():
        date_col = DATE_COLUMNS.get(name)
        lo = F.min(date_col).cast("date") if date_col else F.lit(None).cast("date")
        hi = F.max(date_col).cast("date") if date_col else F.lit(None).cast("date")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), lo.alias("min_date"), hi.alias("max_date"))
                     .select(F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns"),
                             "min_date", "max_date"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
