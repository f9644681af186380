"""Data-quality jobs over the raw shipment feed and the declared constraints of all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import month_start
from ledgerlens.functions.ranking import materialize
from ledgerlens.operators import history, quality, reconcile, repair
from ledgerlens.plans.common import tables
from ledgerlens.session import scratch_path
from ledgerlens.sources.schemas import PRIMARY_KEYS, SHIPMENTS
from ledgerlens.sources.tables import load_tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "shipment_feed")[0]


def write_sorted_out(judged: DataFrame, out_dir: str) -> None:
    """Write rows with a ``reason`` in one pass: sound ones (no reason) under ``usable=true``, the others ``usable=false``."""
    (judged.withColumn("usable", F.col("reason").isNull()).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("usable").parquet(out_dir))


def read_sorted_out(judged: DataFrame, out_dir: str, usable: bool) -> DataFrame:
    """The sound or the rejected rows that ``write_sorted_out`` has written of ``judged``."""
    schema = T.StructType([*judged.schema.fields, T.StructField("usable", T.BooleanType())])
    stored = judged.sparkSession.read.schema(schema).parquet(out_dir)
    return stored.where(F.col("usable") == usable).drop("usable")


def clean_shipments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed as cleaned and as rejected rows, and return the cleaned ones as written."""
    target = out_dir or scratch_path(spark, "clean-shipments")
    judged = quality.rejection_reason(_feed(spark, data_dir))
    write_sorted_out(judged, target)
    return read_sorted_out(judged, target, usable=True).drop("reason")


def repair_shipments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired feed and, apart from it, what stays unusable with its reason; return the repaired rows."""
    target = out_dir or scratch_path(spark, "repaired-shipments")
    judged = repair.repair_shipments(*tables(spark, data_dir, "shipment_feed", "shipments"))
    write_sorted_out(judged, target)
    return read_sorted_out(judged, target, usable=True).drop("reason")


def reconcile_shipments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the cleaned feed with the curated shipments.

    Writes ``differences`` (shipment_id, field and both values) and ``missing`` (shipment_id and where it is missing),
    and returns rows compared and mismatches per check.
    """
    target = out_dir or scratch_path(spark, "reconciled-shipments")
    feed, shipments = tables(spark, data_dir, "shipment_feed", "shipments")
    fields = [c for c in shipments.columns if c != "shipment_id"]
    compared = materialize(reconcile.compare_tables(quality.clean_shipments(feed), shipments, "shipment_id", fields))
    (compared.select("shipment_id", F.inline("differences"))
     .withColumnsRenamed({"left_value": "clean_value", "right_value": "curated_value"})
     .write.mode("overwrite").parquet(f"{target}/differences"))
    (compared.where("not (in_left and in_right)")
     .select("shipment_id", F.when(F.col("in_left"), "curated").otherwise("clean").alias("missing_in"))
     .write.mode("overwrite").parquet(f"{target}/missing"))
    return reconcile.comparison_summary(compared, fields, left="clean", right="curated")


def shipment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed rows with their first failing rule."""
    return quality.shipment_quarantine(_feed(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows kept and share dropped by cleaning."""
    return quality.cleaning_summary(_feed(spark, data_dir))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts on the raw feed."""
    return quality.dq_completeness(_feed(spark, data_dir))


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate shipment ids in the raw feed."""
    return quality.dq_uniqueness(_feed(spark, data_dir))


def dq_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity violations in the raw feed."""
    return quality.dq_validity(_feed(spark, data_dir))


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown carriers in the raw feed."""
    return quality.dq_referential(_feed(spark, data_dir))


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-loaded rows in the raw feed."""
    return quality.dq_freshness(_feed(spark, data_dir), hours=24)


def dq_freshness_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-loaded feed rows per carrier as delivered in the feed."""
    return quality.dq_freshness_by(_feed(spark, data_dir), by="carrier", hours=24)


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard under the SQL profile."""
    return quality.dq_scorecard(_feed(spark, data_dir), "sql")


def dq_scorecard_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard under the dashboard profile."""
    return quality.dq_scorecard(_feed(spark, data_dir), "dashboard")


def dq_scorecard_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard under the notebook profile."""
    return quality.dq_scorecard(_feed(spark, data_dir), "notebook")


def dq_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven rule counts in long form."""
    return quality.dq_rule_breakdown(_feed(spark, data_dir))


def dq_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL-profile score in a gauge band."""
    return quality.dq_score_band(_feed(spark, data_dir))


def dq_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing any rule and the score regained by fixing each rule."""
    return quality.dq_rule_impact(_feed(spark, data_dir))


def daily_dq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ship-date score with an alert flag below 95."""
    return quality.daily_dq_alerts(_feed(spark, data_dir), threshold=95)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared constraints on all landing tables."""
    loaded = load_tables(spark, data_dir, list(PRIMARY_KEYS))
    return quality.check_constraints(loaded, PRIMARY_KEYS)


VERSIONS = T.StructType([SHIPMENTS["shipment_id"], T.StructField("version", T.LongType()), *SHIPMENTS.fields[1:],
                         T.StructField("valid_from", T.TimestampNTZType()), T.StructField("load", T.IntegerType())])


def add_to_shipment_history(rows: DataFrame, path: str, load: int) -> None:
    """Add feed rows to the stored history as load number ``load``, the first being 0.

    They must be newer than those of lower loads. Each load has its own folder, so repeating one replaces it and
    touches no other.
    """
    spark = rows.sparkSession
    known = spark.read.schema(VERSIONS).parquet(path).where(F.col("load") < load).drop("load") if load else None
    found = history.new_versions(rows, "shipment_id", "load_timestamp", "ingest_seq", known)
    found.write.mode("overwrite").parquet(f"{path}/load={load}")


def stored_shipment_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every shipment with the time in which it held."""
    return history.with_ends(spark.read.schema(VERSIONS).parquet(path).drop("load"), "shipment_id")


def shipment_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the versions of all shipments, first those loaded before the latest month, then that month's."""
    feed, path = _feed(spark, data_dir), scratch_path(spark, "shipment-history")
    latest = feed.select(month_start(F.max("load_timestamp"))).scalar()
    dated = feed.withColumn("_latest", latest)
    for load, part in enumerate(("load_timestamp < _latest", "load_timestamp >= _latest")):
        add_to_shipment_history(dated.where(part).drop("_latest"), path, load)
    return stored_shipment_history(spark, path)
