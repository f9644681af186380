"""Per-ship-date data-quality scores kept current as feed rows land, late rows included.

No day is ever final: a row loaded ten days after its ship date (or a copy loaded later still)
updates that day. Each micro-batch is reduced to one row per (ship date, shipment id) with its
row count and rule-violation counts, stored under ``_keys/ship_month=M/batch_id=N``. Then only
the months the batch touched are recomputed from their key rows and rewritten in the result
table, partitioned by ship month, with dynamic partition overwrite. Month partitions keep the
file count low (a day partition per batch would make many tiny files) while a rewrite still
touches only the recent part of the table. The score is the SQL profile of the
batch scorecard, with duplicate keys counted within the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.metrics import count_where, pct
from ledgerlens.operators import quality
from ledgerlens.sources.schemas import SHIPMENT_FEED

RULES = {
    "missing_order_date": quality.missing_order_date,
    "missing_warehouse_city": quality.missing_warehouse_city,
    "bad_date_order": quality.bad_date_order,
    "negative_cost": quality.negative_cost,
    "unknown_carrier_rows": lambda: quality.unknown_carrier(null_fails=False),
}

ALERTS = "ship_date date, rows_total long, dq_score_pct double, alert boolean, ship_month date"


def _key_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    dated = batch.where(F.col("ship_date").isNotNull()).withColumn("ship_date", F.col("ship_date").cast("date"))
    counts: list[Column] = [F.count(F.lit(1)).alias("rows")]
    counts += [count_where(rule()).alias(name) for name, rule in RULES.items()]
    return (dated.groupBy("ship_date", "shipment_id").agg(*counts)
            .withColumns({"ship_month": F.trunc("ship_date", "month"), "batch_id": F.lit(batch_id)}))


def score_days(keys: DataFrame, threshold: float = 95) -> DataFrame:
    """Daily SQL-profile scores from (ship date, shipment id) key rows of any number of batches."""
    per_key = keys.groupBy("ship_date", "shipment_id").agg(
        F.sum("rows").alias("rows"), *[F.sum(name).alias(name) for name in RULES])
    per_day = per_key.groupBy("ship_date").agg(
        F.sum("rows").cast("bigint").alias("rows_total"), count_where(F.col("rows") > 1).alias("_dup_keys"),
        *[F.sum(name).alias(name) for name in RULES])
    violations = sum((F.col(name) for name in RULES), F.col("_dup_keys"))
    score = pct(F.col("rows_total") - violations, "rows_total", 3)
    return per_day.select("ship_date", "rows_total", score.alias("dq_score_pct")).withColumn(
        "alert", F.col("dq_score_pct") < threshold)


def _update_days(out_dir: str, threshold: float):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys = _key_rows(batch, batch_id).persist()
        try:
            # Months touched by this batch: bounded by the calendar, never by the data volume.
            months = [r.ship_month for r in keys.select("ship_month").distinct().collect()]
            if not months:
                return
            (keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ship_month", "batch_id").parquet(f"{out_dir}/_keys"))
            history = (spark.read.parquet(f"{out_dir}/_keys")
                       .where(F.col("ship_month").isin(months) & (F.col("batch_id") <= batch_id)))
            scores = score_days(history, threshold).withColumn("ship_month", F.trunc("ship_date", "month"))
            (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ship_month").parquet(f"{out_dir}/alerts"))
        finally:
            keys.unpersist()
    return apply


def start_dq_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None, available_now: bool = True,
                    threshold: float = 95) -> StreamingQuery:
    """Start maintaining per-ship-date scores for feed files landing under ``landing_dir``."""
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(f"{out_dir}/alerts")  # so that it can be read at once
    reader = spark.readStream.schema(SHIPMENT_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(_update_days(out_dir, threshold))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alerts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-ship-date scores; no rows as long as none has landed."""
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").select("ship_date", "rows_total", "dq_score_pct", "alert")
