"""Continuous cleaning of the raw shipment feed.

As files land, each micro-batch is cleaned with the same rules as the batch cleaning. The first
copy of a shipment wins for good: a table of shipment ids already seen (one folder per batch)
makes every later copy a duplicate, even when the first copy was rejected or arrived many batches
earlier, and however late it was loaded. Cleaned rows and quarantined rows are appended per batch.

Layout under ``out_dir``: ``clean/batch_id=N``, ``quarantine/batch_id=N`` and ``_seen/batch_id=N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.quality import rejection_reason
from ledgerlens.sources.schemas import SHIPMENT_FEED

FEED_COLUMNS = [f.name for f in SHIPMENT_FEED.fields]


def _clean_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = (spark.read.parquet(f"{out_dir}/_seen")
                .where(F.col("batch_id") < batch_id).select("shipment_id"))
        reasons = rejection_reason(batch.select(*FEED_COLUMNS), seen).persist()
        try:
            part = f"batch_id={batch_id}"
            reasons.where("reason IS NULL").select(*FEED_COLUMNS).write.mode("overwrite").parquet(
                f"{out_dir}/clean/{part}")
            (reasons.where("reason IS NOT NULL").select("ingest_seq", "shipment_id", "reason")
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}"))
            # Shipment ids first seen in this batch, whether their first copy was kept or not.
            (reasons.where("reason IS NULL OR reason <> 'duplicate'").select("shipment_id").distinct()
             .write.mode("overwrite").parquet(f"{out_dir}/_seen/{part}"))
        finally:
            reasons.unpersist()
    return apply


def start_feed_cleaning(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start cleaning the feed files under ``landing_dir`` into tables under ``out_dir``.

    Progress lives in ``checkpoint_dir``; starting again with the same folders resumes after the
    last committed batch. ``available_now`` processes what has landed and stops; otherwise the
    query keeps running. Files should land in arrival (``ingest_seq``) order.
    """
    empty = spark.createDataFrame([], "shipment_id string")
    empty.write.mode("ignore").parquet(f"{out_dir}/_seen/batch_id=-1")
    reader = spark.readStream.schema(SHIPMENT_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(_clean_batch(out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned feed accumulated so far."""
    return spark.read.parquet(f"{out_dir}/clean").select(*FEED_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected feed rows with their reason, accumulated so far."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("ingest_seq", "shipment_id", "reason")
