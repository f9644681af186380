"""Streaming jobs end equal to their batch counterparts, across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from ledgerlens.operators import quality
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.schemas import SHIPMENT_FEED
from ledgerlens.streaming import dq_alerts, feed_cleaning


def _land(feed, landing, order, parts, which):
    """Write the chosen equal-width slices of ``order`` as one file each, in order."""
    lo, hi = feed.agg(F.min(order), F.max(order)).first()
    width = (hi - lo) / parts
    bucket = F.least(F.floor((order - F.lit(lo)) / F.lit(width)), F.lit(parts - 1))
    for i in which:
        feed.where(bucket == i).coalesce(1).write.mode("append").parquet(landing)


def _folders():
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    return f"{base}/landing", f"{base}/out", f"{base}/ckpt"


def test_stream_cleaning_equals_batch_cleaning_after_restart(spark):
    feed = read_table(spark, os.path.join(data_root(), "odd"), "shipment_feed")
    landing, out, ckpt = _folders()
    order = F.col("ingest_seq")
    _land(feed, landing, order, 5, [0, 1])
    feed_cleaning.start_feed_cleaning(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    first_wave = feed_cleaning.cleaned_table(spark, out).count()
    _land(feed, landing, order, 5, [2, 3, 4])
    feed_cleaning.start_feed_cleaning(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    # A third start with nothing new must change nothing.
    feed_cleaning.start_feed_cleaning(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    streamed = feed_cleaning.cleaned_table(spark, out)
    batch = quality.clean_shipments(feed)
    assert 0 < first_wave < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantined = feed_cleaning.quarantine_table(spark, out)
    assert quarantined.count() + streamed.count() == feed.count()
    assert quarantined.exceptAll(quality.shipment_quarantine(feed)).count() == 0


def test_stream_alerts_equal_batch_alerts_with_late_rows(spark):
    feed = read_table(spark, os.path.join(data_root(), "sf0.001"), "shipment_feed")
    landing, out, ckpt = _folders()
    order = F.unix_micros(F.col("load_timestamp").cast("timestamp"))
    _land(feed, landing, order, 4, [0, 1])
    dq_alerts.start_dq_alerts(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    _land(feed, landing, order, 4, [2, 3])
    dq_alerts.start_dq_alerts(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    streamed = dq_alerts.alerts_table(spark, out)
    batch = quality.daily_dq_alerts(feed)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_alerts_of_an_empty_feed(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.createDataFrame([], SHIPMENT_FEED).write.parquet(landing)
    for _ in range(2):  # also after a restart
        dq_alerts.start_dq_alerts(spark, landing, out, str(tmp_path / "progress")).awaitTermination()
        assert dq_alerts.alerts_table(spark, out).collect() == []
